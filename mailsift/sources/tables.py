"""Reading the stored tables.

Every job takes the folder holding the tables as an argument; each table is a
parquet dataset named ``<folder>/<table>.parquet``.  Reads go through
``spark.read.parquet`` so Catalyst prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.session import hadoop_path, ship_package

# Columns of the stored email table, in table order.
EMAIL_COLUMNS = [
    "thread_id", "sender", "subject", "date", "snippet", "full_text", "raw_body",
    "ai_category", "ai_confidence", "manual_category", "created_at", "updated_at",
]

# The six content columns a re-import replaces; labels and created_at stay.
CONTENT_COLUMNS = ["sender", "subject", "date", "snippet", "full_text", "raw_body"]
CONTENT_SCHEMA = "sender STRING, subject STRING, date TIMESTAMP_NTZ, snippet STRING, full_text STRING, raw_body STRING"

LABEL_COLUMNS = ["ai_category", "ai_confidence", "manual_category"]

MAILBOX_COLUMNS = ["message_id", "thread_id", "label_ids", "internal_date"]

EMAIL_SCHEMA = (
    "thread_id STRING, sender STRING, subject STRING, date TIMESTAMP_NTZ, snippet STRING, "
    "full_text STRING, raw_body STRING, ai_category STRING, ai_confidence DOUBLE, "
    "manual_category STRING, created_at TIMESTAMP, updated_at TIMESTAMP"
)

# Files that one micro-batch of a streamed table takes.
BATCH_BYTES = 256 * 1024 * 1024


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame."""
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def emails_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "emails").select(*EMAIL_COLUMNS)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema=None, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table read as a file stream, in micro-batches of about ``max_bytes`` (one file at least).

    Batches are measured in bytes because each has a fixed cost, which many
    small files would multiply.  A table kept as a folder of parquet files
    streams that folder; a table kept as one file streams its parent folder
    filtered to that file name, so files landing later under the same name
    pattern are picked up in order.
    """
    ship_package(spark)
    path = table_path(tables_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    fs, found = hadoop_path(spark, path)
    if fs.getFileStatus(found).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)
