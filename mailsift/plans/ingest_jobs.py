"""Jobs that read thread exports and mbox archives and load them into the email table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.functions.text import archive_text, thread_text
from mailsift.operators import archive, merge, messages, selection
from mailsift.plans.workspace import DEFAULT_NOW, Workspace, ntz_literal, ts_literal
from mailsift.sources.mbox import read_mbox_files
from mailsift.sources.tables import EMAIL_COLUMNS, emails_table, read_table, table_path
from mailsift.sources.threads import parse_documents, read_document_lines, read_thread_export


def _threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_thread_export(spark, table_path(tables_dir, "threads"))


def _parsed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive.parse_archive(read_table(spark, tables_dir, "mbox_records"))


def first_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each thread's first message by position."""
    return messages.first_message(_threads(spark, tables_dir))


def extract_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject, sender and date text of each thread's first message."""
    return messages.extract_headers(_threads(spark, tables_dir))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's Date header as a wall-clock timestamp."""
    return messages.normalize_dates(_threads(spark, tables_dir))


def flatten_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every MIME part of every exported message."""
    return messages.flatten_parts(_threads(spark, tables_dir))


def body_plain_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-message body text of every thread, plain text preferred."""
    return messages.body_plain_first(_threads(spark, tables_dir))


def body_html_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and HTML bodies of every archive record, HTML preferred."""
    return archive.body_html_first(_parsed_archive(spark, tables_dir))


def decode_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded subjects and senders of archive records."""
    return archive.decode_headers(_parsed_archive(spark, tables_dir))


def html_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored raw bodies cleaned both ways the two mail sources clean HTML."""
    e = emails_table(spark, tables_dir).where(F.col("raw_body").isNotNull())
    return e.select("thread_id", archive_text(F.col("raw_body")).alias("archive_text"),
                    thread_text(F.col("raw_body")).alias("thread_text"))


def ingest_threads(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Email rows from exported threads; threads without messages go to quarantine."""
    threads = _threads(spark, tables_dir)
    ws = Workspace(spark, "ingest_threads")
    ws.log("quarantine", messages.rejected_threads(threads))
    return messages.thread_rows(threads, ntz_literal(now))


def ingest_mbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email rows from archive records; records without a Message-ID go to quarantine.

    The Python parse runs once: its result is written to the run folder and
    both the rows and the rejects are read from there.
    """
    ws = Workspace(spark, "ingest_mbox")
    parsed = ws.publish("parsed", _parsed_archive(spark, tables_dir))
    ws.log("quarantine", archive.rejected_records(parsed))
    return archive.archive_rows(parsed).select(
        "record_id", "thread_id", "sender", "subject", "date", "snippet", "full_text", "raw_body")


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input record an import skips, with the reason; written as the quarantine table."""
    rejects = archive.rejected_records(_parsed_archive(spark, tables_dir)).unionByName(
        messages.rejected_threads(_threads(spark, tables_dir)))
    return Workspace(spark, "quarantine").publish("quarantine", rejects)


def import_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of an archive import: read, rejected, already stored, new."""
    parsed = _parsed_archive(spark, tables_dir).select(
        "record_id", F.col("p.message_id").alias("mid"))
    stored = emails_table(spark, tables_dir).select(F.col("thread_id").alias("mid"),
                                                    F.lit(True).alias("__stored"))
    j = parsed.join(stored, "mid", "left")
    has_id = F.col("mid").isNotNull()
    known = F.col("__stored").isNotNull()
    return j.agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(~has_id).cast("bigint").alias("rejected"),
        F.count_if(has_id).cast("bigint").alias("parsed"),
        F.count_if(has_id & known).cast("bigint").alias("already_stored"),
        F.count_if(has_id & ~known).cast("bigint").alias("new_records"),
        F.count_distinct(F.when(has_id & ~known, F.col("mid"))).cast("bigint").alias("new_threads"),
    )


def archive_batch(parsed: DataFrame) -> DataFrame:
    """Parsed archive rows as an upsert batch ordered by (archive, byte_offset)."""
    rows = archive.archive_rows(parsed)
    return rows.select(F.struct("archive", "byte_offset").alias("seq"), "thread_id",
                       "sender", "subject", "date", "snippet", "full_text", "raw_body")


def import_archive_into(emails: DataFrame, parsed: DataFrame, now) -> DataFrame:
    """Insert archive rows whose id is not stored; later records replace earlier ones."""
    fresh = selection.new_emails(archive_batch(parsed), emails)
    return merge.upsert_emails(emails, fresh, now)


def import_mbox_archive(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Parse archive records, skip stored ids, insert the rest; publish snapshot and report."""
    return _import_records(read_table(spark, tables_dir, "mbox_records"), tables_dir, Workspace(spark, "import_mbox_archive"), now)


def import_mbox_files(spark: SparkSession, tables_dir: str, files: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The archive import from mbox files: ``files`` is a file, a folder or a pattern."""
    return _import_records(read_mbox_files(spark, files), tables_dir, Workspace(spark, "import_mbox_files"), now)


def _import_records(records: DataFrame, tables_dir: str, ws: Workspace, now: datetime) -> DataFrame:
    parsed = ws.publish("parsed", archive.parse_archive(records))
    ws.log("quarantine", archive.rejected_records(parsed))
    emails = emails_table(ws.spark, tables_dir)
    ws.report("import", import_counts(parsed, emails))
    return ws.publish("emails", import_archive_into(emails, parsed, ts_literal(now)))


def import_counts(parsed: DataFrame, emails: DataFrame) -> DataFrame:
    rows = archive.archive_rows(parsed)
    fresh = selection.new_emails(rows, emails)
    return parsed.agg(F.count(F.lit(1)).cast("bigint").alias("records")).crossJoin(
        rows.agg(F.count(F.lit(1)).cast("bigint").alias("parsed"))).crossJoin(
        fresh.agg(F.count(F.lit(1)).cast("bigint").alias("to_insert"),
                  F.count_distinct("thread_id").cast("bigint").alias("inserted")))


def import_threads_into(emails: DataFrame, threads: DataFrame, now: datetime) -> DataFrame:
    rows = messages.thread_rows(threads, ntz_literal(now)).withColumn("seq", F.lit(0))
    return merge.upsert_emails(emails, rows, ts_literal(now))


def import_thread_export(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Parse exported threads and upsert them; publish the new email snapshot."""
    threads = _threads(spark, tables_dir)
    ws = Workspace(spark, "import_thread_export")
    ws.log("quarantine", messages.rejected_threads(threads))
    merged = import_threads_into(emails_table(spark, tables_dir), threads, now)
    return ws.publish("emails", merged.select(*EMAIL_COLUMNS))


def import_thread_documents(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Upsert delivered thread documents (JSON text); of a thread's documents the one delivered last counts."""
    return _import_documents(read_table(spark, tables_dir, "thread_deliveries"), "delivery_id", tables_dir, "import_thread_documents", now)


def import_thread_files(spark: SparkSession, tables_dir: str, files: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The same import from files with one document per line; later files (by name) and later lines win."""
    return _import_documents(read_document_lines(spark, files), "delivery", tables_dir, "import_thread_files", now)


def _import_documents(documents: DataFrame, order: str, tables_dir: str, job: str, now: datetime) -> DataFrame:
    ws = Workspace(documents.sparkSession, job)
    threads, rejects = parse_documents(documents, ws.table("parsed"), order)
    ws.log("quarantine", rejects)
    # Texts are taken out of the documents first, so that only email rows are shuffled to find the last of each thread.
    rows = messages.thread_rows(threads, ntz_literal(now), keep=[order])
    merged = merge.upsert_emails(emails_table(ws.spark, tables_dir), rows, ts_literal(now), order_col=order)
    return ws.publish("emails", merged.select(*EMAIL_COLUMNS))
