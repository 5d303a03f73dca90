"""Run folders: where a job writes snapshots, logs, reports and models."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.session import new_run_dir, shared_root
from mailsift.sources.store import SnapshotTable

# Default as-of time of a job run.  Jobs take ``now`` as a parameter so a rerun
# writes the same values; this is the value used when the caller gives none.
DEFAULT_NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)


def ts_literal(now: datetime) -> Column:
    """``now`` as a TIMESTAMP literal."""
    return F.lit(now.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S%z")).cast("timestamp")


def ntz_literal(now: datetime) -> Column:
    """``now`` as the UTC wall clock, a TIMESTAMP_NTZ literal."""
    return F.to_timestamp_ntz(F.lit(now.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")))


class Workspace:
    """One run's folder: snapshot tables, append-only logs and reports."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = (root or new_run_dir(spark, job)).rstrip("/")

    def table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/{name}")

    def publish(self, name: str, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write the next snapshot of ``name`` and return it read back."""
        return self.table(name).write(df, version)

    def log(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self.root}/logs/{name}")

    def read_log(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/logs/{name}")

    def report(self, name: str, counts: DataFrame) -> DataFrame:
        """Store a one-row count report and return it."""
        path = f"{self.root}/reports/{name}"
        counts.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


def model_dir(spark: SparkSession) -> str:
    """Where the current classifier is saved: one place, whatever happens to the tables."""
    return f"{shared_root(spark)}/models/mail-classifier"
