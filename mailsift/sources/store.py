"""Versioned table snapshots in a shared folder.

A job never edits a table in place.  It writes the next version to
``<root>/v=<n>`` and the version counts as published once Spark's output
committer has written ``_SUCCESS``, which happens only after every task
committed.  Readers take the highest published version, so a failed or
half-written job is never seen and a rerun simply writes the version again.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from mailsift.session import hadoop_path, path_exists

_VERSION_DIR = re.compile(r"^v=(\d+)$")


def _list_dirs(spark: SparkSession, root: str) -> list[str]:
    fs, path = hadoop_path(spark, root)
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()] if fs.exists(path) else []


def _is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path + "/_SUCCESS")


class SnapshotTable:
    """A table kept as numbered, immutable parquet snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self) -> list[int]:
        return sorted(int(m.group(1)) for name in _list_dirs(self.spark, self.root) if (m := _VERSION_DIR.match(name)))

    def versions(self) -> list[int]:
        return [v for v in self._numbers() if self.has_version(v)]

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:09d}"

    def has_version(self, version: int) -> bool:
        return _is_complete(self.spark, self.path(version))

    def read(self, version: int | None = None) -> DataFrame | None:
        if version is None:
            version = self.latest_version()
        if version is None:
            return None
        return self.spark.read.parquet(self.path(version))

    def write(self, df: DataFrame, version: int | None = None, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as ``version`` (next free one by default) and return it read back.

        Reading the written files back cuts the lineage, so later stages of a
        job start from the snapshot instead of recomputing it.  The next free
        version also comes after half-written ones, which stay as they are.
        """
        if version is None:
            version = max(self._numbers(), default=-1) + 1
        path = self.path(version)
        if not self.has_version(version):
            df.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
