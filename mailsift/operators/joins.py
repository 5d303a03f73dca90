"""Join helpers: broadcast a side only after measuring it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes (``spark.sql.autoBroadcastJoinThreshold``)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", str(DEFAULT_BROADCAST_BYTES))
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024 ** 2, "mb": 1024 ** 2, "g": 1024 ** 3, "gb": 1024 ** 3}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)


def measured_bytes(df: DataFrame) -> int:
    """Approximate in-memory size of ``df``: the summed text length of every value.

    One aggregate action over the (small) side that is a broadcast candidate.
    """
    sizes = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + F.lit(8)
             for c in df.columns]
    total = sizes[0]
    for s in sizes[1:]:
        total = total + s
    row = df.agg(F.sum(total.cast("bigint")).alias("b")).first()
    return int(row["b"] or 0)


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Whether ``df`` is small enough to ship to every executor."""
    limit = broadcast_limit(df.sparkSession) if max_bytes is None else max_bytes
    if limit <= 0:
        return False
    return measured_bytes(df) <= limit
