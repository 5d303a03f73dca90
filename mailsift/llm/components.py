"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.frames import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every id in the edges ``a``, ``b``.

    Alternates the large-star and small-star steps: every id hands its neighbours to the smallest one it knows, until
    nothing changes.  Each round is written to the shared folder; no component is ever held in one task.
    """
    now = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    mark = _mark(now)
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a").select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e"))
                 .select(F.col("e.b").alias("a"), F.col("e.m").alias("b")).where("a <> b").distinct())
        now = written(small, "component-edges")
        before, mark = mark, _mark(now)
        if mark == before:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(now.select("b", "b").distinct())


def _mark(edges: DataFrame) -> tuple:
    """A fingerprint of an edge table that does not depend on its order."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
