"""Uniform shuffle of a corpus into shards of exact size."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsift.llm.frames import column, without, written


def draw_hypergeometric(rng: np.random.Generator, good: int, rest: int, taken: int) -> int:
    """How many of ``taken`` rows drawn without replacement from ``good + rest`` are good, at any population size."""
    low, high = max(0, taken - rest), min(good, taken)
    mean = taken * good / max(1, good + rest)
    reach = 20 + 12 * math.sqrt(mean + 1)
    k = np.arange(max(low, math.floor(mean - reach)), min(high, math.ceil(mean + reach)) + 1)
    ratios = np.log((good - k[:-1]) * 1.0) + np.log((taken - k[:-1]) * 1.0) - np.log(k[1:] * 1.0) - np.log(rest - taken + k[1:] * 1.0)
    logs = np.concatenate([[0.0], np.cumsum(ratios)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(weights, rng.random() * weights[-1], side="right").clip(0, len(k) - 1)])


def communication_matrix(parts: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """How many rows each partition sends to each shard, drawn as a uniform shuffle of all rows would have it.

    Row sums are the partitions' rows, column sums the shards' sizes.
    """
    rng = np.random.default_rng(seed)
    room, matrix = list(shards), []
    for n in parts:
        left, total, row = n, sum(room), []
        for s, free in enumerate(room):
            total -= free
            sent = draw_hypergeometric(rng, free, total, left) if total else left
            row.append(sent)
            left -= sent
            room[s] -= sent
        matrix.append(row)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, per_group: int = 1_000) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard): a uniform random order.

    Shard sizes are exact: they differ by one row at most.  Every input partition permutes its rows, deals its first
    ranks to shard 0, the next to shard 1 and so on, in the counts of a hypergeometric matrix; inside a shard the rows are
    permuted again, in random groups of about ``per_group`` so that no shard has to fit one task.  The driver sees one
    count per input partition, no rows.  Rows that are equal stay apart; columns with the new names are replaced.
    """
    spark = df.sparkSession
    kept = without(df, ["shard", "slot"])
    rows = df.select(*[column(c) for c in kept])
    mixed = F.xxhash64(F.lit(seed), *[column(c) for c in kept])
    ranked = rows.sortWithinPartitions(mixed).withColumn("__id", F.monotonically_increasing_id())
    dealt = written(ranked.withColumns({"__part": F.shiftright("__id", 33), "__rank": F.col("__id").bitwiseAND((1 << 33) - 1)}), "shard-ranks")
    parts = sorted((r["__part"], r["n"]) for r in dealt.groupBy("__part").agg(F.count("*").alias("n")).collect())
    total = sum(n for _, n in parts)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([n for _, n in parts], sizes, seed)
    ends = spark.createDataFrame([(p, np.cumsum(row).tolist()) for (p, _), row in zip(parts, matrix, strict=True)],
                                 "__part bigint, __ends array<bigint>")
    groups = max(1, round(total / shards / per_group))
    placed = (dealt.join(ends, "__part")
              .withColumn("shard", F.size(F.filter("__ends", lambda e: e <= F.col("__rank"))))
              .withColumn("__order", F.xxhash64(F.lit(seed + 1), "__id"))
              .withColumn("__group", F.pmod(F.xxhash64(F.lit(seed + 2), "__id"), F.lit(groups))))
    before = (placed.groupBy("shard", "__group").agg(F.count("*").alias("n"))
              .withColumn("__before", F.sum("n").over(Window.partitionBy("shard").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1))))
    inside = F.row_number().over(Window.partitionBy("shard", "__group").orderBy("__order", "__id"))
    return (placed.withColumn("__inside", inside).join(before.drop("n"), ["shard", "__group"])
            .select(*[column(c) for c in kept], "shard",
                    (F.coalesce("__before", F.lit(0)) + F.col("__inside") - 1).cast("bigint").alias("slot")))
