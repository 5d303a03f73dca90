"""Best-fit packing of documents into fixed-length training sequences."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.bpe import WordCache
from mailsift.llm.frames import append_columns, column, written
from mailsift.session import ship_package


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and offset of every item, and the fill of every bin.

    Items are taken from the longest down, equal ones in their given order, and each goes into the
    fullest bin that still has room.  A bit mask of the free sizes in use finds that bin.
    """
    place, offset, fill = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    sizes = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = sizes >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            b = free[room].pop()
            if not free[room]:
                sizes ^= 1 << room
        else:
            room, b = capacity, len(fill)
            fill.append(0)
        place[i], offset[i] = b, fill[b]
        fill[b] += need
        if room > need:
            free[room - need].append(b)
            sizes |= 1 << (room - need)
    return place, offset, np.array(fill, np.int64)


def _ids(ids: list[int]) -> bytes:
    """Token ids as little-endian 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def cut_into_pieces(df: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Tokenise every document, close it with ``end_id`` and cut what is longer than a sequence.

    One row per piece: ``piece`` counts from 0, ``start`` is the number of the document's ids before it,
    ``ids_crc32`` the checksum of its ids.  All pieces of a cut document are full but the first; a NULL or empty text
    gives one piece that holds ``end_id`` alone.  The pieces are written down, so the workers that hold a tokenizer are done before others start to pack.
    """
    last = _ids([end_id])

    def make():
        cache = WordCache(tokenizer, _ids)

        def pieces(texts):
            starts, sums = [], []
            for t in texts:
                ids = b"".join(cache.parts(t) if t else []) + last
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                starts.append(cuts)
                sums.append([zlib.crc32(memoryview(ids)[4 * a:4 * b]) for a, b in zip(cuts, cuts[1:])])
            return [starts, sums]
        return pieces

    cut = append_columns(df.select(column(id_column).alias("doc_id"), column(text).alias("text")), "text",
                         {"cuts": "array<bigint>", "sums": "array<bigint>"}, make, keep_text=False)
    pieces = (cut.select("doc_id", "cuts", F.posexplode("sums").alias("piece", "ids_crc32"))
              .select("doc_id", "piece", F.get("cuts", F.col("piece")).alias("start"),
                      (F.get("cuts", F.col("piece") + 1) - F.get("cuts", F.col("piece"))).alias("length"), "ids_crc32"))
    return written(pieces, "token-pieces")


def _groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[list[pa.RecordBatch]]:
    """Neighbouring batches together, about ``rows`` rows at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield held
            held = []
    if held:
        yield held


def _pack_tasks(items: DataFrame, capacity: int, level: int, rows: int = 500_000) -> DataFrame:
    """Pack the ``length`` of the rows of each task; adds ``bin`` and ``place``.

    A task packs about ``rows`` rows at a time, which bounds what it holds however large its partition is.
    """
    ship_package(items.sparkSession)
    names = items.columns + ["bin", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = (level << 56) + (TaskContext.get().partitionId() << 32)
        for held in _groups(batches, rows):
            lengths = np.concatenate([b.column("length").to_numpy(zero_copy_only=False) for b in held])
            bins, places, fills = best_fit(lengths, capacity)
            bins += first
            first += len(fills)
            at = 0
            for b in held:
                to = at + b.num_rows
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(bins[at:to]), pa.array(places[at:to])], names=names)
                at = to

    return items.mapInArrow(run, items.withColumns({"bin": F.lit(0).cast("bigint"), "place": F.lit(0).cast("bigint")}).schema)


def pack(pieces: DataFrame, capacity: int, nearly_full: float = 0.99, fan_in: int = 16, rows: int = 250_000) -> DataFrame:
    """Give every piece a ``sequence_id`` and a gapless ``offset`` in few sequences of ``capacity`` tokens.

    The pieces are dealt evenly over tasks of about ``rows`` rows, so each task sees the corpus's mix of lengths however
    the input was clustered, and packs its own pieces best-fit.  Bins filled to ``nearly_full`` are finished, and so are
    those that cannot take even the smallest other bin.  The rest go up a tree as items of their own: ``fan_in`` tasks
    meet in one, which packs their bins best-fit again, until one task is left or the open bins no longer get fewer.  No
    task holds more than its share of bins, and no piece is dropped.  ``length`` must be from 1 to ``capacity``.
    """
    tasks = max(1, -(-pieces.count() // rows))
    placed = written(_pack_tasks(pieces.repartition(tasks), capacity, 0), "packed-pieces")
    bins, moves, level = placed, None, 0
    while tasks > 1:
        level += 1
        fills = bins.groupBy("bin").agg(F.sum("length").alias("length")).where(F.col("length") < nearly_full * capacity)
        smallest = fills.agg(F.min("length")).first()[0]
        if smallest is None:
            break
        open_bins = fills.where(F.col("length") + smallest <= capacity)
        meeting = max(-(-tasks // fan_in), -(-open_bins.count() // rows))
        if meeting >= tasks:
            break
        tasks = meeting
        met = (open_bins.select(F.col("bin").alias("child"), "length", F.pmod(F.xxhash64("bin"), F.lit(tasks)).alias("task"))
               .repartition(tasks, "task").sortWithinPartitions("length", "child"))
        bins = written(_pack_tasks(met, capacity, level), "packed-bins")
        moved = bins.select("child", "bin", "place")
        if moves is None:
            moves = moved
        else:
            up = moved.select(F.col("child").alias("bin"), F.col("bin").alias("parent"), F.col("place").alias("shift"))
            moves = moves.join(up, "bin", "left").select(
                "child", F.coalesce("parent", "bin").alias("bin"), (F.col("place") + F.coalesce("shift", F.lit(0))).alias("place"))
    if moves is None:
        return placed.withColumnsRenamed({"bin": "sequence_id", "place": "offset"})
    final = moves.select("child", F.col("bin").alias("top"), F.col("place").alias("shift"))
    return (placed.join(final, placed.bin == final.child, "left")
            .select(*pieces.columns, F.coalesce("top", "bin").alias("sequence_id"),
                    (F.col("place") + F.coalesce("shift", F.lit(0))).alias("offset")))
