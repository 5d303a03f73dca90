"""Near-duplicate detection with bottom-k sketches from one hash function."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.components import connected_components
from mailsift.llm.frames import append_columns, column, small_batches, written

RETAINED = 40   # values a sketch keeps
RUN = 3         # neighbouring values that form one inverted list
BLOCK = 2_000   # members of a list on each side of a block of comparisons
SHINGLES = 4_000_000    # and their shingles
_MEMBER = ["block", "list", "id", "n_shingles", "component", "is_row"]


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words, A-Z lower-cased.

    A text of fewer words is one shingle; one without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs = (runs ^ hashes[i:len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def _signed(values: np.ndarray) -> np.ndarray:
    return (values ^ np.uint64(1 << 63)).view(np.int64)


def sketches(df: DataFrame, width: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``whole`` (hash of the full set) and ``sketch``: the smallest values of each set, in order."""
    def make():
        def sketch(texts):
            sets = [shingles(t, width) for t in texts]
            whole = [xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) for s in sets]
            return [[len(s) for s in sets], whole, [_signed(s[:RETAINED]) for s in sets]]
        return sketch

    return append_columns(df.select(column(key).alias("doc_id"), column(text).alias("text")), "text",
                          {"n_shingles": "bigint", "whole": "bigint", "sketch": "array<bigint>"}, make, keep_text=False)


def _run_keys(sketches: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The inverted lists that sketches belong to, and whose they are: every run of neighbouring retained values.

    Two similar sets agree on almost all of their smallest values, so they share a run; sets that only share a passage
    rarely do.  Sets of five or fewer also go by runs of two, which one differing value cannot all break.
    """
    values, size = sketches.flatten().to_numpy().view(np.uint64), sketches.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(size)), size)
    owners, keys = [], []
    for n in (2, RUN):
        key = np.full(max(len(values) - n + 1, 0), n, np.uint64)
        for i in range(n):
            key = (key ^ values[i:len(key) + i]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        first, last = owner[:len(key)], owner[n - 1:n - 1 + len(key)]
        used = (first == last) & ((n == RUN) | (size[first] <= 5))
        owners.append(first[used])
        keys.append(key[used].view(np.int64))
    return np.concatenate(owners), np.concatenate(keys)


def _listed(classes: DataFrame) -> DataFrame:
    """``id``, ``n_shingles`` and ``list``: one row for each inverted list of a class."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            owner, keys = _run_keys(batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), batch.column(1).take(pa.array(owner)), pa.array(keys)],
                                             names=["id", "n_shingles", "list"])

    kind = classes.schema["id"].dataType.simpleString()
    return classes.select("id", "n_shingles", "sketch").mapInArrow(rows, f"id {kind}, n_shingles bigint, list bigint")


def _estimated(one: Column, two: Column) -> Column:
    """Jaccard similarity estimated on the sketch of the union, the smallest values of both sketches together."""
    union = F.slice(F.array_sort(F.array_union(one, two)), 1, RETAINED)
    return F.size(F.array_intersect(union, F.array_intersect(one, two))) / F.size(union)


def near_duplicates(df: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Texts with equal shingle sets form a class.  Classes whose sets have at least ``percent`` (80 or more) of their
    union in common are linked, and linked classes form a component, named by its smallest id; that row is kept.  Texts
    without words are linked with nothing.  Repeated ids get the same answer on each row.

    Classes that share a run of retained values meet in its inverted list.  Each is first compared with the most and the
    least central member of the list, by how many listings they share with others; that joins most copies of a text to
    it.  Whatever is then still outside a list's largest component is compared with all members of the list that it is
    not linked with yet.  Sketches rule out most pairs, the full sets decide the rest.  A pair just at the threshold has
    a chance of about 3 in 100,000 that its sketches rule it out.
    """
    prints = written(sketches(df, width, key, text), "sketches")
    classes = written(prints.where("n_shingles > 0").groupBy("whole", "n_shingles")
                      .agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")), "shingle-classes")
    listed = _listed(classes.where(f"n_shingles * 100 >= {percent} * (n_shingles + 1)"))
    shared = listed.groupBy("list").agg(F.count("*").alias("size")).where("size > 1")
    members = written(listed.join(shared, "list"), "sketch-lists")
    central = members.groupBy("id").agg(F.sum("size").alias("central"))
    rank, member = F.struct("central", -F.col("id")), F.struct("id", "n_shingles")
    leaders = (members.join(central, "id").groupBy("list")
               .agg(F.array_distinct(F.array(F.max_by(member, rank), F.min_by(member, rank))).alias("leaders")))
    ratio = F.least("n_shingles", "leader.n_shingles") * 100 >= percent * F.greatest("n_shingles", "leader.n_shingles")
    pairs = (members.join(leaders, "list").select("id", "n_shingles", F.explode("leaders").alias("leader"))
             .where((F.col("id") != F.col("leader.id")) & ratio)
             .select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b")).distinct())
    first = written(connected_components(_confirmed(pairs, classes, df, width, percent, key, text)), "first-components")
    links = _late_links(members, first, classes, df, width, percent, key, text)
    components = connected_components(first.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links))
    named = (classes.select("whole", "n_shingles", "id").join(components, "id", "left")
             .select("whole", "n_shingles", F.coalesce("component", "id").alias("id")))
    return (prints.drop("sketch").join(named, ["whole", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _least_estimate(percent: int) -> float:
    """The similarity a sketch must show for the full sets to be compared: 4.5 standard deviations below the threshold."""
    share = percent / 100
    return share - 4.5 * math.sqrt(share * (1 - share) / RETAINED)


def _late_links(members: DataFrame, components: DataFrame, classes: DataFrame, df: DataFrame, width: int, percent: int, key: str, text: str) -> DataFrame:
    """Links ``a``, ``b`` that join the components of list members which are similar enough.

    Both sides of a list, the members outside its largest component and all members, are dealt into blocks of bounded
    size; every block of one side meets every block of the other in a group of its own, so no task holds a whole list.
    Texts that share several lists are compared in one of them.  The sketches find the members of a block that have a
    possible partner in it; only these get their full sets, which decide.  A block gives no more links than it takes to
    join its members.
    """
    named = (members.where("size > 3").join(components, "id", "left")
             .select("list", "id", "n_shingles", "size", F.coalesce("component", "id").alias("component")))
    largest = (named.groupBy("list", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight")).groupBy("list")
               .agg(F.max_by(F.struct("component", "n", "weight"), F.struct("n", "component")).alias("largest"), F.sum("weight").alias("weight")))

    def blocks(n: Column, weight: Column) -> Column:
        return F.greatest(F.ceil(n / BLOCK), F.ceil(weight / SHINGLES))

    open_lists = (named.join(largest, "list").where("largest.n < size").withColumn("outside", F.col("component") != F.col("largest.component"))
                  .withColumn("rows", blocks(F.col("size") - F.col("largest.n"), F.col("weight") - F.col("largest.weight")))
                  .withColumn("columns", blocks(F.col("size"), F.col("weight"))))

    def side(rows: DataFrame, own: str, other: str, is_row: bool) -> DataFrame:
        here = F.pmod(F.xxhash64("id", "list"), F.col(own)).alias(own[0])
        there = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)).alias(other[0])
        return rows.select("list", "id", "n_shingles", "component", here, there, F.lit(is_row).alias("is_row")).select(
            F.xxhash64("list", "r", "c").alias("block"), *_MEMBER[1:])

    sides = side(open_lists.where("outside"), "rows", "columns", True).union(side(open_lists, "columns", "rows", False))
    kind = classes.schema["id"].dataType.simpleString()

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _groups(batches):
            one, two = np.nonzero(_possible(block, percent))
            is_row = block["is_row"].to_numpy()
            found = np.union1d(np.flatnonzero(is_row)[one], np.flatnonzero(~is_row)[two])
            yield from block.select(_MEMBER).take(pa.array(found)).to_batches()

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _groups(batches):
            one, two = _spanning(_similar(block, percent))
            is_row, ids = block["is_row"].to_numpy(), block["id"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.flatnonzero(is_row)[one])), ids.take(pa.array(np.flatnonzero(~is_row)[two]))],
                                             names=["a", "b"])

    def in_blocks(rows: DataFrame, sets: DataFrame) -> DataFrame:
        return rows.join(sets, "id").select(*_MEMBER, "sketch").repartition("block").sortWithinPartitions("block")

    likely = written(in_blocks(sides, classes.select("id", "sketch")).mapInArrow(possible, sides.select(_MEMBER).schema), "possible-members")
    full = written(_sets(df, likely.select(F.col("id").alias("doc_id")).distinct(), width, key, text), "possible-sets")
    return in_blocks(likely, full.withColumnRenamed("set", "sketch")).mapInArrow(linked, f"a {kind}, b {kind}")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The runs of rows with one value in the first column, which may span batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for at, end in zip(starts, starts[1:]):
            if at < end:
                if held and held[0].column(0)[0].as_py() != keys[at]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(at, end - at))
    if held:
        yield pa.Table.from_batches(held)


def _common(owner: np.ndarray, value: np.ndarray, is_row: np.ndarray) -> np.ndarray:
    """How many values each row of a block shares with each column; ``owner`` has a value's member."""
    values, number = np.unique(value, return_inverse=True)
    on_row = is_row[owner]
    # Values that only one side has are in no intersection.
    both = (np.bincount(number[on_row], minlength=len(values)) > 0) & (np.bincount(number[~on_row], minlength=len(values)) > 0)
    place = np.where(is_row, np.cumsum(is_row), np.cumsum(~is_row)) - 1
    inside = both[number]
    owner, on_row, number = owner[inside], on_row[inside], (np.cumsum(both) - 1)[number[inside]]
    common = np.zeros((int(is_row.sum()), int((~is_row).sum())), np.float32)
    for at in range(0, int(both.sum()), 2048):
        here = (number >= at) & (number < at + 2048)
        left, right = np.zeros((len(common), 2048), np.float32), np.zeros((common.shape[1], 2048), np.float32)
        left[place[owner[here & on_row]], number[here & on_row] - at] = 1
        right[place[owner[here & ~on_row]], number[here & ~on_row] - at] = 1
        common += left @ right.T
    return common


def _apart(block: pa.Table, percent: int) -> np.ndarray:
    """Which rows and columns of a block are in different components and close enough in size."""
    sizes, is_row = block["n_shingles"].to_numpy(), block["is_row"].to_numpy()
    components = np.unique(np.array(block["component"].to_pylist(), dtype=object), return_inverse=True)[1]
    one, two = sizes[is_row][:, None], sizes[~is_row]
    return (components[is_row][:, None] != components[~is_row]) & (np.minimum(one, two) * 100 >= percent * np.maximum(one, two))


def _possible(block: pa.Table, percent: int) -> np.ndarray:
    """Which rows and columns may be similar enough by their sketches and share no list with a smaller key than this one."""
    sketch, is_row = block["sketch"].combine_chunks(), block["is_row"].to_numpy()
    kept = sketch.value_lengths().to_numpy()
    common = _common(np.repeat(np.arange(len(kept)), kept), sketch.flatten().to_numpy(), is_row)
    union = kept[is_row][:, None] + kept[~is_row] - common
    fits = _apart(block, percent) & (common >= _least_estimate(percent) * np.minimum(RETAINED, union) - 1e-3)
    if fits.any():
        owner, keys = _run_keys(sketch)
        earlier = keys < block["list"][0].as_py()
        fits &= _common(owner[earlier], keys[earlier], is_row) == 0
    return fits


def _similar(block: pa.Table, percent: int) -> np.ndarray:
    """Which rows and columns of a block, with full sets, are similar enough."""
    sets, is_row = block["sketch"].combine_chunks(), block["is_row"].to_numpy()
    size = sets.value_lengths().to_numpy()
    common = _common(np.repeat(np.arange(len(size)), size), sets.flatten().to_numpy(), is_row)
    return _apart(block, percent) & (common * 100 >= percent * (size[is_row][:, None] + size[~is_row] - common))


def _spanning(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """As few links between rows and columns as join all that the given ones join."""
    one, two = [], []
    seen = [~linked.any(axis=1), ~linked.any(axis=0)]
    for start in np.flatnonzero(~seen[0]).tolist():
        if seen[0][start]:
            continue
        seen[0][start] = True
        waiting = [(0, start)]
        while waiting:
            side, at = waiting.pop()
            new = np.flatnonzero((linked[:, at] if side else linked[at]) & ~seen[1 - side]).tolist()
            seen[1 - side][new] = True
            waiting += [(1 - side, i) for i in new]
            (two if side else one).extend([at] * len(new))
            (one if side else two).extend(new)
    return one, two


def _sets(df: DataFrame, ids: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """``id`` and ``set``, the shingles of the texts named in ``ids``."""
    texts = df.select(column(key).alias("doc_id"), column(text).cast("string").alias("text")).join(ids, "doc_id", "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            made = pa.array([_signed(shingles(t, width)) for t in batch.column(1).to_pylist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), made], names=["id", "set"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(sets, f"id {kind}, set array<bigint>").dropDuplicates(["id"])


def _confirmed(pairs: DataFrame, classes: DataFrame, df: DataFrame, width: int, percent: int, key: str, text: str) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    one, two = (classes.select(F.col("id").alias(x), F.col("sketch").alias(f"s{x}")) for x in "ab")
    likely = written(pairs.join(one, "a").join(two, "b").where(_estimated(F.col("sa"), F.col("sb")) >= _least_estimate(percent)).select("a", "b"), "likely-pairs")
    needed = written(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "likely-ids")
    full = written(_sets(df, needed, width, key, text), "full-sets")
    both = (likely.join(full.select(F.col("id").alias("a"), F.col("set").alias("sa")), "a")
            .join(full.select(F.col("id").alias("b"), F.col("set").alias("sb")), "b"))
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where(common * 100 >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def keep_one_per_group(df: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``df`` without near-duplicates: of each group the text with the smallest id stays.

    Texts without words all stay.  Rows that repeat an id are one document, of which one row stays.
    """
    groups = near_duplicates(df, width, percent, key, text)
    gone = written(groups.where("not kept").select(F.col("doc_id").alias("__id")).distinct(), "near-duplicate-ids")
    repeated = written(groups.groupBy(F.col("doc_id").alias("__id")).agg(F.count("*").alias("n")).where("n > 1").select("__id"), "repeated-ids")
    same = column(key) == F.col("__id")
    rows = df.join(gone, same, "left_anti")
    return rows.join(repeated, same, "left_anti").union(rows.join(repeated, same, "left_semi").dropDuplicates([key]))
