"""A Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.frames import column, written

FAN_OUT = 8     # nodes that one digest of the next level covers
_DIGITS = 3     # bits of a rank that choose a child
_PATH = "array<struct<left: string, right: string>>"


def digest_of(*values: Column) -> Column:
    """SHA-256 of some values, each as its length in bytes, a colon and its text; NULL is a dash.  In lower-case hex."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


@dataclass
class Tree:
    """Hash trees of one or more branches.

    ``leaves``: the rows with their ``branch`` and ``rank`` in it; ``roots``: ``branch``, ``digest`` and ``height`` of each
    tree; ``levels``: the tables of ``digest`` and ``children``, from the one above the leaves to the top.
    """

    leaves: DataFrame
    roots: DataFrame
    levels: list[DataFrame]


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``rank`` in its ``branch``, from 0, and the ``size`` of the branch.

    The rows are sorted by range over all tasks; a row's rank is its place in its range plus the sizes of the branch's
    earlier ranges.  No task holds a whole branch.
    """
    place = F.monotonically_increasing_id()
    placed = written(rows.repartitionByRange("branch", *order).sortWithinPartitions("branch", *order)
                     .withColumn("place", place).withColumn("range", F.shiftright("place", 33)), "ranked-leaves")
    ranges = placed.groupBy("branch", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("branch").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("branch", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                            F.sum("n").over(Window.partitionBy("branch")).alias("size"))
    return placed.join(offsets, ["branch", "range"]).withColumn("rank", F.col("place") + F.col("shift")).drop("place", "range", "shift")


def build_trees(rows: DataFrame, order: list[str]) -> Tree:
    """Hash the ``digest`` of the rows of every ``branch``, in the given order, up to one root for each branch.

    Every ``FAN_OUT`` neighbours, fewer at the end of a level, become the digest of their digests until one is left; a single
    row is its own root.  Rows that are equal in ``order`` may come in any order, so it should end with ``digest``.
    """
    leaves = written(_ranked(rows, order), "manifest-leaves")
    nodes, levels = leaves.select("branch", "rank", "digest", "size", F.lit(0).alias("height")), []
    largest = leaves.agg(F.max("size")).first()[0] or 0
    roots = nodes.where("size = 1")
    while largest > 1:
        largest = -(-largest // FAN_OUT)
        above = (nodes.where("size > 1").groupBy("branch", F.shiftright("rank", _DIGITS).alias("rank"))
                 .agg(F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"), F.first("size").alias("size")))
        nodes = written(above.select("branch", "rank", F.sha2(F.concat_ws("", "children"), 256).alias("digest"), "children",
                                     F.ceil(F.col("size") / FAN_OUT).alias("size"), F.lit(len(levels) + 1).alias("height")), "manifest-nodes")
        # Equal subtrees have one record.
        levels.append(nodes.groupBy("digest").agg(F.first("children").alias("children")))
        roots = roots.union(nodes.where("size = 1").select(*roots.columns))
    return Tree(leaves, written(roots.select("branch", "digest", "height"), "manifest-roots"), levels)


def prove(tree: Tree, above: DataFrame | None = None) -> DataFrame:
    """The leaves with ``path``: the digests left and right of each node on the way from the leaf to the root.

    The requests start at the root.  At every level the node's children are looked up by its digest, and the leaf's rank,
    read in base ``FAN_OUT`` from its first digit on, says which child comes next; the others join the path.  Leaves with
    the same first digits go down together and part at the last one.  At the end the path is reversed.  ``above`` may give
    the path of every branch's root in a tree of branches (``branch``, ``path``); it is continued.
    """
    roots = tree.roots.withColumn("path", F.array().cast(_PATH)) if above is None else tree.roots.join(
        above.select("branch", F.reverse("path").alias("path")), "branch")
    start = roots.withColumn("rank", F.lit(0).cast("bigint"))
    at, found = ["branch", "rank", "digest", "path"], None
    for height in range(len(tree.levels), 0, -1):
        entering = start.where(F.col("height") == height).select(*at)
        asked = entering if found is None else found.union(entering)
        found = asked.join(tree.levels[height - 1], "digest")
        if height > 1:
            found = (found.select("branch", "rank", "path", "children", F.posexplode("children").alias("digit", "digest"))
                     .select("branch", (F.col("rank") * FAN_OUT + F.col("digit")).alias("rank"), "digest", _longer("path", "digit").alias("path")))
    alone = tree.leaves.where("size = 1").join(start.select("branch", "path"), "branch")
    if found is None:
        return alone.withColumn("path", F.reverse("path"))
    parents = found.select("branch", F.col("rank").alias("parent"), "children", "path")
    last = (tree.leaves.where("size > 1").withColumn("parent", F.shiftright("rank", _DIGITS)).join(parents, ["branch", "parent"])
            .withColumn("digit", F.col("rank").bitwiseAND(FAN_OUT - 1).cast("int")).withColumn("path", _longer("path", "digit")))
    return last.select(*alone.columns).union(alone).withColumn("path", F.reverse("path"))


def _longer(path: str, digit: str) -> Column:
    """A path with the ``children`` before and after the one that ``digit`` chooses."""
    left, right = F.slice("children", F.lit(1), F.col(digit)), F.slice("children", F.col(digit) + 2, F.lit(FAN_OUT))
    step = F.struct(F.concat_ws("", left).alias("left"), F.concat_ws("", right).alias("right"))
    return F.concat(path, F.array(step))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def manifest(df: DataFrame, branch: str = "lang", key: str = "doc_id", fields: list[str] | None = None,
             checked: dict[str, Column] | None = None) -> DataFrame:
    """``key``, ``leaf``, ``subroot``, ``root`` and ``path`` for every row.

    A leaf is the digest of the row's ``fields`` (all columns by default).  The rows of each ``branch`` value, ordered by
    ``key``, form a tree; the roots of these trees, ordered by the value (NULL first), form the tree of the dataset.
    ``checked`` adds columns computed from the input rows, such as the digest of a received copy.  Repeated rows are
    leaves of their own; an empty table gives no rows.
    """
    # A NULL branch sorts before all others and differs from an empty one.
    name = F.coalesce(F.concat(F.lit("="), column(branch).cast("string")), F.lit(""))
    extra = checked or {}
    rows = df.select(name.alias("branch"), column(key).alias("key"), digest_of(*[column(f) for f in fields or df.columns]).alias("digest"),
                     *[value.alias(f"checked_{c}") for c, value in extra.items()])
    branches = build_trees(rows, ["key", "digest"])
    whole = build_trees(branches.roots.select(F.lit("").alias("branch"), F.col("branch").alias("name"), "digest"), ["name"])
    top = whole.roots.select("branch", F.col("digest").alias("root"))
    above = written(prove(whole).join(top, "branch").select(F.col("name").alias("branch"), F.col("digest").alias("subroot"), "root", "path"),
                    "manifest-branches")
    return (prove(branches, above).join(above.select("branch", "subroot", "root"), "branch")
            .select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path",
                    *[F.col(f"checked_{c}").alias(c) for c in extra]))
