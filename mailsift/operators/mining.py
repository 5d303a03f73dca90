"""Rule mining: which senders and which terms reliably point to one category.

All counting is aggregation with map-side combine; rankings use
``row_number() <= k`` which Spark plans with a partial group limit before
the shuffle, so a category holding a large share of the data sends at most
``k`` candidates per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.terms import terms_found
from mailsift.operators.rules import MAX_RULES


def sender_counts(labeled: DataFrame) -> DataFrame:
    """Labelled rows per (category, exact sender); NULL senders are left out."""
    return (labeled.where(F.col("sender").isNotNull())
            .groupBy("category", "sender").agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def sender_purity(counts: DataFrame, min_count: int = 3, min_share: float = 0.8) -> DataFrame:
    """(category, sender) pairs holding at least ``min_count`` rows and more than
    ``min_share`` of the sender's labelled mail."""
    # Counts are already aggregated, so a sender's window holds at most one
    # row per category however much mail the sender wrote.
    w = Window.partitionBy("sender")
    return (
        counts.withColumn("sender_total", F.sum("n").over(w).cast("bigint"))
        .withColumn("share", F.col("n") / F.col("sender_total"))
        .where((F.col("n") >= min_count) & (F.col("share") > F.lit(min_share)))
        .select("category", "sender", "n", "sender_total", "share")
    )


def top_senders(pure: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent pure senders per category, ties by sender."""
    w = Window.partitionBy("category").orderBy(F.desc("n"), F.asc("sender"))
    return (pure.select("category", "sender", "n")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))


def top_features(term_weights: DataFrame, k: int = 500) -> DataFrame:
    """The ``k`` most important terms, ties by term; planned as a distributed top-k."""
    top = term_weights.select("term", "importance").orderBy(F.desc("importance"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("importance"), F.asc("term"))
    return top.withColumn("rank", F.row_number().over(w))


def candidate_terms(features: DataFrame, max_terms: int = MAX_RULES) -> list[str]:
    """The ranked candidate terms on the driver (at most ``k`` of them)."""
    rows = features.orderBy("rank").limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        raise ValueError(f"more than {max_terms} candidate terms")
    return [r["term"] for r in rows]


def term_hits(labeled: DataFrame, terms: list[str], text_col: str = "full_text") -> DataFrame:
    """(thread, term) pairs where the lower-cased text contains the term anywhere.

    The candidate list is bounded by the top-feature cut, so it travels with
    the plan; texts are lower-cased in the JVM and searched for all terms in
    one pass.  NULL text hits nothing.
    """
    if not terms:
        return labeled.select("thread_id", "category", F.lit(None).cast("string").alias("term")).limit(0)
    low = labeled.select("thread_id", "category", F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("__t"))
    hits = low.select("thread_id", "category",
                      F.explode_outer(terms_found(F.col("__t"), terms)).alias("term"))
    return hits.where(F.col("term").isNotNull())


def keyword_dominance(hits: DataFrame, min_docs: int = 6, ratio: float = 3) -> DataFrame:
    """Terms found in at least ``min_docs`` rows of a category and in more than
    ``ratio`` times as many rows of it as of all other categories together."""
    docs = hits.groupBy("category", "term").agg(F.count(F.lit(1)).cast("bigint").alias("docs"))
    w = Window.partitionBy("term")
    return (
        docs.withColumn("others", F.sum("docs").over(w).cast("bigint") - F.col("docs"))
        .where((F.col("docs") >= min_docs) & (F.col("docs") > F.lit(ratio) * F.col("others")))
        .select("category", "term", "docs", "others")
    )


def top_keywords(dominant: DataFrame, features: DataFrame, k: int = 30, min_chars: int = 4) -> DataFrame:
    """First ``k`` dominant terms per category in importance order; only then are
    terms shorter than ``min_chars`` dropped, so a short term still uses a slot."""
    ranked = dominant.join(features.select("term", F.col("rank").alias("__fr")), "term")
    w = Window.partitionBy("category").orderBy("__fr", "term")
    return (
        ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        .where(F.length("term") >= min_chars)
        .select("category", "term", F.col("rank").cast("int").alias("rank"))
    )


def distill_rules(senders: DataFrame, keywords: DataFrame) -> DataFrame:
    """One ordered rule list: sender rules, then keyword rules, each by category and rank.

    Senders are lower-cased with CR and LF turned into spaces; senders empty
    after that are dropped.  The list is bounded by the per-category caps, so
    numbering it in a single ordered window is cheap.
    """
    s = senders.select(
        F.lit(0).alias("__kind"), "category", "rank", F.lit("sender").alias("field"),
        F.translate(F.lower("sender"), "\r\n", "  ").alias("pattern"),
    ).where(F.col("pattern") != "")
    k = keywords.select(F.lit(1).alias("__kind"), "category", "rank",
                        F.lit("body").alias("field"), F.col("term").alias("pattern"))
    both = s.unionByName(k)
    w = Window.orderBy("__kind", "category", "rank")
    return both.select(F.row_number().over(w).cast("int").alias("priority"),
                       "field", "pattern", "category")
