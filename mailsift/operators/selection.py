"""Row selections and small aggregates over the stored email table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.text import is_hex_id, strip_whitespace, utf8_length

# Thread-mode defaults when a header is missing.
NO_SUBJECT = "No Subject"
UNKNOWN_SENDER = "Unknown Sender"


def training_set(emails: DataFrame) -> DataFrame:
    """Rows with a manual or machine label; the manual one wins.

    An empty string is a label, and labels are copied exactly (case and
    padding kept).
    """
    return (
        emails.where(F.col("manual_category").isNotNull() | F.col("ai_category").isNotNull())
        .select("thread_id", "sender", "full_text",
                F.coalesce("manual_category", "ai_category").alias("category"))
    )


def select_unlabeled(emails: DataFrame, limit: int = 200, reclassify: bool = False) -> DataFrame:
    """Mail still needing a label from the labelling model, lowest thread ids first.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a
    merge (TakeOrderedAndProject), so no full sort of the table happens.
    """
    cond = F.col("manual_category").isNull()
    if not reclassify:
        cond = cond & F.col("ai_category").isNull()
    out = emails.where(cond).select("thread_id", "sender", "subject", "snippet", "full_text")
    if limit <= 0:
        return out.limit(0)
    return out.orderBy("thread_id").limit(limit)


def select_for_scoring(emails: DataFrame) -> DataFrame:
    """Every row without a manual label ('' counts as a label)."""
    return emails.where(F.col("manual_category").isNull()).select("thread_id", "sender", "full_text")


def select_short_text(emails: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Rows whose text is NULL or shorter than ``min_bytes`` UTF-8 bytes."""
    n = utf8_length(F.col("full_text"))
    return emails.where(F.col("full_text").isNull() | (n < min_bytes)).select(
        "thread_id", n.alias("byte_length"))


def select_hex_ids(emails: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Short-text rows flagged by whether their id is a refetchable provider thread id."""
    return select_short_text(emails, min_bytes).select(
        "thread_id", is_hex_id(F.col("thread_id")).alias("refetchable"))


def sample_category(emails: DataFrame, category: str, n: int = 20) -> DataFrame:
    """First ``n`` rows (by thread id) a person filed under ``category``."""
    return (
        emails.where(F.col("manual_category") == F.lit(category))
        .select("thread_id", "sender", "subject", "snippet")
        .orderBy("thread_id").limit(n)
    )


def label_budget(emails: DataFrame, target: int = 2000) -> DataFrame:
    """Machine-labelled rows without a manual label, and labels still wanted to reach ``target``."""
    counted = emails.agg(
        F.count_if(F.col("ai_category").isNotNull() & F.col("manual_category").isNull())
        .cast("bigint").alias("ai_labelled"))
    return counted.select(
        "ai_labelled",
        F.greatest(F.lit(target).cast("bigint") - F.col("ai_labelled"), F.lit(0).cast("bigint"))
        .alias("budget"))


def distinct_categories(emails: DataFrame) -> DataFrame:
    """Distinct effective categories, trimmed of surrounding whitespace; case kept."""
    return (
        emails.where(F.col("manual_category").isNotNull() | F.col("ai_category").isNotNull())
        .select(strip_whitespace(F.coalesce("manual_category", "ai_category")).alias("category"))
        .distinct()
    )


def new_emails(incoming: DataFrame, emails: DataFrame) -> DataFrame:
    """Incoming rows whose thread id is not stored; repeats within the input stay."""
    stored = emails.select("thread_id")
    return incoming.join(stored, "thread_id", "left_anti").select(*incoming.columns)


def batch_categories(batch: DataFrame, emails: DataFrame, batch_key: str = "id") -> DataFrame:
    """Stored machine category of each fetched thread; manual labels are ignored.

    The batch side is small in a sync cycle; Catalyst broadcasts it when its
    statistics say so, and otherwise it is an ordinary shuffled join.
    """
    keys = batch.select(F.col(batch_key).alias("thread_id")).distinct()
    labelled = emails.where(F.col("ai_category").isNotNull() & (F.col("ai_category") != "")) \
        .select("thread_id", F.col("ai_category").alias("category"))
    return labelled.join(keys, "thread_id", "left_semi")
