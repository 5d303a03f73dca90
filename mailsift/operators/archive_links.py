"""Archive mail that belongs to a mailbox thread.

The archive import keys mail by its Message-ID (``<...>``), the mailbox import by thread id.  Mail that came both ways is
stored twice, and mail that came from the archive alone has no thread to label.  The Message-ID of a thread's first message
tells which archive row is the same mail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.headers import header_last
from mailsift.operators.messages import has_messages
from mailsift.sources.tables import EMAIL_COLUMNS


def is_archive_id(key: Column) -> Column:
    return key.startswith("<")


def first_message_ids(threads: DataFrame) -> DataFrame:
    """(thread_id, target): Message-ID of each thread's first message, and the thread.

    Each thread gets one Message-ID and each Message-ID one thread; where documents disagree, the first in string order counts.
    """
    found = threads.where(has_messages(threads) & ~is_archive_id(F.col("id"))).select(
        "id", header_last(F.col("messages")[0]["payload"]["headers"], "message-id").alias("message_id"))
    one_each = found.where(is_archive_id(F.col("message_id"))).groupBy("id").agg(F.min("message_id").alias("thread_id"))
    return one_each.groupBy("thread_id").agg(F.min("id").alias("target"))


def archive_links(emails: DataFrame, threads: DataFrame) -> DataFrame:
    """The archive rows with a thread: its id as ``target``, whether it is ``stored`` already, and the row's labels."""
    rows = emails.where(is_archive_id(F.col("thread_id"))).select(
        "thread_id", F.struct("manual_category", "ai_category", "ai_confidence").alias("labels"))
    stored = emails.select(F.col("thread_id").alias("target"), F.lit(True).alias("stored"))
    return rows.join(first_message_ids(threads), "thread_id").join(stored, "target", "left").select(
        "thread_id", "target", F.coalesce("stored", F.lit(False)).alias("stored"), "labels")


def follow_links(emails: DataFrame, links: DataFrame, now: Column) -> DataFrame:
    """The email table after the move.

    An archive row takes the id of its thread.  If the thread is stored, the archive row goes instead, and the thread's row
    takes its manual category and its machine category with the confidence, each only where it has none (NULL; an empty
    string is a label).  Rows with a new value get ``now`` as ``updated_at``.
    """
    # Archive ids and thread ids never meet, so one join serves both sides of a link.
    nothing = F.lit(None)
    moved = links.select("thread_id", F.col("stored").alias("goes"), F.col("target").alias("new_id"), nothing.alias("labels"))
    given = links.where("stored").select(F.col("target").alias("thread_id"), F.lit(False).alias("goes"), nothing.alias("new_id"), "labels")
    rows = emails.join(moved.unionByName(given), "thread_id", "left").where(~F.coalesce("goes", F.lit(False)))
    scored = F.col("ai_category").isNotNull() | F.col("labels").isNull()
    new = {
        "thread_id": F.coalesce("new_id", "thread_id"),
        "manual_category": F.coalesce("manual_category", "labels.manual_category"),
        "ai_category": F.when(scored, F.col("ai_category")).otherwise(F.col("labels.ai_category")),
        "ai_confidence": F.when(scored, F.col("ai_confidence")).otherwise(F.col("labels.ai_confidence")),
    }
    same = F.struct(*new).eqNullSafe(F.struct(*[c.alias(n) for n, c in new.items()]))
    new["updated_at"] = F.when(same, F.col("updated_at")).otherwise(now)
    return rows.select(*[new.get(c, F.col(c)).alias(c) for c in EMAIL_COLUMNS])
