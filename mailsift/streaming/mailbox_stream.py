"""Keeps the mailbox table in line with thread documents as they are delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.plans.workspace import Workspace
from mailsift.sources.tables import MAILBOX_COLUMNS
from mailsift.sources.threads import parse_documents
from mailsift.streaming.changes import ChangeLog
from mailsift.streaming.merge_stream import run_available

# Delivery that a document came with; one without a number counts as the first.
ORDER = "__order"

# What the mailbox keeps of a document; the texts are not read.
LABEL_STATE = T.StructType([
    T.StructField("historyId", T.StringType()),
    T.StructField("messages", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("labelIds", T.ArrayType(T.StringType())),
        T.StructField("snippet", T.StringType()),
        T.StructField("internalDate", T.StringType()),
    ]))),
])

# The last millisecond of the year 9999; later dates count as absent.
LAST_MILLISECOND = 253_402_300_799_999


def _sent_at(text: Column) -> Column:
    """Epoch milliseconds given as text; NULL unless a whole number."""
    millis = F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))
    return F.timestamp_millis(F.when(F.abs(millis) <= LAST_MILLISECOND, millis))


def message_rows(latest: DataFrame) -> DataFrame:
    """Mailbox rows of documents ``(thread_id, messages)``, one per message id; of repeated ids the last counts."""
    named = F.filter("messages", lambda m: m["id"].isNotNull())
    rows = latest.select("thread_id", F.posexplode(named).alias("place", "message"))
    last = rows.groupBy("thread_id", F.col("message.id").alias("message_id")).agg(F.max_by("message", "place").alias("message"))
    return last.select("message_id", "thread_id", F.coalesce("message.labelIds", F.array().cast("array<string>")).alias("label_ids"),
                       _sent_at(F.col("message.internalDate")).alias("internal_date"))


def _last_documents(threads: DataFrame, order: str) -> DataFrame:
    """The document of each thread that was delivered last."""
    return threads.groupBy("thread_id").agg(F.max(F.struct(order, "messages")).alias("last")).select(
        "thread_id", F.col("last")[order].alias(ORDER), "last.messages")


class MailboxMirror:
    """``foreachBatch`` handler: a delivered document replaces all mailbox rows of its thread.

    A batch keeps the last document of each of its threads with its place in the order of delivery, so an older or
    repeated document changes nothing, whichever batch brings it.  The mailbox is merged with them once, by ``mailbox``.
    """

    def __init__(self, ws: Workspace, mailbox: DataFrame, buckets: int = 64):
        self.ws = ws
        self.base = mailbox.select(*MAILBOX_COLUMNS)
        self.table = ChangeLog(ws.spark, ws.path("mirror"), f"thread_id STRING, {ORDER} BIGINT, messages {LABEL_STATE['messages'].dataType.simpleString()}", buckets)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.committed(batch_id):
            return
        threads, rejects = parse_documents(batch, self.ws.table(f"parsed/batch={batch_id}"), schema=LABEL_STATE)
        self.ws.table(f"quarantine/batch={batch_id}").write(rejects, 0)
        if threads.isEmpty():
            self.table.mark(batch_id)
            return
        self.table.add(_last_documents(threads.withColumnRenamed("id", "thread_id"), "delivery_id"), batch_id)

    def mailbox(self) -> DataFrame:
        """The mailbox after the batches so far, one row per message."""
        latest = _last_documents(self.table.read(), ORDER)
        kept = self.base.join(latest.select("thread_id"), "thread_id", "left_anti").select(*MAILBOX_COLUMNS)
        return kept.unionByName(message_rows(latest))


def mirror_mailbox(source: DataFrame, mailbox: DataFrame, ws: Workspace, buckets: int = 64) -> DataFrame:
    """Catch up with everything delivered so far; returns the mailbox afterwards."""
    mirror = MailboxMirror(ws, mailbox, buckets)
    run_available(source.writeStream.foreachBatch(mirror), ws.path("checkpoint"))
    return mirror.mailbox()
