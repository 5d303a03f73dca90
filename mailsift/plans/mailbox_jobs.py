"""Jobs over the mailbox snapshot: searches, labelling, purging and read marking."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import mailbox as mb
from mailsift.operators.labeling import OFFERED_CATEGORIES
from mailsift.plans.workspace import DEFAULT_NOW, Workspace, ts_literal
from mailsift.sources.tables import EMAIL_COLUMNS, emails_table, read_table


def mailbox_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per thread: unread in inbox, unread anywhere, carries a user label."""
    return mb.mailbox_search(read_table(spark, tables_dir, "mailbox"),
                             read_table(spark, tables_dir, "label_catalog"))


def resolve_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label id of every stored machine category; new names are added to the catalog."""
    catalog = read_table(spark, tables_dir, "label_catalog")
    ws = Workspace(spark, "resolve_labels")
    resolved = ws.publish("resolved", mb.resolve_labels(
        mb.machine_categories(emails_table(spark, tables_dir)), catalog))
    ws.publish("label_catalog", mb.next_catalog(catalog, resolved))
    return resolved


def apply_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add each thread's machine category label to all its messages; log the actions."""
    emails = emails_table(spark, tables_dir)
    catalog = read_table(spark, tables_dir, "label_catalog")
    ws = Workspace(spark, "apply_labels")
    resolved = ws.publish("resolved", mb.resolve_labels(mb.machine_categories(emails), catalog))
    ws.publish("label_catalog", mb.next_catalog(catalog, resolved))
    labels = mb.thread_labels(emails.select("thread_id", F.col("ai_category").alias("category")),
                              resolved)
    nxt, actions = mb.add_thread_labels(read_table(spark, tables_dir, "mailbox"), labels)
    out = ws.publish("mailbox", nxt)
    ws.log("actions", actions)
    return out


def purge_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete categoriser labels everywhere; publish mailbox and catalog, report the count."""
    ws = Workspace(spark, "purge_labels")
    nxt, catalog, purged = mb.purge_labels(read_table(spark, tables_dir, "mailbox"),
                                           read_table(spark, tables_dir, "label_catalog"),
                                           emails_table(spark, tables_dir))
    ws.publish("label_catalog", catalog)
    ws.report("labels_deleted", purged.agg(F.count(F.lit(1)).cast("bigint").alias("labels_deleted")))
    return ws.publish("mailbox", nxt)


def mark_read(spark: SparkSession, tables_dir: str, level: str = "thread") -> DataFrame:
    """Remove the unread label everywhere; log actions and report how many were marked."""
    ws = Workspace(spark, "mark_read")
    nxt, actions = mb.mark_read(read_table(spark, tables_dir, "mailbox"), level)
    ws.log("actions", actions)
    ws.report("marked_read", ws.read_log("actions").agg(
        F.count(F.lit(1)).cast("bigint").alias("marked_read")))
    return ws.publish("mailbox", nxt)


def clean_mailbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purge categoriser labels, then mark everything read."""
    ws = Workspace(spark, "clean_mailbox")
    purged_mb, catalog, purged = mb.purge_labels(read_table(spark, tables_dir, "mailbox"),
                                                 read_table(spark, tables_dir, "label_catalog"),
                                                 emails_table(spark, tables_dir))
    ws.publish("label_catalog", catalog)
    step = ws.publish("mailbox", purged_mb)
    nxt, actions = mb.mark_read(step, "message")
    ws.log("actions", actions)
    ws.report("clean", purged.agg(F.count(F.lit(1)).cast("bigint").alias("labels_deleted")).crossJoin(
        ws.read_log("actions").agg(F.count(F.lit(1)).cast("bigint").alias("marked_read"))))
    return ws.publish("mailbox", nxt)


def relabel_mailbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every message with the stored category of its thread and drop outdated category labels; returns the changes."""
    ws = Workspace(spark, "relabel_mailbox")
    nxt, changes, catalog = mb.relabel(read_table(spark, tables_dir, "mailbox"), emails_table(spark, tables_dir),
                                       read_table(spark, tables_dir, "label_catalog"))
    ws.publish("mailbox", nxt)
    ws.publish("label_catalog", catalog)
    return ws.publish("changes", changes)


def adopt_corrections(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Take categories that people set in the mailbox over as manual categories; publish the email table and the corrections."""
    ws = Workspace(spark, "adopt_corrections")
    emails = emails_table(spark, tables_dir)
    found = ws.publish("corrections", mb.corrections(read_table(spark, tables_dir, "mailbox"), read_table(spark, tables_dir, "label_catalog"),
                                                     emails, OFFERED_CATEGORIES)).select("thread_id", "new")
    joined = emails.join(found, "thread_id", "left")
    new = {"manual_category": F.coalesce("new", "manual_category"),
           "updated_at": F.when(F.col("new").isNotNull(), ts_literal(now)).otherwise(F.col("updated_at"))}
    return ws.publish("emails", joined.select(*[new.get(c, F.col(c)).alias(c) for c in EMAIL_COLUMNS]))
