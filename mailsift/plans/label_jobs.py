"""Jobs around the external labelling model: requests, reply parsing, outcomes and merging."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import labeling, merge
from mailsift.plans.workspace import DEFAULT_NOW, Workspace, ts_literal
from mailsift.sources.tables import emails_table, read_table


def label_requests(spark: SparkSession, tables_dir: str, target: int = 2000,
                   batch_size: int = 10) -> DataFrame:
    """Batched labelling requests within the budget; stored before any call is made."""
    ws = Workspace(spark, "label_requests")
    requests = ws.publish("requests", labeling.label_requests(
        emails_table(spark, tables_dir), target, batch_size))
    ws.publish("payloads", labeling.request_payloads(requests))
    return requests


def parse_label_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted judgements from the logged labelling replies."""
    return labeling.parse_label_replies(read_table(spark, tables_dir, "label_replies"))


def labeler_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each labelling batch ended."""
    return labeling.labeler_outcomes(read_table(spark, tables_dir, "label_replies"))


def merge_label_predictions(spark: SparkSession, tables_dir: str,
                            now: datetime = DEFAULT_NOW) -> DataFrame:
    """Store accepted judgements as machine labels; publish the new email snapshot."""
    preds = labeling.accepted_predictions(read_table(spark, tables_dir, "label_replies"))
    merged = merge.merge_predictions(emails_table(spark, tables_dir), preds, ts_literal(now))
    return Workspace(spark, "merge_label_predictions").publish("emails", merged)


def _labeler(spark: SparkSession, tables_dir: str, labeler):
    """The given labeller, or one that answers offline from the hand-kept rule list."""
    return labeler or labeling.RuleLabeler.from_table(read_table(spark, tables_dir, "filter_rules"))


def teach(spark: SparkSession, tables_dir: str, labeler=None, target: int = 2000, batch_size: int = 10,
          now: datetime = DEFAULT_NOW, folder: str | None = None, concurrency: int = 8) -> DataFrame:
    """Label unlabelled mail up to ``target`` with an external labeller and store the results.

    Requests are stored first, every reply is stored as it arrives, and only accepted judgements reach the email table.
    ``concurrency`` batches are sent at a time.  Without a labeller the offline rule labeller answers.  A run that is
    given a ``folder`` (shared by the cluster) can be stopped and started again: it repeats no answered call.
    """
    ws = Workspace(spark, "teach", folder)
    emails = emails_table(spark, tables_dir)
    # Each table is written once under a fixed version; a restarted run reads it back.
    requests = ws.publish("requests", labeling.label_requests(emails, target, batch_size), 0)
    payloads = ws.publish("payloads", labeling.request_payloads(requests), 0)
    replies = ws.publish("label_replies", labeling.call_labeler(
        payloads.repartition(concurrency), _labeler(spark, tables_dir, labeler), journal=ws.path("calls")), 0)
    preds = labeling.accepted_predictions(replies)
    return ws.publish("emails", merge.merge_predictions(emails, preds, ts_literal(now)), 0)


def resume_teach(spark: SparkSession, tables_dir: str, labeler=None, now: datetime = DEFAULT_NOW,
                 folder: str | None = None, concurrency: int = 8) -> DataFrame:
    """Go on with stopped labelling runs from their stored requests and replies; returns the mail that was asked about.

    Judgements received so far are stored first.  Then the labeller is called for the mail that still has no label, and what
    it answers is logged and stored in the next snapshot of the email table.
    """
    ws = Workspace(spark, "resume_teach", folder)
    replies = read_table(spark, tables_dir, "label_replies")
    emails = ws.publish("emails", merge.merge_predictions(
        emails_table(spark, tables_dir), labeling.accepted_predictions(replies), ts_literal(now)), 0)
    asked = ws.publish("asked", labeling.still_to_ask(read_table(spark, tables_dir, "teach_requests"), replies, emails), 0)
    requests = emails.join(asked, "thread_id").select(F.col("batch_id").alias("batch_no"), "position", "thread_id", "sender", "subject", "snippet",
                                                      F.substring(F.coalesce("full_text", F.lit("")), 1, labeling.REQUEST_TEXT_CHARS).alias("text"))
    payloads = ws.publish("payloads", labeling.request_payloads(requests).join(asked.select("batch_id", "attempt").distinct(), "batch_id"), 0)
    answers = ws.publish("label_replies", labeling.call_labeler(
        payloads.repartition(concurrency), _labeler(spark, tables_dir, labeler), journal=ws.path("calls")), 0)
    ws.publish("emails", merge.merge_predictions(emails, labeling.accepted_predictions(answers), ts_literal(now)), 1)
    return asked.select("thread_id", "batch_id", "run_id", F.col("attempt").cast("int").alias("attempt"))


def teach_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each labelling run sent, got back and could use."""
    return labeling.teach_outcomes(read_table(spark, tables_dir, "teach_requests"), read_table(spark, tables_dir, "label_replies"))
