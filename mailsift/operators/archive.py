"""Archive (mbox) records to email rows, the way the archive import builds them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.dates import parse_rfc2822_wallclock
from mailsift.functions.text import archive_text
from mailsift.operators.selection import NO_SUBJECT, UNKNOWN_SENDER
from mailsift.sources.mbox import parse_records

SNIPPET_CHARS = 250
FULL_TEXT_CHARS = 30_000
RAW_BODY_CHARS = 50_000


def parse_archive(records: DataFrame) -> DataFrame:
    """Records with their parsed fields in column ``p``.

    The parse is a Python stage, so the result is cached by callers that use
    it more than once.
    """
    return records.select("record_id", "archive", "byte_offset", parse_records("raw").alias("p"))


def decode_headers(parsed: DataFrame) -> DataFrame:
    """Decoded subject and sender of every record, with the thread-mode defaults."""
    return parsed.select(
        "record_id",
        F.coalesce("p.subject", F.lit(NO_SUBJECT)).alias("subject"),
        F.coalesce("p.sender", F.lit(UNKNOWN_SENDER)).alias("sender"),
    )


def body_html_first(parsed: DataFrame) -> DataFrame:
    """Text and HTML bodies of every record; content is the HTML one when non-empty."""
    text = F.coalesce("p.text_body", F.lit(""))
    markup = F.coalesce("p.html_body", F.lit(""))
    return parsed.select(
        "record_id", text.alias("text_body"), markup.alias("html_body"),
        F.when(markup != "", markup).otherwise(text).alias("content"))


def archive_rows(parsed: DataFrame) -> DataFrame:
    """Email rows keyed by Message-ID for records that have one."""
    text = F.coalesce("p.text_body", F.lit(""))
    markup = F.coalesce("p.html_body", F.lit(""))
    cleaned = archive_text(F.when(markup != "", markup).otherwise(text))
    return parsed.where(F.col("p.message_id").isNotNull()).select(
        "record_id", "archive", "byte_offset",
        F.col("p.message_id").alias("thread_id"),
        F.coalesce("p.sender", F.lit(UNKNOWN_SENDER)).alias("sender"),
        F.coalesce("p.subject", F.lit(NO_SUBJECT)).alias("subject"),
        parse_rfc2822_wallclock(F.col("p.date_header")).alias("date"),
        F.substring(cleaned, 1, SNIPPET_CHARS).alias("snippet"),
        F.substring(cleaned, 1, FULL_TEXT_CHARS).alias("full_text"),
        F.substring(markup, 1, RAW_BODY_CHARS).alias("raw_body"),
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Records the import skips, with the reason."""
    return parsed.where(F.col("p.error").isNotNull()).select(
        F.lit("mbox").alias("source"), F.col("record_id").cast("string").alias("record_key"),
        F.col("p.error").alias("reason"))
