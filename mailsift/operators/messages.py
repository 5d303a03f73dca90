"""Exported thread documents: first message, headers, dates, MIME parts and bodies.

Everything here is a projection over the nested ``messages`` array built from
Spark's array functions, so it runs inside the JVM without a shuffle; only
HTML entity unescaping calls Python, and only for rows whose body is HTML.
The MIME tree is three levels deep (payload, parts, their parts), matching
the explicit schema the thread reader uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions.dates import parse_rfc2822_wallclock
from mailsift.functions.headers import header_last
from mailsift.functions.text import (
    collapse_whitespace,
    decode_base64url_text,
    html_unescape,
    strip_tags_lazy,
)
from mailsift.operators.selection import NO_SUBJECT, UNKNOWN_SENDER

PLAIN = "text/plain"
HTML = "text/html"
_PIECE = "struct<m:string,d:string>"


def has_messages(threads: DataFrame) -> Column:
    return F.coalesce(F.size("messages") > 0, F.lit(False))


def first_message(threads: DataFrame) -> DataFrame:
    """Each thread's first message by array position (not by date)."""
    m = F.col("messages")[0]
    return threads.where(has_messages(threads)).select(
        F.col("id").alias("thread_id"),
        m["id"].alias("message_id"),
        F.size("messages").cast("int").alias("message_count"),
        m["labelIds"].alias("label_ids"),
        m["snippet"].alias("snippet"),
    )


def _subject(headers: Column) -> Column:
    return F.coalesce(header_last(headers, "subject"), F.lit(NO_SUBJECT))


def _sender(headers: Column) -> Column:
    return F.coalesce(header_last(headers, "from"), F.lit(UNKNOWN_SENDER))


def first_sender(headers: Column) -> Column:
    """The From value of a header list as the sync reads it (last one wins, default when absent)."""
    return _sender(headers)


def extract_headers(threads: DataFrame) -> DataFrame:
    """Subject, sender and date text of each thread's first message, with defaults."""
    h = F.col("messages")[0]["payload"]["headers"]
    return threads.where(has_messages(threads)).select(
        F.col("id").alias("thread_id"),
        _subject(h).alias("subject"),
        _sender(h).alias("sender"),
        F.coalesce(header_last(h, "date"), F.lit("")).alias("date_header"),
    )


def normalize_dates(threads: DataFrame) -> DataFrame:
    """Every message's Date header as the sender's wall-clock time."""
    msgs = threads.select(F.col("id").alias("thread_id"), F.explode("messages").alias("m"))
    dh = header_last(F.col("m.payload.headers"), "date")
    return msgs.select(
        "thread_id",
        F.col("m.id").alias("message_id"),
        dh.alias("date_header"),
        parse_rfc2822_wallclock(dh).alias("date"),
    )


def _node(n: Column, depth: int) -> Column:
    return F.struct(
        F.lit(depth).alias("depth"),
        n["mimeType"].alias("mime_type"),
        n["filename"].alias("filename"),
        F.coalesce(F.length(n["body"]["data"]), F.lit(0)).cast("bigint").alias("encoded_size"),
        n["body"]["attachmentId"].alias("attachment_id"),
    )


def flatten_parts(threads: DataFrame) -> DataFrame:
    """One row per MIME node of every message, numbered in depth-first pre-order."""
    msgs = threads.select(F.col("id").alias("thread_id"), F.explode("messages").alias("m"))
    p = F.col("m.payload")
    empty = F.array().cast("array<struct<depth:int,mime_type:string,filename:string,"
                           "encoded_size:bigint,attachment_id:string>>")
    level1 = F.transform(
        F.coalesce(p["parts"], F.array()),
        lambda c: F.concat(F.array(_node(c, 1)),
                           F.coalesce(F.transform(c["parts"], lambda g: _node(g, 2)), empty)),
    )
    nodes = F.concat(F.array(_node(p, 0)), F.flatten(level1))
    return msgs.select(
        "thread_id", F.col("m.id").alias("message_id"),
        F.posexplode(nodes).alias("position", "node"),
    ).select(
        "thread_id", "message_id", F.col("position").cast("int").alias("position"),
        F.col("node.depth").cast("int").alias("depth"), F.col("node.mime_type").alias("mime_type"),
        F.col("node.filename").alias("filename"), F.col("node.encoded_size").alias("encoded_size"),
        F.col("node.attachment_id").alias("attachment_id"),
    )


def _piece(n: Column) -> Column:
    return F.struct(n["mimeType"].alias("m"), n["body"]["data"].alias("d"))


def body_pieces(payload: Column) -> Column:
    """Text and HTML leaves in walk order: the payload's parts (or the payload itself);
    a non-text part with children contributes its children."""
    empty = F.array().cast(f"array<{_PIECE}>")

    def expand(n: Column) -> Column:
        is_text = n["mimeType"].isin(PLAIN, HTML)
        return F.when(is_text, F.array(_piece(n))).otherwise(
            F.coalesce(F.transform(n["parts"], _piece), empty))

    from_parts = F.flatten(F.transform(payload["parts"], expand))
    return F.when(payload["parts"].isNotNull(), from_parts).otherwise(F.array(_piece(payload)))


def body_text(payload: Column) -> Column:
    """Thread-mode body: plain pieces newline-joined, else cleaned HTML, else ''."""
    pieces = body_pieces(payload)

    def decoded(kind: str) -> Column:
        chosen = F.filter(pieces, lambda x: (x["m"] == kind) & (F.coalesce(x["d"], F.lit("")) != ""))
        return chosen, F.array_join(F.transform(chosen, lambda x: decode_base64url_text(x["d"])), "\n")

    plain, plain_text = decoded(PLAIN)
    html, html_text = decoded(HTML)
    use_html = (F.size(plain) == 0) & (F.size(html) > 0)
    cleaned = collapse_whitespace(html_unescape(F.when(use_html, strip_tags_lazy(html_text))))
    return (
        F.when(F.size(plain) > 0, plain_text)
        .when(use_html, cleaned)
        .otherwise(F.lit(""))
    )


def body_plain_first(threads: DataFrame) -> DataFrame:
    """First-message body of every thread, preferring plain text over HTML."""
    return threads.where(has_messages(threads)).select(
        F.col("id").alias("thread_id"),
        body_text(F.col("messages")[0]["payload"]).alias("body"),
    )


def thread_rows(threads: DataFrame, now_ntz: Column, keep: list[str] | None = None) -> DataFrame:
    """Email rows built from each thread's first message, as the sync stores them.

    ``now_ntz`` (TIMESTAMP_NTZ) replaces a missing or unparseable Date; the columns in ``keep`` pass through.
    """
    m = F.col("messages")[0]
    h = m["payload"]["headers"]
    base = threads.where(has_messages(threads)).select(
        F.col("id").alias("thread_id"),
        _subject(h).alias("subject"),
        _sender(h).alias("sender"),
        F.coalesce(parse_rfc2822_wallclock(header_last(h, "date")), now_ntz).alias("date"),
        m["snippet"].alias("snippet"),
        body_text(m["payload"]).alias("body"),
        *(keep or []),
    )
    return base.select(
        "thread_id", "sender", "subject", "date", "snippet",
        F.concat(F.lit("Subject: "), F.col("subject"), F.lit("\nSender: "), F.col("sender"),
                 F.lit("\n\n"), F.col("body")).alias("full_text"),
        F.col("body").alias("raw_body"),
        *(keep or []),
    )


def rejected_threads(threads: DataFrame) -> DataFrame:
    """Threads the import skips: no messages at all."""
    return threads.where(~has_messages(threads)).select(
        F.lit("thread").alias("source"), F.col("id").alias("record_key"),
        F.lit("no_messages").alias("reason"))
