"""Bootstrapping labels with an external labelling model.

Requests are built and stored as a table before any call is made; calls run
inside Spark tasks (one request batch per call, retried per the labeller
policy) and every attempt is logged; replies are parsed with Spark's JSON
functions, and only accepted judgements reach the email table.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.selection import label_budget, select_unlabeled
from mailsift.sources.files import read_file, write_file

# The categories the labelling model may answer with, in the order they are offered.
OFFERED_CATEGORIES = [
    "Personal/Non-Promotional", "People/Family", "Finance/Banking", "Finance/Investments",
    "Insurance/General", "Insurance/Car & Home", "Shopping/Auctions", "Shopping/Marketplace",
    "Shopping/Imports", "Shopping/Delivery Updates", "Shopping/Orders & Receipts",
    "Shopping/Promotions & Ads", "Security/Alerts", "Subscriptions/Services", "Work/Professional",
    "Travel/Transportation", "Surveys/Feedback", "Newsletters/Digests", "Home/Utilities",
    "Other/Review",
]

REQUEST_TEXT_CHARS = 2000
MAX_ATTEMPTS = 4
RETRY_WAITS = (5.0, 10.0, 15.0)

REPLY_LOG_SCHEMA = ("batch_id BIGINT, attempt INT, requested_ids ARRAY<STRING>, status INT, "
                    "reply STRING, replied_at TIMESTAMP")

# A fenced block: three backticks, optional 'json' tag (any case), content, three backticks.
FENCED = r"(?s)```(?i:json)?\s*(.*?)\s*```"
BRACES = r"(?s)(\{.*\})"
BRACKETS = r"(?s)(\[.*\])"


def label_requests(emails: DataFrame, target: int = 2000, batch_size: int = 10) -> DataFrame:
    """Unlabelled mail within the label budget, numbered into request batches.

    The budget is one number read on the driver; the selection is a
    distributed top-n by thread id.  Numbering the selected rows needs a
    single ordered pass, which is bounded by the budget.
    """
    budget = int(label_budget(emails, target).first()["budget"])
    picked = select_unlabeled(emails, limit=budget, reclassify=False)
    w = Window.orderBy("thread_id")
    i = F.row_number().over(w) - 1
    return picked.select(
        (F.floor(i / batch_size)).cast("int").alias("batch_no"),
        (i % batch_size).cast("int").alias("position"),
        "thread_id", "sender", "subject", "snippet",
        F.substring(F.coalesce("full_text", F.lit("")), 1, REQUEST_TEXT_CHARS).alias("text"),
    )


def request_payloads(requests: DataFrame) -> DataFrame:
    """One JSON document per batch: the offered categories and the batch's emails in order."""
    item = F.struct(F.col("thread_id").alias("threadId"), F.col("sender").alias("from"),
                    "subject", "snippet", F.col("text").alias("full_text"))
    return requests.groupBy("batch_no").agg(
        F.sort_array(F.collect_list(F.struct("position", item.alias("item")))).alias("__items")
    ).select(
        F.col("batch_no").cast("bigint").alias("batch_id"),
        F.transform("__items", lambda x: x["item"]["threadId"]).alias("requested_ids"),
        F.to_json(F.struct(
            F.array(*[F.lit(c) for c in OFFERED_CATEGORIES]).alias("categories"),
            F.transform("__items", lambda x: x["item"]).alias("emails"))).alias("request"),
    )


def call_labeler(payloads: DataFrame, labeler: Callable[[str], tuple[int, str | None]],
                 waits: tuple[float, ...] = RETRY_WAITS, max_attempts: int = MAX_ATTEMPTS, journal: str | None = None) -> DataFrame:
    """Send each request batch to ``labeler`` and log every attempt.

    ``labeler(request_json)`` returns ``(status, reply_text)``.  A 503 waits
    and retries, an unusable 200 reply retries at once, any other status ends
    the batch.  The number of partitions caps how many calls run at once.
    Attempts count from 1, or from the payload's column ``attempt``.

    Each reply is written to the folder ``journal`` as it arrives, before the next call is made.  A run that is started again
    with the same folder, or a task that Spark repeats, takes the replies it finds there and makes only the calls that are
    missing.
    """
    def call(batch_id: int, attempt: int, request: str) -> dict:
        place = f"{journal}/{batch_id}-{attempt}.json"
        saved = read_file(place) if journal else None
        if saved is not None:
            return json.loads(saved)
        try:
            status, reply = labeler(request)
        except Exception:
            status, reply = 500, None
        made = {"status": int(status), "reply": reply if status == 200 else None, "replied_at": datetime.now(timezone.utc).isoformat()}
        if journal:
            write_file(place, json.dumps(made).encode())
        return made

    def run(pdf_iter):
        for pdf in pdf_iter:
            rows = []
            for rec in pdf.itertuples(index=False):
                for attempt in range(getattr(rec, "attempt", 1), max_attempts + 1):
                    made = call(rec.batch_id, attempt, rec.request)
                    status, reply = made["status"], made["reply"]
                    rows.append({"batch_id": rec.batch_id, "attempt": attempt, "requested_ids": list(rec.requested_ids), "status": status,
                                 "reply": reply, "replied_at": datetime.fromisoformat(made["replied_at"])})
                    if status == 200 and reply_is_usable_text(reply):
                        break
                    if status == 503 and attempt <= len(waits):
                        time.sleep(waits[attempt - 1])
                    elif status != 200:
                        break
            yield pd.DataFrame(rows, columns=["batch_id", "attempt", "requested_ids", "status",
                                              "reply", "replied_at"])

    return payloads.mapInPandas(run, schema=REPLY_LOG_SCHEMA)


def reply_is_usable_text(reply: str | None) -> bool:
    """Quick in-task check used only to decide whether to retry; the parse below decides."""
    if not reply:
        return False
    for candidate in _python_candidates(reply):
        try:
            doc = json.loads(candidate)
        except ValueError:
            continue
        return isinstance(doc, dict) and isinstance(doc.get("results"), list)
    return False


def _python_candidates(reply: str):
    import re
    m = re.search(r"```(?i:json)?\s*(.*?)\s*```", reply, re.S)
    if m:
        yield m.group(1)
    spans = []
    for opener, closer in (("{", "}"), ("[", "]")):
        start, end = reply.find(opener), reply.rfind(closer)
        if start >= 0 and end > start:
            spans.append((start, reply[start:end + 1]))
    if spans:
        yield min(spans)[1]


def _whole_json(text: Column) -> Column:
    """Variant of a text that is one JSON document and nothing else; the parser alone would ignore what follows it."""
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))


def _parsed_reply(reply: Column) -> Column:
    """Variant of the reply's JSON: the first fenced block, else the widest brace/bracket span."""
    fenced = F.when(reply.rlike(FENCED), _whole_json(F.regexp_extract(reply, FENCED, 1)))
    brace = F.regexp_extract(reply, BRACES, 1)
    bracket = F.regexp_extract(reply, BRACKETS, 1)
    b_pos = F.when(brace != "", F.instr(reply, "{"))
    k_pos = F.when(bracket != "", F.instr(reply, "["))
    span = (F.when(b_pos.isNotNull() & (k_pos.isNull() | (b_pos < k_pos)), brace)
            .when(k_pos.isNotNull(), bracket))
    return F.coalesce(fenced, _whole_json(span))


def reply_results(replies: DataFrame) -> DataFrame:
    """Successful log rows with ``results`` (ARRAY<VARIANT>, NULL when the reply is unusable)."""
    ok = (replies.where((F.col("status") == 200) & F.col("reply").isNotNull())
          .dropDuplicates(["batch_id", "attempt"]))
    doc = _parsed_reply(F.col("reply"))
    results = F.when(F.schema_of_variant(doc).startswith("OBJECT"),
                     F.try_variant_get(doc, "$.results", "array<variant>"))
    return ok.select("batch_id", "attempt", "requested_ids", results.alias("results"))


def parse_label_replies(replies: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Accepted judgements of every usable reply.

    An item is kept when its threadId was requested in that batch, its
    category is one of the offered ones, and its confidence is a number or a
    numeric string; the last kept item for an id wins.
    """
    offered = F.array(*[F.lit(c) for c in (categories or OFFERED_CATEGORIES)])
    res = reply_results(replies).where(F.col("results").isNotNull())
    items = res.select("batch_id", "attempt", "requested_ids",
                       F.posexplode("results").alias("pos", "item"))
    obj = F.schema_of_variant(F.col("item")).startswith("OBJECT")
    tid = F.try_variant_get(F.col("item"), "$.threadId", "string")
    cat = F.try_variant_get(F.col("item"), "$.category", "string")
    stated = F.try_variant_get(F.col("item"), "$.confidence", "variant")
    kind = F.schema_of_variant(stated)
    number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)") | (
        (kind == "STRING") & F.try_variant_get(stated, "$", "string").rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"))
    conf = F.when(number, F.try_variant_get(stated, "$", "double"))
    reason = F.try_variant_get(F.col("item"), "$.reason", "string")
    typed = items.select("batch_id", "attempt", "pos", "requested_ids", obj.alias("__obj"),
                         tid.alias("thread_id"), cat.alias("category"),
                         conf.alias("confidence"), reason.alias("reason"))
    kept = typed.where(
        F.col("__obj") & F.col("thread_id").isNotNull() & F.col("confidence").isNotNull()
        & F.coalesce(F.array_contains("requested_ids", F.col("thread_id")), F.lit(False))
        & F.coalesce(F.array_contains(offered, F.col("category")), F.lit(False)))
    last = kept.groupBy("batch_id", "attempt", "thread_id").agg(
        F.max_by(F.struct("category", "confidence", "reason"), "pos").alias("__r"))
    return last.select("batch_id", F.col("attempt").cast("int").alias("attempt"), "thread_id",
                       "__r.category", "__r.confidence", "__r.reason")


def labeler_outcomes(replies: DataFrame) -> DataFrame:
    """Per batch: attempts made, the first usable attempt, and how the batch ended."""
    log = replies.dropDuplicates(["batch_id", "attempt"])
    usable = reply_results(replies).where(F.col("results").isNotNull()) \
        .select("batch_id", "attempt", F.lit(True).alias("__usable"))
    joined = log.join(usable, ["batch_id", "attempt"], "left")
    good = F.when(F.col("__usable").isNotNull(), F.col("attempt"))
    return joined.groupBy("batch_id").agg(
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.min(good).cast("int").alias("used_attempt"),
        F.max_by("status", "attempt").cast("int").alias("last_status"),
    ).select("batch_id", "attempts", "used_attempt",
             F.when(F.col("used_attempt").isNotNull(), F.lit("labelled")).otherwise(F.lit("lost"))
             .alias("outcome"), "last_status")


def teach_outcomes(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per labelling run: requests sent, batches labelled and lost, judgements accepted and rejected.

    Judgements are the items of each labelled batch's first usable reply.  A run without any reply has zeros, and replies
    to batches that no run asked for are ignored.
    """
    outcomes = labeler_outcomes(replies).select("batch_id", "used_attempt")
    used = (reply_results(replies).select("batch_id", "attempt", F.size("results").alias("items"))
            .join(outcomes.select("batch_id", F.col("used_attempt").alias("attempt")), ["batch_id", "attempt"]))
    accepted = parse_label_replies(replies).groupBy("batch_id", "attempt").agg(F.count("*").alias("accepted"))
    judged = used.join(accepted, ["batch_id", "attempt"], "left").select("batch_id", "items", F.coalesce("accepted", F.lit(0)).alias("accepted"))
    sent = requests.select("run_id", "batch_id").join(outcomes.withColumn("sent", F.lit(1)), "batch_id", "left").join(judged, "batch_id", "left")

    def total(value) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    labelled = F.when(F.col("used_attempt").isNotNull(), 1)
    return sent.groupBy("run_id").agg(
        total("sent").alias("requests_sent"), total(labelled).alias("batches_labelled"),
        total(F.when(F.col("used_attempt").isNull(), F.col("sent"))).alias("batches_lost"),
        total("accepted").alias("judgements_accepted"), total(F.col("items") - F.col("accepted")).alias("judgements_rejected"))


def accepted_predictions(replies: DataFrame) -> DataFrame:
    """Judgements from each batch's used attempt; for an id in several batches the highest batch wins."""
    used = labeler_outcomes(replies).where(F.col("used_attempt").isNotNull()) \
        .select("batch_id", F.col("used_attempt").alias("attempt"))
    preds = parse_label_replies(replies).join(used, ["batch_id", "attempt"], "left_semi")
    return preds.groupBy("thread_id").agg(
        F.max_by(F.struct("category", "confidence"), "batch_id").alias("__p")
    ).select("thread_id", "__p.category", "__p.confidence")


def still_to_ask(requests: DataFrame, replies: DataFrame, emails: DataFrame) -> DataFrame:
    """The mail that a stopped labelling run must still ask about: (thread_id, batch_id, run_id, attempt, position).

    A request is finished once it has a usable reply, a status that is not worth another call, or all its attempts.  Of the
    other requests' mail, what has any label by now is left out.  Mail named in several of them is asked about in the lowest
    batch only.  ``attempt`` is the number of the next call, ``position`` the mail's place in the request.
    """
    usable = reply_results(replies).where(F.col("results").isNotNull()).select("batch_id", "attempt", F.lit(True).alias("usable"))
    ended = F.col("usable").isNotNull() | ~F.col("status").isin(200, 503) | (F.col("attempt") >= MAX_ATTEMPTS)
    state = replies.join(usable, ["batch_id", "attempt"], "left").groupBy("batch_id").agg(
        F.max("attempt").alias("last"), F.bool_or(ended).alias("finished"))
    waiting = requests.join(state, "batch_id", "left").where(~F.coalesce("finished", F.lit(False))).select(
        "batch_id", "run_id", (F.coalesce("last", F.lit(0)) + 1).alias("attempt"), F.posexplode("requested_ids").alias("position", "thread_id"))
    first = waiting.groupBy("thread_id").agg(F.min(F.struct("batch_id", "run_id", "attempt", "position")).alias("request"))
    open_mail = emails.where(F.col("ai_category").isNull() & F.col("manual_category").isNull()).select("thread_id")
    return first.join(open_mail, "thread_id", "left_semi").select("thread_id", "request.*")


class RuleLabeler:
    """An offline labeller that answers requests with an ordered rule list.

    It stands in for a remote labelling model when none is reachable: each
    requested email gets the category of the first rule whose pattern occurs
    in its lower-cased sender or text, if that category is offered.  The
    rule list is small and travels with the callable to the tasks.
    """

    def __init__(self, rules: list[tuple[str, str, str]], confidence: float = 0.6):
        self.rules = rules
        self.confidence = confidence

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> "RuleLabeler":
        rows = rules_df.orderBy("priority").select("field", "pattern", "category").collect()
        return cls([(r["field"], r["pattern"], r["category"]) for r in rows])

    def __call__(self, request: str) -> tuple[int, str]:
        doc = json.loads(request)
        offered = set(doc.get("categories") or [])
        results = []
        for item in doc.get("emails") or []:
            sender = (item.get("from") or "").lower()
            text = (item.get("full_text") or "").lower()
            for field, pattern, category in self.rules:
                target = sender if field == "sender" else text if field == "body" else None
                if target is not None and pattern in target and category in offered:
                    results.append({"threadId": item.get("threadId"), "category": category,
                                    "confidence": self.confidence, "reason": f"rule {pattern!r}"})
                    break
        return 200, json.dumps({"results": results})
