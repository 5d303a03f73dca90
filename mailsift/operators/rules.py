"""Rule lists: sender overrides, person guards and the ordered keyword/sender classifier.

Rule tables are configuration of bounded size (hand-kept lists, or mined
lists capped per category), so they are read once on the driver and embedded
in the plan as literals; the email table is never shuffled to apply them.
Matching runs as JVM expressions.  The first matching rule in priority order
wins, and evaluation stops at the first hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions import terms

# Upper bound on rules embedded in a plan.
MAX_RULES = 50_000

REVIEW_CATEGORY = "Other/Review"

def collect_rules(rules: DataFrame, columns: list[str], order: list[str]) -> list:
    """Read a bounded rule table to the driver in priority order."""
    rows = rules.select(*columns).orderBy(*order).limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"rule table holds more than {MAX_RULES} rules")
    return rows


def _first_match(rules: list, test, value) -> Column:
    """``value(rule)`` of the first rule for which ``test(rule)`` holds, else NULL.

    A ``CASE WHEN`` chain evaluates conditions in order and stops at the
    first true one.
    """
    expr = None
    for rule in rules:
        cond, val = test(rule), value(rule)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def top_score(scores: Column) -> Column:
    """The scores entry with the highest probability; ties go to the smallest category."""
    ranked = F.array_sort(F.transform(scores, lambda x: F.struct(
        (-x["probability"]).alias("neg"), x["category"].alias("category"),
        x["probability"].alias("probability"))))
    return F.try_element_at(ranked, F.lit(1))


def sender_override(low: Column, hard_rules: list) -> tuple[Column, Column]:
    """(category, fired) of the first hard rule whose pattern occurs in ``low``, the lower-cased sender."""
    hit = _first_match(hard_rules,
                       lambda r: F.coalesce(low.contains(F.lit(r["pattern"])), F.lit(False)),
                       lambda r: F.lit(r["category"]))
    if hit is None:
        return F.lit(None).cast("string"), F.lit(False)
    return hit, hit.isNotNull()


def apply_hard_rules(scored: DataFrame, hard_rules: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Override predictions with the first matching sender rule, with confidence 1.0.

    ``scored`` holds ``thread_id``, ``sender``, ``category`` and ``confidence``; the columns in ``keep`` pass through.
    """
    rules = collect_rules(hard_rules, ["priority", "pattern", "category"], ["priority", "pattern"])
    cat, fired = sender_override(F.col("__low"), rules)
    lowered = scored.select("thread_id", "sender", "category", "confidence", *(keep or []),
                            F.lower(F.col("sender")).alias("__low"))
    return lowered.select(
        "thread_id", "sender",
        F.when(fired, cat).otherwise(F.col("category")).alias("category"),
        F.when(fired, F.lit(1.0)).otherwise(F.col("confidence").cast("double")).alias("confidence"),
        fired.alias("rule_fired"), *(keep or []),
    )


def guard_categories(overridden: DataFrame, guards: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Person categories predicted for someone else's mail go to review; confidence is kept.

    Only rows where no hard rule fired are checked.  A NULL sender contains
    nothing, so a guarded prediction for it is redirected too.
    """
    rows = collect_rules(guards, ["category", "required_sender"], ["category", "required_sender"])
    overridden = overridden.withColumn("__low", F.lower(F.col("sender")))
    low = F.col("__low")
    redirect = F.lit(False)
    for g in rows:
        owns = F.coalesce(low.contains(F.lit(g["required_sender"])), F.lit(False))
        redirect = redirect | ((F.col("category") == F.lit(g["category"])) & ~owns)
    redirect = ~F.col("rule_fired") & F.coalesce(redirect, F.lit(False))
    return overridden.select(
        "thread_id", "sender",
        F.when(redirect, F.lit(REVIEW_CATEGORY)).otherwise(F.col("category")).alias("category"),
        "confidence", "rule_fired", *(keep or []))


def classify_by_rules(emails: DataFrame, rules: DataFrame, text_col: str = "full_text") -> DataFrame:
    """First matching rule of an ordered list: sender rules test the sender, body rules the text.

    Both sides are lower-cased; patterns are used as stored; NULL fields
    match nothing; no match gives NULL category and priority.
    """
    rows = collect_rules(rules, ["priority", "field", "pattern", "category"], ["priority", "field", "pattern"])
    fields = {"sender": F.lower(F.col("sender")), "body": F.lower(F.col(text_col))}
    first = [terms.first_found(text, {i: r["pattern"] for i, r in enumerate(rows) if r["field"] == field})
             for field, text in fields.items()]
    found = emails.select("thread_id", F.least(*first).alias("__rule"))
    listed = F.array(*[F.struct(F.lit(r["category"]).alias("category"), F.lit(r["priority"]).cast("int").alias("priority"))
                       for r in rows]).cast("array<struct<category:string,priority:int>>")
    hit = F.get(listed, F.col("__rule"))
    return found.select("thread_id", hit["category"].alias("category"), hit["priority"].alias("priority"))


def rule_coverage(emails: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule of an ordered list: mails it matches, mails it decides, and how many of those have a label or the same one.

    A rule decides the mails that no rule before it matches.  Every mail is searched once for all patterns; only the numbers
    of the matching rules are counted, per task first.
    """
    rows = collect_rules(rules, ["priority", "field", "pattern", "category"], ["priority", "field", "pattern"])
    texts = {"sender": F.lower(F.col("sender")), "body": F.lower(F.col("full_text"))}
    found = [terms.all_found(text, {i: r["pattern"] for i, r in enumerate(rows) if r["field"] == field}) for field, text in texts.items()]
    hits = emails.select(F.coalesce("manual_category", "ai_category").alias("known"), F.array_sort(F.concat(*found)).alias("found")).select(
        "known", F.posexplode("found").alias("place", "rule"))
    category = F.get(F.array(*[F.lit(r["category"]) for r in rows]).cast("array<string>"), F.col("rule"))
    decided = F.col("place") == 0
    counts = hits.groupBy("rule").agg(
        F.count("*").alias("matched"), F.count_if(decided).alias("decided"), F.count_if(decided & F.col("known").isNotNull()).alias("labelled"),
        F.count_if(decided & (F.col("known") == category)).alias("agreed"))
    listed = emails.sparkSession.createDataFrame([(i, r["priority"]) for i, r in enumerate(rows)], "rule int, priority int")
    return listed.join(counts, "rule", "left").select(
        "priority", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("matched", "decided", "labelled", "agreed")])
