"""Laws of storing predictions that hold whatever the model predicts."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from mailsift.operators import model, selection
from mailsift.plans.model_jobs import predict_into
from mailsift.plans.workspace import ts_literal
from mailsift.sources.tables import CONTENT_COLUMNS, EMAIL_COLUMNS


def test_predict_laws(spark, sf001):
    emails = spark.read.parquet(os.path.join(sf001, "emails.parquet")).select(*EMAIL_COLUMNS)
    hard = spark.read.parquet(os.path.join(sf001, "hard_rules.parquet"))
    guards = spark.read.parquet(os.path.join(sf001, "guards.parquet"))
    small = model.train_classifier(selection.training_set(emails), num_trees=5, max_depth=6)
    out = predict_into(emails, small, hard, guards, ts_literal(datetime(2027, 1, 1, tzinfo=timezone.utc)))
    before = {r["thread_id"]: r for r in emails.collect()}
    after = {r["thread_id"]: r for r in out.collect()}
    assert before.keys() == after.keys()
    rules = [(r["priority"], r["pattern"], r["category"]) for r in hard.orderBy("priority").collect()]
    guard = {r["category"]: r["required_sender"] for r in guards.collect()}
    for tid, b in before.items():
        a = after[tid]
        assert all(a[c] == b[c] for c in CONTENT_COLUMNS)
        if b["manual_category"] is not None:
            assert a == b
            continue
        low = (b["sender"] or "").lower() if b["sender"] is not None else None
        fired = next((c for _, p, c in rules if low is not None and p in low), None)
        if fired is not None:
            assert (a["ai_category"], a["ai_confidence"]) == (fired, 1.0)
        elif a["ai_category"] in guard:
            assert low is not None and guard[a["ai_category"]] in low
    twice = predict_into(out, small, hard, guards, ts_literal(datetime(2028, 1, 1, tzinfo=timezone.utc)))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, out.collect()))


def test_no_model_changes_nothing(spark, sf001):
    emails = spark.read.parquet(os.path.join(sf001, "emails.parquet")).select(*EMAIL_COLUMNS)
    out = predict_into(emails, None, None, None, F.current_timestamp())
    assert out is emails
