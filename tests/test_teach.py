"""A labelling run stores what the labeller answers, and a stopped run goes on without repeating a call."""

import json
import os

import pytest

from mailsift.plans import label_jobs
from mailsift.sources.tables import emails_table


def test_stopped_run_repeats_no_stored_call(spark, sf0001, tmp_path):
    stop, calls = str(tmp_path / "stop"), tmp_path / "calls"
    calls.mkdir()
    written = str(calls)

    def labeler(request):
        ids = [e["threadId"] for e in json.loads(request)["emails"]]
        if os.path.exists(stop) and len(os.listdir(written)) >= 3:
            raise KeyboardInterrupt("stopped by the test")
        with open(os.path.join(written, ids[0].replace("/", "_")), "a") as f:
            f.write("x")
        return 200, json.dumps({"results": [{"threadId": i, "category": "Other/Review", "confidence": 0.5} for i in ids]})

    # One batch at a time, so the run stops between two calls of one task.
    run = dict(labeler=labeler, target=10**6, batch_size=5, folder=str(tmp_path / "run"), concurrency=1)
    open(stop, "w").close()
    with pytest.raises(Exception, match="stopped by the test|Python worker"):
        label_jobs.teach(spark, sf0001, **run)
    stored = set(os.listdir(written))
    assert len(stored) == 3
    os.rename(stop, stop + "-no-more")
    after = label_jobs.teach(spark, sf0001, **run)

    payloads = spark.read.parquet(str(tmp_path / "run" / "payloads"))
    assert len(os.listdir(written)) == payloads.count() > 3
    assert {(calls / name).read_text() for name in os.listdir(written)} == {"x"}
    asked = {i for r in payloads.select("requested_ids").collect() for i in r[0]}
    before = {r["thread_id"]: r["ai_category"] for r in emails_table(spark, sf0001).collect()}
    now = {r["thread_id"]: r["ai_category"] for r in after.collect()}
    assert now == before | dict.fromkeys(asked, "Other/Review")
