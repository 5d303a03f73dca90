"""Calling the labeller: retries on 503 and unusable replies, stop on other errors, every attempt logged."""

import json

from pyspark.sql import functions as F

from mailsift.operators import labeling


class ScriptedLabeler:
    """Answers each batch from a script of (status, reply) pairs; made up for the test."""

    def __init__(self, script):
        self.script = script

    def __call__(self, request):
        doc = json.loads(request)
        ids = [e["threadId"] for e in doc["emails"]]
        key = ids[0]
        calls = self.script[key]
        # The attempt number is not passed in; a task retries in order, so count prior calls
        # through a file-free counter kept on the instance copy inside the task.
        n = self.__dict__.setdefault("_n", {}).get(key, 0)
        self._n[key] = n + 1
        status, reply = calls[min(n, len(calls) - 1)]
        if reply == "OK":
            reply = json.dumps({"results": [{"threadId": i, "category": "Other/Review",
                                             "confidence": "0.5"} for i in ids]})
        return status, reply


def test_call_policy(spark):
    emails = spark.createDataFrame(
        [(f"t{i}", "s@x.example", "subj", "snip", "text") for i in range(4)],
        "thread_id STRING, sender STRING, subject STRING, snippet STRING, full_text STRING")
    requests = emails.select(
        F.lit(0).alias("batch_no"), F.lit(0).alias("position"), "*").where("thread_id = 't0'").unionByName(
        emails.select(F.lit(1).alias("batch_no"), F.lit(0).alias("position"), "*").where("thread_id = 't1'")
    ).unionByName(
        emails.select(F.lit(2).alias("batch_no"), F.lit(0).alias("position"), "*").where("thread_id = 't2'")
    ).withColumnRenamed("full_text", "text")
    script = {
        "t0": [(503, None), (200, "OK")],                 # overloaded, then answered
        "t1": [(200, "I cannot help with that."), (200, "```json\n" + "{}" + "\n```"), (200, "OK")],
        "t2": [(500, None)],                              # hard error: batch lost
    }
    log = labeling.call_labeler(labeling.request_payloads(requests).coalesce(1), ScriptedLabeler(script),
                                waits=(0.0, 0.0, 0.0))
    rows = sorted((r["batch_id"], r["attempt"], r["status"]) for r in log.collect())
    assert rows == [(0, 1, 503), (0, 2, 200), (1, 1, 200), (1, 2, 200), (1, 3, 200), (2, 1, 500)]
    outcomes = {r["batch_id"]: (r["used_attempt"], r["outcome"]) for r in labeling.labeler_outcomes(log).collect()}
    assert outcomes == {0: (2, "labelled"), 1: (3, "labelled"), 2: (None, "lost")}
    preds = {r["thread_id"]: r["confidence"] for r in labeling.accepted_predictions(log).collect()}
    assert preds == {"t0": 0.5, "t1": 0.5}


def test_reply_shapes(spark):
    # Replies are made up for the test: fenced, bare, wrapped in prose, truncated, empty,
    # an unrequested id, an off-list category, a quoted confidence and 'json' inside a value.
    item = {"threadId": "a", "category": "Other/Review", "confidence": 0.4, "reason": "a json `x` value"}
    good = json.dumps({"results": [item]})
    replies = [
        (1, "```JSON\n" + good + "\n```"), (2, good), (3, "Sure! Here you go: " + good + " Thanks."),
        (4, good[:-5]), (5, ""),
        (6, json.dumps({"results": [dict(item, threadId="zz"), dict(item, category="Nope"),
                                    dict(item, confidence="0.9")]})),
        (7, json.dumps({"results": [dict(item, confidence=0.1), dict(item, confidence=0.2)]})),
        (8, json.dumps([item])),
    ]
    df = spark.createDataFrame([(b, 1, ["a"], 200, r) for b, r in replies],
                               "batch_id BIGINT, attempt INT, requested_ids ARRAY<STRING>, status INT, reply STRING")
    got = {r["batch_id"]: (r["category"], r["confidence"], r["reason"])
           for r in labeling.parse_label_replies(df).collect()}
    assert got == {1: ("Other/Review", 0.4, "a json `x` value"), 2: ("Other/Review", 0.4, "a json `x` value"),
                   3: ("Other/Review", 0.4, "a json `x` value"), 6: ("Other/Review", 0.9, "a json `x` value"),
                   7: ("Other/Review", 0.2, "a json `x` value")}
