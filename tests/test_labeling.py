"""Labelling-model replies: extraction, acceptance rules and batch outcomes."""

import json
import os
import re

import pyarrow.parquet as pq

from mailsift.operators.labeling import OFFERED_CATEGORIES
from mailsift.plans import label_jobs

FENCE = re.compile(r"```(?:[jJ][sS][oO][nN])?\s*(.*?)\s*```", re.S)


def _doc(reply):
    m = FENCE.search(reply)
    if m:
        try:
            return json.loads(m.group(1))
        except ValueError:
            pass
    spans = []
    for o, c in (("{", "}"), ("[", "]")):
        s, e = reply.find(o), reply.rfind(c)
        if s >= 0 and e > s:
            spans.append((s, reply[s:e + 1]))
    if not spans:
        return None
    try:
        return json.loads(min(spans)[1])
    except ValueError:
        return None


def _expected(tables_dir):
    log = pq.read_table(os.path.join(tables_dir, "label_replies.parquet")).to_pylist()
    seen, out, usable = set(), {}, set()
    for r in log:
        key = (r["batch_id"], r["attempt"])
        if key in seen or r["status"] != 200 or r["reply"] is None:
            seen.add(key)
            continue
        seen.add(key)
        doc = _doc(r["reply"])
        if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
            continue
        usable.add(key)
        for item in doc["results"]:
            if not isinstance(item, dict):
                continue
            tid, cat, conf = item.get("threadId"), item.get("category"), item.get("confidence")
            if isinstance(conf, bool) or conf is None:
                continue
            try:
                conf = float(conf)
            except (TypeError, ValueError):
                continue
            if tid in r["requested_ids"] and cat in OFFERED_CATEGORIES:
                reason = item.get("reason")
                out[(r["batch_id"], r["attempt"], tid)] = (cat, round(conf, 6), reason)
    return out, usable, log


def test_parse_label_replies_matches_python(spark, sf001):
    want, _, _ = _expected(sf001)
    got = {(r["batch_id"], r["attempt"], r["thread_id"]): (r["category"], round(r["confidence"], 6), r["reason"])
           for r in label_jobs.parse_label_replies(spark, sf001).collect()}
    assert got == want


def test_labeler_outcomes(spark, sf001):
    _, usable, log = _expected(sf001)
    batches = {}
    for r in log:
        batches.setdefault(r["batch_id"], {})[r["attempt"]] = r["status"]
    got = {r["batch_id"]: r for r in label_jobs.labeler_outcomes(spark, sf001).collect()}
    assert set(got) == set(batches)
    for b, attempts in batches.items():
        used = min((a for a in attempts if (b, a) in usable), default=None)
        row = got[b]
        assert row["attempts"] == len(attempts)
        assert row["used_attempt"] == used
        assert row["outcome"] == ("labelled" if used is not None else "lost")
        assert row["last_status"] == attempts[max(attempts)]


def test_teach_outcomes(spark):
    import json

    from mailsift.operators import labeling
    category = labeling.OFFERED_CATEGORIES[0]

    def reply(*ids: str) -> str:
        return json.dumps({"results": [{"threadId": i, "category": category, "confidence": 0.5} for i in ids]})

    # Made-up replies: batch 1 labelled on its second attempt, 2 lost, 3 never sent, 9 asked by no run.
    log = [(1, 1, ["a", "b"], 200, "sorry"), (1, 2, ["a", "b"], 200, reply("a", "a", "zz")), (1, 2, ["a", "b"], 200, reply("a", "a", "zz")),
           (2, 1, ["c"], 500, None), (9, 1, ["d"], 200, reply("d"))]
    replies = spark.createDataFrame(log, "batch_id LONG, attempt INT, requested_ids ARRAY<STRING>, status INT, reply STRING")
    requests = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "batch_id LONG, run_id LONG")
    rows = sorted(map(tuple, labeling.teach_outcomes(requests, replies).collect()))
    assert rows == [(7, 2, 1, 1, 1, 2), (8, 0, 0, 0, 0, 0)]
