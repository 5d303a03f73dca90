"""Thread and archive parsing against plain-Python implementations over the same rows."""

import base64
import html
import os
import re

import pyarrow.parquet as pq

from mailsift.plans import ingest_jobs

WS = re.compile(r"[\s\x1c-\x1f]+")


def _threads(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "threads.parquet")).to_pylist()


def _last(headers, name):
    value = None
    for h in headers or []:
        if h["name"] is not None and h["name"].lower() == name:
            value = h["value"]
    return value


def _decode(data):
    pad = "=" * (-len(data) % 4)
    raw = base64.b64decode(data.replace("-", "+").replace("_", "/") + pad)
    return raw.decode("utf-8", "ignore")


def _body(payload):
    plain, markup = [], []

    def visit(nodes):
        for n in nodes:
            mime = n.get("mimeType")
            data = (n.get("body") or {}).get("data")
            if mime in ("text/plain", "text/html"):
                if data:
                    (plain if mime == "text/plain" else markup).append(_decode(data))
            elif n.get("parts") is not None:
                visit(n["parts"])

    visit(payload["parts"] if payload.get("parts") is not None else [payload])
    if plain:
        return "\n".join(plain)
    if markup:
        text = re.sub(r"<[^<]+?>", " ", "\n".join(markup))
        return WS.sub(" ", html.unescape(text)).strip(" ")
    return ""


def test_headers_and_bodies_match_python(spark, sf001):
    rows = _threads(sf001)
    want_h, want_b, want_f = {}, {}, {}
    for t in rows:
        msgs = t["messages"] or []
        if not msgs:
            continue
        m = msgs[0]
        hs = m["payload"]["headers"]
        want_h[t["id"]] = (
            _last(hs, "subject") if _last(hs, "subject") is not None else "No Subject",
            _last(hs, "from") if _last(hs, "from") is not None else "Unknown Sender",
            _last(hs, "date") if _last(hs, "date") is not None else "")
        want_b[t["id"]] = _body(m["payload"])
        want_f[t["id"]] = (m["id"], len(msgs), m["labelIds"], m["snippet"])
    got_h = {r["thread_id"]: (r["subject"], r["sender"], r["date_header"])
             for r in ingest_jobs.extract_headers(spark, sf001).collect()}
    got_b = {r["thread_id"]: r["body"] for r in ingest_jobs.body_plain_first(spark, sf001).collect()}
    got_f = {r["thread_id"]: (r["message_id"], r["message_count"], r["label_ids"], r["snippet"])
             for r in ingest_jobs.first_message(spark, sf001).collect()}
    assert got_h == want_h
    assert got_f == want_f
    diff = [k for k in want_b if got_b.get(k) != want_b[k]]
    assert not diff, [(k, got_b.get(k)[:80], want_b[k][:80]) for k in diff[:3]]


def test_flatten_parts_preorder(spark, sf001):
    want = []
    for t in _threads(sf001):
        for m in t["messages"] or []:
            pos = 0

            def visit(node, depth):
                nonlocal pos
                data = (node.get("body") or {}).get("data")
                want.append((m["id"], pos, depth, node.get("mimeType"), node.get("filename"),
                             len(data) if data else 0, (node.get("body") or {}).get("attachmentId")))
                pos += 1
                for c in node.get("parts") or []:
                    visit(c, depth + 1)

            visit(m["payload"], 0)
    got = [(r["message_id"], r["position"], r["depth"], r["mime_type"], r["filename"],
            r["encoded_size"], r["attachment_id"]) for r in ingest_jobs.flatten_parts(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_archive_rows_cover_every_record(spark, sf001):
    records = pq.read_table(os.path.join(sf001, "mbox_records.parquet")).num_rows
    rows = ingest_jobs.ingest_mbox(spark, sf001).count()
    rejects = ingest_jobs.quarantine_bad_records(spark, sf001)
    mbox_rejects = rejects.where("source = 'mbox'").count()
    assert rows + mbox_rejects == records
    summary = ingest_jobs.import_summary(spark, sf001).first()
    assert summary["records"] == records and summary["parsed"] == rows


DATE = re.compile(
    r"^\s*(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{1,2}):(\d{2})(?::(\d{2}))?"
    r"\s+(?:[+-]\d{4}|[A-Za-z]{1,5})(?:\s*\([^()]*\))?\s*$")
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _wallclock(value):
    import datetime as dt
    m = DATE.match(value or "")
    if not m or m.group(2).lower() not in MONTHS:
        return None
    try:
        return dt.datetime(int(m.group(3)), MONTHS.index(m.group(2).lower()) + 1, int(m.group(1)),
                           int(m.group(4)), int(m.group(5)), int(m.group(6) or 0))
    except ValueError:
        return None


def test_normalize_dates_match_python(spark, sf001):
    want = {}
    for t in _threads(sf001):
        for m in t["messages"] or []:
            dh = _last(m["payload"]["headers"], "date")
            want[m["id"]] = (dh, _wallclock(dh))
    got = {r["message_id"]: (r["date_header"], r["date"]) for r in ingest_jobs.normalize_dates(spark, sf001).collect()}
    assert got == want


def test_html_to_text_match_python(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "emails.parquet"), columns=["thread_id", "raw_body"]).to_pylist()
    want = {}
    for r in rows:
        if r["raw_body"] is None:
            continue
        a = WS.sub(" ", re.sub(r"<[^>]+>", " ", r["raw_body"])).strip(" ")
        t = WS.sub(" ", html.unescape(re.sub(r"<[^<]+?>", " ", r["raw_body"]))).strip(" ")
        want[r["thread_id"]] = (a, t)
    got = {r["thread_id"]: (r["archive_text"], r["thread_text"])
           for r in ingest_jobs.html_to_text(spark, sf001).collect()}
    bad = [k for k in want if got.get(k) != want[k]]
    assert not bad, bad[:3]
