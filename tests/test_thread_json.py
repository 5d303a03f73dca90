"""Thread documents read as JSON text give the rows of the parquet copy; unusable ones are set aside with a reason."""

import base64
import json
import os

import pytest

from mailsift.operators import messages
from mailsift.plans import ingest_jobs
from mailsift.sources.tables import EMAIL_COLUMNS

# Documents made up for the tests, good and broken.
BROKEN = [('{"id": "cut", "messages": [', "unparseable"), ("", "unparseable"), (None, "unparseable"), ("null", "no_thread_id"),
          ('{"error": {"code": 404}}', "no_thread_id"), ('{"id": 7, "messages": [{}]}', "no_thread_id"), ("[]", "no_thread_id"),
          ('{"id": "empty", "messages": []}', "no_messages"), ('{"id": "none"}', "no_messages")]


def text(words, kind="plain"):
    return {"mimeType": f"text/{kind}", "body": {"data": base64.urlsafe_b64encode(words.encode()).decode()}}


def multipart(kind, *parts):
    return {"mimeType": f"multipart/{kind}", "parts": list(parts)}


def thread(key, payload, **fields):
    return json.dumps({"id": key, "messages": [{"id": f"{key}-1", "payload": payload, **fields}], "unknown": [1]})


@pytest.fixture
def tables(spark, tmp_path):
    """Two stored mails and deliveries in which one thread comes three times, the second time with a newer text."""
    stored = [("a", "ann", "old", None, None, "old text", "old text", "Work", 0.5, None, None, None),
              ("z", "zoe", "kept", None, None, "kept", "kept", None, None, "", None, None)]
    schema = ("thread_id string, sender string, subject string, date timestamp_ntz, snippet string, full_text string, raw_body string, "
              "ai_category string, ai_confidence double, manual_category string, created_at timestamp, updated_at timestamp")
    spark.createDataFrame(stored, schema).write.parquet(str(tmp_path / "emails.parquet"))
    rows = [(5, thread("a", text("newest"), snippet="s")), (3, thread("a", text("older"))), (4, thread("b", text("<p>b &amp; c</p>", "html"))),
            (1, thread("a", text("first"))), (9, '{"id": "a", "messages": []}')]
    spark.createDataFrame(rows, "delivery_id long, document string").write.parquet(str(tmp_path / "thread_deliveries.parquet"))
    return tmp_path


def test_import_keeps_the_last_accepted_document(spark, tables):
    once = ingest_jobs.import_thread_documents(spark, str(tables))
    assert once.columns == EMAIL_COLUMNS
    got = {r["thread_id"]: r for r in once.collect()}
    assert set(got) == {"a", "b", "z"} and got["z"]["full_text"] == "kept"
    assert got["a"]["full_text"] == "Subject: No Subject\nSender: Unknown Sender\n\nnewest" and got["a"]["ai_category"] == "Work"
    assert got["b"]["raw_body"] == "b & c" and got["b"]["snippet"] == ""
    again = tables / "again"
    once.write.parquet(str(again / "emails.parquet"))
    spark.read.parquet(str(tables / "thread_deliveries.parquet")).write.parquet(str(again / "thread_deliveries.parquet"))
    assert sorted(map(repr, ingest_jobs.import_thread_documents(spark, str(again)).collect())) == sorted(map(repr, got.values()))
