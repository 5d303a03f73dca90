"""The mailbox follows the last delivered document of each thread, whatever the batches, stops and repeats."""

import json

import pytest

from mailsift.plans.workspace import Workspace
from mailsift.streaming.mailbox_stream import mirror_mailbox


def document(key, *messages):   # mail made up for the test
    return json.dumps({"id": key, "messages": list(messages)})


def message(key, labels=None, sent=None):
    return {k: v for k, v in {"id": key, "labelIds": labels, "internalDate": sent, "payload": {"mimeType": "text/plain"}}.items() if v is not None}


DELIVERIES = [
    (1, document("a", message("a1", ["INBOX", "UNREAD"], "1000"), message("a2", ["INBOX"], "soon"))),
    (2, document("b", message("b1", ["INBOX"]))),
    (3, "cut off {"), (4, document("kept")),
    (5, document("b", message(None, ["INBOX"]))),
    (6, document("a", message("a2", ["INBOX"]), message("a3"), message("a2", ["SENT"], "2500"), message("a4", [], "1.5"))),
    (7, document("c", message("c1", ["INBOX"], "99999999999999999999"))),
]
WANT = {("a2", "a", ("SENT",), 2500), ("a3", "a", (), None), ("a4", "a", (), None), ("c1", "c", ("INBOX",), None),
        ("k1", "kept", ("INBOX",), 7000), ("n1", None, None, None), (None, "kept", ("INBOX",), None)}


@pytest.fixture
def mailbox(spark):
    rows = [("a0", "a", ["INBOX"], 1), ("b0", "b", ["INBOX"], 1), ("k1", "kept", ["INBOX"], 7), ("n1", None, None, None), (None, "kept", ["INBOX"], None)]
    return spark.createDataFrame(rows, "message_id string, thread_id string, label_ids array<string>, seconds int").selectExpr(
        "message_id", "thread_id", "label_ids", "timestamp_seconds(seconds) as internal_date")


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, "delivery_id long, document string").coalesce(1).write.parquet(str(folder / name))


def source(spark, folder):
    return (spark.readStream.schema("delivery_id long, document string").option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(str(folder)))


def check(table):
    rows = table.selectExpr("message_id", "thread_id", "label_ids", "unix_millis(internal_date)").collect()
    assert len(rows) == len(WANT) and {(m, t, labels if labels is None else tuple(labels), sent) for m, t, labels, sent in rows} == WANT


def test_batches_and_late_deliveries_never_change_the_rows(spark, mailbox, tmp_path):
    land(spark, tmp_path / "one", "a", DELIVERIES)
    ws = Workspace(spark, "test")
    check(mirror_mailbox(source(spark, tmp_path / "one"), mailbox, ws, 2))
    rejects = spark.read.parquet(ws.path("quarantine", "batch=0", "v=*")).select("reason").collect()
    assert sorted(r[0] for r in rejects) == ["no_messages", "unparseable"]
    ws = Workspace(spark, "test")
    for name, rows in (("a", DELIVERIES[4:]), ("b", DELIVERIES[:4]), ("c", DELIVERIES[2:3]), ("d", DELIVERIES[1:6])):   # late, rejected, repeated
        land(spark, tmp_path / "many", name, rows)
        table = mirror_mailbox(source(spark, tmp_path / "many"), mailbox, ws, 2)
    check(table)
