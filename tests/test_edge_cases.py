"""Hand-built rows for thresholds, overrides, merges and mailbox laws."""

from datetime import datetime, timezone

from pyspark.sql import functions as F
from mailsift.functions.text import archive_text, thread_text
from mailsift.operators import merge, mining, rules, selection
from mailsift.plans.workspace import ts_literal

NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)
EMAIL_DDL = ("thread_id STRING, sender STRING, subject STRING, date TIMESTAMP_NTZ, snippet STRING, "
             "full_text STRING, raw_body STRING, ai_category STRING, ai_confidence DOUBLE, "
             "manual_category STRING, created_at TIMESTAMP, updated_at TIMESTAMP")
T0 = datetime(2020, 1, 1, tzinfo=timezone.utc)


def _email(tid, sender="a@x.example", text="hello", ai=None, manual=None):
    return (tid, sender, "s", None, "snip", text, text, ai, None if ai is None else 0.5, manual, T0, T0)


def test_sender_purity_thresholds(spark):
    rows = ([("C", "two")] * 2 + [("C", "three")] * 3 + [("C", "five")] * 4 + [("D", "five")]
            + [("C", "six")] * 5 + [("D", "six")])
    labeled = spark.createDataFrame(rows, "category STRING, sender STRING")
    pure = mining.sender_purity(mining.sender_counts(labeled))
    got = {(r["category"], r["sender"]) for r in pure.collect()}
    assert got == {("C", "three"), ("C", "six")}


def test_keyword_dominance_thresholds(spark):
    rows = []
    for term, own, other in [("five", 5, 0), ("sixtwo", 6, 2), ("seventwo", 7, 2)]:
        rows += [(f"{term}-a{i}", "A", term) for i in range(own)]
        rows += [(f"{term}-b{i}", "B", term) for i in range(other)]
    hits = spark.createDataFrame(rows, "thread_id STRING, category STRING, term STRING")
    got = {(r["category"], r["term"]) for r in mining.keyword_dominance(hits).collect()}
    assert got == {("A", "seventwo")}


def test_top_keywords_short_term_uses_a_slot(spark):
    dom = spark.createDataFrame([("A", "pin", 9, 0), ("A", "long", 9, 0)],
                                "category STRING, term STRING, docs BIGINT, others BIGINT")
    feats = spark.createDataFrame([("pin", 1.0, 1), ("long", 0.5, 2)], "term STRING, importance DOUBLE, rank INT")
    got = [(r["term"], r["rank"]) for r in mining.top_keywords(dom, feats, k=1).collect()]
    assert got == []
    got = [(r["term"], r["rank"]) for r in mining.top_keywords(dom, feats, k=2).collect()]
    assert got == [("long", 2)]


def test_eight_sender_rule_cases(spark):
    # Addresses are invented for the test.
    hard = spark.createDataFrame(
        [(1, "owner@example.com", "Me"), (2, "contact@example.com", "Contact"),
         (3, "codehost", "Work/Professional"), (4, "registry", "Work/Professional"),
         (5, "auction", "Shopping/Promotions"), (6, "market", "Marketplace Ads")],
        "priority INT, pattern STRING, category STRING")
    guards = spark.createDataFrame([("Me", "owner@example.com"), ("Contact", "contact@example.com")],
                                   "category STRING, required_sender STRING")
    cases = [
        ("1", "owner@example.com", "Some Category", "Me", 1.0),
        ("2", "contact@example.com", "Me", "Contact", 1.0),
        ("3", "noreply@codehost.example", "Survey", "Work/Professional", 1.0),
        ("4", "deals@auction.example", "Other", "Shopping/Promotions", 1.0),
        ("5", "promo@market.example", "Contact", "Marketplace Ads", 1.0),
        ("6", "stranger@example.com", "Me", "Other/Review", 0.3),
        ("7", "stranger@example.com", "Contact", "Other/Review", 0.3),
        ("8", "stranger@example.com", "Work/Professional", "Work/Professional", 0.3),
        ("9", None, "Me", "Other/Review", 0.3),
        ("10", "OWNER <Owner@Example.com.evil.example>", "X", "Me", 1.0),
    ]
    scored = spark.createDataFrame([(c[0], c[1], c[2], 0.3) for c in cases],
                                   "thread_id STRING, sender STRING, category STRING, confidence DOUBLE")
    out = rules.guard_categories(rules.apply_hard_rules(scored, hard), guards)
    got = {r["thread_id"]: (r["category"], r["confidence"]) for r in out.collect()}
    for tid, _, _, cat, conf in cases:
        assert got[tid] == (cat, conf), tid


def test_classify_by_rules_first_match_and_nulls(spark):
    rule_df = spark.createDataFrame(
        [(1, "sender", "shop", "S"), (2, "body", "transfer", "B"), (3, "body", "pin", "P")],
        "priority INT, field STRING, pattern STRING, category STRING")
    emails = spark.createDataFrame(
        [("a", "X@SHOP.example", "bank Transfer"), ("b", "x@y", "shipping"), ("c", None, None),
         ("d", "x@y", "")], "thread_id STRING, sender STRING, full_text STRING")
    got = {r["thread_id"]: (r["category"], r["priority"]) for r in
           rules.classify_by_rules(emails, rule_df).collect()}
    assert got == {"a": ("S", 1), "b": ("P", 3), "c": (None, None), "d": (None, None)}


def _upsert(spark, stored, batch):
    emails = spark.createDataFrame(stored, EMAIL_DDL)
    b = spark.createDataFrame(batch, "seq BIGINT, thread_id STRING, sender STRING, subject STRING, "
                                     "date TIMESTAMP_NTZ, snippet STRING, full_text STRING, raw_body STRING")
    return emails, b


def test_upsert_keeps_labels_and_is_idempotent(spark):
    stored = [_email("k1", ai="A", manual="M"), _email("k2")]
    batch = [(1, "k1", "new@x", "s", None, "snip", "old", "old"),
             (2, "k1", None, "s", None, "snip", "newer", "newer"),
             (1, "k3", "n@x", "s", None, "snip", "t", "t"),
             (1, "k3", "n@x", "s", None, "snip", "t", "t")]
    emails, b = _upsert(spark, stored, batch)
    for broadcast in (True, False):
        once = merge.upsert_emails(emails, b, ts_literal(NOW), broadcast=broadcast)
        rows = {r["thread_id"]: r for r in once.collect()}
        assert set(rows) == {"k1", "k2", "k3"}
        assert rows["k1"]["sender"] is None and rows["k1"]["full_text"] == "newer"
        assert rows["k1"]["ai_category"] == "A" and rows["k1"]["manual_category"] == "M"
        assert rows["k1"]["created_at"] == T0.replace(tzinfo=None) or rows["k1"]["created_at"].year == 2020
        assert rows["k1"]["updated_at"].year == 2027
        assert rows["k2"]["updated_at"].year == 2020
        assert rows["k3"]["ai_category"] is None and rows["k3"]["created_at"].year == 2027
        twice = merge.upsert_emails(once, b, ts_literal(datetime(2028, 1, 1, tzinfo=timezone.utc)),
                                    broadcast=broadcast)
        assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_merge_predictions_never_inserts(spark):
    emails = spark.createDataFrame([_email("k1", ai="A"), _email("k2", ai="B")], EMAIL_DDL)
    preds = spark.createDataFrame([("k1", "A", 0.5), ("zz", "C", 0.9), ("k2", "C", 0.7)],
                                  "thread_id STRING, category STRING, confidence DOUBLE")
    rows = {r["thread_id"]: r for r in merge.merge_predictions(emails, preds, ts_literal(NOW)).collect()}
    assert set(rows) == {"k1", "k2"}
    assert rows["k1"]["updated_at"].year == 2020
    assert (rows["k2"]["ai_category"], rows["k2"]["ai_confidence"]) == ("C", 0.7)
    assert rows["k2"]["updated_at"].year == 2027


def test_short_text_counts_bytes(spark):
    hebrew = "א" * 40  # 80 bytes, 40 characters
    emails = spark.createDataFrame([_email("0123456789abcdef", text=hebrew), _email("x", text="a" * 99),
                                    _email("y", text="a" * 100), _email("z", text=None),
                                    _email("0123456789abcde", text="")], EMAIL_DDL)
    got = {r["thread_id"]: r["refetchable"] for r in selection.select_hex_ids(emails).collect()}
    assert got == {"0123456789abcdef": True, "x": False, "z": False, "0123456789abcde": False}


def test_html_cleaning_modes(spark):
    df = spark.createDataFrame([("a < b > c &amp; d e <b>x</b>",), ("",)], "h STRING")
    rows = df.select(archive_text(F.col("h")).alias("a"), thread_text(F.col("h")).alias("t")).collect()
    assert rows[0]["a"] == "a c &amp; d e x"
    assert rows[0]["t"] == "a c & d e x"
    assert rows[1]["a"] == "" and rows[1]["t"] == ""


def test_rule_search_path_equals_case_chain(spark, sf001):
    import os
    emails = spark.read.parquet(os.path.join(sf001, "emails.parquet")).select("thread_id", "sender", "full_text")
    terms = [r["term"] for r in spark.read.parquet(os.path.join(sf001, "term_weights.parquet"))
             .orderBy(F.desc("importance"), "term").limit(150).collect()]
    rows = [(i + 1, "body" if i % 3 else "sender", t, f"C{i % 7}") for i, t in enumerate(terms)]
    rule_df = spark.createDataFrame(rows, "priority INT, field STRING, pattern STRING, category STRING")
    for n in (10, 100, len(rows)):
        found = {r["thread_id"]: r["priority"] for r in rules.classify_by_rules(emails, rule_df.where(F.col("priority") <= n)).collect()}
        for e in emails.collect():
            texts = {"sender": e["sender"], "body": e["full_text"]}
            first = next((i for i, field, pattern, _ in rows[:n] if texts[field] is not None and pattern in texts[field].lower()), None)
            assert found[e["thread_id"]] == first


def test_empty_patterns_match_every_text_in_lists_of_any_length(spark):
    emails = spark.createDataFrame([("a", "x@example.com", "hello"), ("b", None, None)], "thread_id STRING, sender STRING, full_text STRING")
    for n in (1, 100):
        listed = [(i, "body", f"no such text {i}", "C") for i in range(n)] + [(n, "body", "", "Any")]
        table = spark.createDataFrame(listed, "priority INT, field STRING, pattern STRING, category STRING")
        assert {r["thread_id"]: r["category"] for r in rules.classify_by_rules(emails, table).collect()} == {"a": "Any", "b": None}


def test_header_values():
    # Made-up headers: raw UTF-8, Latin-1, encoded, mixed, folded, unknown charset.
    from mailsift.sources.mbox import parse_message

    def subject(raw: bytes) -> str | None:
        return parse_message(b"From x\nMessage-ID: <1@x>\nSUBJECT: " + raw + b"\nSubject: second\n\nbody").get("subject")

    assert subject("Naïve שלום".encode()) == "Naïve שלום"
    assert subject(b"caf\xe9 time") == "caf time"
    assert subject("=?utf-8?B?w7xiZXI=?= naïve =?iso-8859-1?Q?caf=E9_x?=".encode()) == "über naïve café x"
    assert subject(b"=?utf-8?Q?a?=\n =?utf-8?Q?b?= c") == "ab c"
    assert subject(b"=?no-such-charset?Q?a?= b") == "=?no-such-charset?Q?a?= b"


def test_confidence_must_be_a_number_and_json_must_end(spark):
    import json

    from mailsift.operators import labeling
    category = labeling.OFFERED_CATEGORIES[0]

    def reply(confidence) -> str:
        return json.dumps({"results": [{"threadId": "t", "category": category, "confidence": confidence}]})

    # Made-up replies of a labelling model.
    replies = [reply(0.5), reply("0.25"), reply(True), reply("0.5d"), reply(1), reply(None), reply(0.5) + " Hope {this} helps", "Sure: " + reply(0.75) + " Bye"]
    log = spark.createDataFrame([(i, 1, ["t"], 200, r) for i, r in enumerate(replies)], "batch_id LONG, attempt INT, requested_ids ARRAY<STRING>, status INT, reply STRING")
    assert {r["batch_id"]: r["confidence"] for r in labeling.parse_label_replies(log).collect()} == {0: 0.5, 1: 0.25, 4: 1.0, 7: 0.75}


def test_snapshots_on_another_default_filesystem(spark, tmp_path):
    from mailsift.sources.store import SnapshotTable
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.shared.link./data", f"file://{tmp_path}")
    conf.set("fs.defaultFS", "viewfs://shared/")
    try:
        table = SnapshotTable(spark, "/data/emails")
        table.write(spark.range(3))
        second = table.write(table.read().union(spark.range(1)))
        assert table.versions() == [0, 1] and table.read(0).count() == 3 and second.count() == 4
    finally:
        conf.set("fs.defaultFS", before)
