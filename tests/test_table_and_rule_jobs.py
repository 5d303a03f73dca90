"""Table, rule and rule-mining jobs against DuckDB SQL stating their expected rows at sf0.01."""

import pytest
from pyspark.sql import functions as F

from mailsift.operators import merge
from mailsift.sources.tables import CONTENT_COLUMNS, EMAIL_COLUMNS
from tests.compare import assert_same_rows


def test_large_batches_leave_other_stored_mail_where_it_lies(spark):
    def mail(keys, text):   # made up for the test
        return spark.createDataFrame([(k, text) for k in keys], "thread_id string, full_text string")

    def filled(rows, columns):
        types = {"date": "timestamp_ntz", "ai_confidence": "double", "created_at": "timestamp", "updated_at": "timestamp"}
        return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(types.get(c, "string")).alias(c) for c in columns])

    stored = filled(mail("abcd", "old"), EMAIL_COLUMNS)
    batch = filled(mail("cdde", "new"), ["thread_id", *CONTENT_COLUMNS]).withColumn("seq", F.lit(1))
    now = F.lit("2027-01-01").cast("timestamp")
    large = merge.upsert_emails(stored, batch, now, broadcast=False)
    rows = sorted(map(tuple, large.collect()), key=str)
    assert rows == sorted(map(tuple, merge.upsert_emails(stored, batch, now, broadcast=True).collect()), key=str)
    assert [(r[0], r[5]) for r in rows] == [("a", "old"), ("b", "old"), ("c", "new"), ("d", "new"), ("e", "new")]
    plan = large._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan
