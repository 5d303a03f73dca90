"""The corpus pipeline keeps its columns and lets every stage's decisions take effect."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, sf0001, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).withColumn("score", F.lit("a column of the user's own"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf0001).write.parquet(path := str(tmp_path / name))
        docs = spark.read.parquet(path)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.where("score is distinct from 'a column of the user''s own'").isEmpty()
            assert docs.columns == columns and 0.5 * before < docs.count() <= before
            assert docs.where("n_chars <> char_length(text)").isEmpty()
    assert docs.where("length < 1 or offset + length > 2048").isEmpty()
