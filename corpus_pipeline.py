"""From raw documents to packed training sequences, in five stages.

``run(spark, tables_dir)`` reads ``documents`` and ``benchmark`` below ``tables_dir``.  Each stage is a function of
``(spark, docs, tables_dir)`` that returns a DataFrame; its result is written as Parquet and read again as the next
stage's ``docs``.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import decontaminate, language_id, near_duplicates, packing, site_lines
from mailsift.llm.frames import written

SEQUENCE_LENGTH = 2048


def _sized(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` brought in line with a changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint")).select(columns) if "n_chars" in columns else docs.select(columns)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose language the model recognises; those without a letter go."""
    model = language_id.train(docs, F.lit(True))
    if model is None:
        return docs
    # The row travels as one value, so no column of it clashes with what the model adds.
    return language_id.identify(docs.select(F.struct("*").alias("row"), "text"), model).where("accepted").select("row.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the lines that recur across the documents of a source."""
    return _sized(site_lines.drop_site_boilerplate(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the documents."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return _sized(decontaminate.decontaminate(docs, benchmark), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in as few sequences as possible."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.cut_into_pieces(docs, tokenizer, SEQUENCE_LENGTH), SEQUENCE_LENGTH)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
