"""The corpus jobs: each applies one operator to a whole table below ``tables_dir``."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import (
    byte_bpe,
    decontaminate,
    divergence,
    language_id,
    merkle,
    near_duplicates,
    packing,
    page_text,
    quality_trees,
    sharding,
    site_lines,
    token_counts,
    url_filter,
)

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    judged = url_filter.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "p_accept")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), width=3, percent=85)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return page_text.extract_text(_table(spark, tables_dir, "pages"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the base rules and the quality model.

    A document fails the base rules with under 50 words, or if over half of its words repeat in three-word runs.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_trees.train(documents, _table(spark, tables_dir, "labels"))
    judged = quality_trees.judge_quality(documents, model, keep_text=False)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *quality_trees.STATISTICS, failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "quality")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that recur on their source."""
    return site_lines.drop_site_boilerplate(_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled two thirds."""
    documents = _table(spark, tables_dir, "documents")
    model = language_id.train(documents, ~held_out(F.col("doc_id")))
    found = language_id.identify(documents.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items, and of which items."""
    found = decontaminate.find_benchmark_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as token pieces placed in sequences of 2,048."""
    pieces = packing.cut_into_pieces(_table(spark, tables_dir, "documents"), _tokenizer(tokenizers), 2048)
    return packing.pack(pieces, 2048)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    documents = _table(spark, tables_dir, "documents")
    sized = documents.select("doc_id", "text", token_counts.n_bytes(F.col("text")).alias("n_bytes"))
    counted = token_counts.count_tokens(sized, _tokenizer(tokenizers), keep_text=False)
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A uniformly shuffled place in one of 16 equally long shards for every document."""
    text = F.coalesce("text", F.lit(""))
    digests = _table(spark, tables_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                                                            F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(digests, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which words."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_text(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks, keep_text=False)
    decoded = encoded.withColumn("decoded", byte_bpe.decode_ids(spark, F.col("token_ids"), ranks))
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof of membership, checked with a copy in which a third of the texts have lost their capitals."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    received = F.when(altered, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    proofs = merkle.manifest(documents, checked={"received": merkle.digest_of(*map(F.col, documents.columns[:-1]), received)})
    siblings = F.concat_ws("", F.transform("path", lambda step: F.concat(step["left"], step["right"])))
    return (proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          merkle.fold(F.col("received"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
