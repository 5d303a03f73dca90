"""Token counts per document from a two-tier table of word lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.bpe import WordCache, frequent_words
from mailsift.llm.frames import append_columns


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``n_tokens``: how many tokens the tokenizer file gives for each whole text.

    Counting is one map over the documents.  The lengths of the vocabulary's own words, the frequent
    ones, are broadcast (their number is bounded by the vocabulary); every other word is encoded where it
    is met and remembered by that task, so no word is ever shuffled.  Special strings inside a
    text count as the tokenizers library counts them by default.  NULL and '' have no tokens; an input
    column named ``n_tokens`` is replaced.
    """
    cache = WordCache(tokenizer, len)
    lengths = df.sparkSession.sparkContext.broadcast({w: cache.encode(" " + w) for w in frequent_words(tokenizer)})

    def make():
        cache = WordCache(tokenizer, len)
        cache.words.update(lengths.value)
        return lambda texts: [[sum(cache.parts(t)) if t else 0 for t in texts]]

    return append_columns(df, text, {"n_tokens": "bigint"}, make, keep_text)


def n_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; NULL has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
