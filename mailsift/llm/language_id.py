"""Language identification with averaged hashed subword embeddings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.frames import append_columns
from mailsift.session import ship_package

BUCKETS = 1 << 14
UNKNOWN = "und"


def subwords(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed buckets and counts of all runs of 1 to 3 characters in the lower-cased letters of a text.

    Whatever is no letter counts as one word boundary, digits and marks included.  A text without letters has none.
    """
    if not text:
        return np.zeros(0, np.int64), np.zeros(0)
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    distinct, which = (np.arange(128), codes) if codes.max() < 128 else np.unique(codes, return_inverse=True)
    letter = np.array([chr(c).isalpha() for c in distinct.tolist()])[which]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0)
    keep = letter | np.concatenate([[False], letter[:-1]])
    c = np.where(letter, codes, 32)[keep]
    c = np.concatenate([[32], c, [32]]).astype(np.uint32)
    two = c[:-1] * np.uint32(0x01000193) + c[1:]
    three = two[:-1] * np.uint32(0x01000193) + c[2:]
    parts = [(x * np.uint32(salt)) >> np.uint32(18) for x, salt in
             ((c, 0x9E3779B1), (two, 0x85EBCA6B), (three, 0xC2B2AE35))]
    counts = np.bincount(np.concatenate(parts), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used] / counts.sum()


@dataclass
class LanguageModel:
    """``table`` holds each subword's share in each language's score: its embedding times the softmax weights."""

    languages: list[str]
    table: np.ndarray
    temperature: float
    least: float

    def predict(self, texts: list[str | None]) -> list[list]:
        """Language, probability and whether the model stands by it, for each text."""
        languages, scores, sure = [], [], []
        for text in texts:
            used, share = subwords(text)
            if not len(used):
                languages.append(UNKNOWN), scores.append(0.0), sure.append(False)
                continue
            p = _softmax(share @ self.table[used] / self.temperature)
            best = int(p.argmax())
            languages.append(self.languages[best]), scores.append(float(p[best])), sure.append(bool(p[best] >= self.least))
        return [languages, scores, sure]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], width: int = 16, epochs: int = 12,
        rate: float = 0.5, seed: int = 7, kept: float = 0.999) -> LanguageModel | None:
    """Train embeddings and softmax by stochastic gradient descent; a fifth of the rows calibrates the scores.

    The calibration rows set the temperature with the best likelihood, and the rejection limit: the score
    that a share ``kept`` of them reaches, but one half at most.  So a text whose language is likelier than all others
    together always passes.
    """
    languages = sorted(set(labels))
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    y = np.array([languages.index(x) for x in labels])
    apart = np.arange(len(y)) % 5 == 4
    embeddings, weights = rng.normal(0, 0.1, (BUCKETS, width)), rng.normal(0, 0.1, (width, len(languages)))
    balance = len(y) / (len(languages) * np.bincount(y, minlength=len(languages)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(np.flatnonzero(~apart)).tolist():
            used, share = texts[i]
            hidden = share @ embeddings[used]
            error = _softmax(hidden @ weights)
            error[y[i]] -= 1
            error *= min(balance[y[i]], 5.0)
            back = weights @ error
            weights -= step * np.outer(hidden, error)
            # A subword's step follows its share of the text; the factor makes up for the averaging.
            embeddings[used] -= step * 20 * np.outer(share, back)
    table = embeddings @ weights
    held = np.flatnonzero(apart) if apart.any() else np.arange(len(y))
    logits = np.array([texts[i][1] @ table[texts[i][0]] for i in held.tolist()])
    likelihood = {t: np.log(_softmax(logits / t)[np.arange(len(held)), y[held]] + 1e-12).mean() for t in (0.25, 0.5, 1.0, 1.5, 2.0, 3.0, 5.0)}
    temperature = max(likelihood, key=likelihood.get)
    best = np.sort(_softmax(logits / temperature).max(1))
    return LanguageModel(languages, table, temperature, min(0.5, float(best[int((1 - kept) * len(best))])))


def train(df: DataFrame, usable: Column, rows: int = 2_000, text: str = "text", lang: str = "lang",
          key: str = "doc_id") -> LanguageModel | None:
    """Fit on about ``rows`` labelled rows, spread evenly by a hash of their key, as ``usable`` allows.

    ``rows`` bounds what the driver receives: subword counts of at most ``BUCKETS`` numbers a row.  Rows with NULL
    text or language teach nothing.  Without a labelled row there is no model.
    """
    ship_package(df.sparkSession)
    labelled = df.where(usable & F.col(lang).isNotNull() & F.col(text).isNotNull())
    there = labelled.count()
    if not there:
        return None
    part = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("language")), F.lit(1 << 30)) < int((1 << 30) * min(1.0, rows / there))

    def features(frames):
        for frame in frames:
            found = [subwords(t) for t in frame["text"]]
            yield pd.DataFrame({"key": frame["key"], "lang": frame["lang"], "used": [u for u, _ in found], "share": [s for _, s in found]})

    got = (labelled.where(part).select(F.col(key).cast("string").alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
           .mapInPandas(features, "key string, lang string, used array<long>, share array<double>").toPandas())
    got = got[got["used"].map(len) > 0].sort_values(["key", "lang"], kind="stable")
    return fit(list(zip(got["used"], got["share"], strict=True)), got["lang"].tolist())


def identify(df: DataFrame, model: LanguageModel | None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` from each whole text.

    NULL and texts without a letter get ``und``, score 0 and are not accepted; so do all texts when there is no model.
    Input columns with the new names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        held = shared.value or LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1)), 1.0, 2.0)

        def predict(texts):
            found = held.predict(texts)
            return found if shared.value else [found[0], [0.0] * len(texts), found[2]]
        return predict

    return append_columns(df, text, {"lang_pred": "string", "score": "double", "accepted": "boolean"}, make, keep_text)
