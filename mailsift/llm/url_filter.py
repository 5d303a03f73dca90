"""URL filtering: host and path rules first, two character language models for the rest."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.frames import append_columns
from mailsift.session import ship_package

ORDERS = 5          # contexts of 0 to 4 bytes
SLOTS = 1 << 15     # counters for each order; the whole model has ORDERS * 2 * 2 * SLOTS numbers
_STRENGTH = 2.0     # how many observations the shorter context is worth
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; '' without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; '' without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path-prefix`` that fits, or NULL.

    A rule fits its host and every subdomain of it.  Of two equally long rules the one with the longer host wins.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), -r.index("/"))):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _slots(urls: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte of every URL the counter of its gram and of its context, by order; and where URLs begin."""
    data = [b"\0" * (ORDERS - 1) + (u or "").encode() + b"\n" for u in urls]
    joined = np.frombuffer(b"".join(data), np.uint8).astype(np.uint64)
    sizes = np.array([len(d) for d in data])
    begins = np.cumsum(sizes) - sizes
    at = np.ones(len(joined), bool)
    for k in range(ORDERS - 1):
        at[begins + k] = False
    at = np.flatnonzero(at)
    grams, contexts = [], []
    context = np.zeros(len(at), np.uint64)
    for order in range(ORDERS):
        if order:
            context = (context + joined[at - order] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            context ^= context >> np.uint64(31)
        gram = (context + joined[at] + np.uint64(257)) * np.uint64(0xC2B2AE3D27D4EB4F)
        grams.append((gram >> np.uint64(40)).astype(np.int64) % SLOTS + 2 * order * SLOTS)
        contexts.append((context >> np.uint64(40)).astype(np.int64) % SLOTS + (2 * order + 1) * SLOTS)
    return np.array(grams), np.array(contexts), np.cumsum(sizes - ORDERS + 1) - (sizes - ORDERS + 1)


@dataclass
class UrlModel:
    """Gram and context counts of accepted (row 1) and rejected (row 0) URLs, and the calibration of their difference."""

    counts: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def difference(self, urls: list[str | None]) -> np.ndarray:
        """Log-likelihood of the accepted model minus that of the rejected one, per byte of the URL.

        The probability of a byte after a context mixes its count with the probability after the next shorter
        context, so a context that was rarely seen counts for little.
        """
        if not urls:
            return np.zeros(0)
        grams, contexts, begins = _slots(urls)
        logs = []
        for counts in self.counts:
            p = np.full(grams.shape[1], 1 / 256)
            for gram, context in zip(grams, contexts, strict=True):
                p = (counts[gram] + _STRENGTH * p) / (np.maximum(counts[context], counts[gram]) + _STRENGTH)
            logs.append(np.log(p))
        sizes = np.diff([*begins, grams.shape[1]])
        return np.add.reduceat(logs[1] - logs[0], begins) / sizes

    def accepted(self, urls: list[str | None]) -> np.ndarray:
        """Calibrated probability that a URL belongs to the accepted ones."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(urls) + self.offset, -30, 30)))


def train(labelled: DataFrame) -> UrlModel | None:
    """Count the grams of all rows (``url``, ``accepted``) in Spark and calibrate on a fifth kept apart.

    Tasks send counters, never URLs, so what reaches the driver is bounded by the model's size.
    Without URLs of both kinds there is nothing to compare and the result is None.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select("url", "accepted", (F.pmod(F.crc32(F.col("url").cast("binary")), F.lit(5)) == 0).alias("apart"))

    def count(frames):
        total = np.zeros((2, 2 * ORDERS * SLOTS), np.int64)
        for frame in frames:
            for kind, urls in frame.groupby("accepted")["url"]:
                grams, contexts, _ = _slots(urls.tolist())
                total[int(kind)] += np.bincount(np.concatenate([grams.ravel(), contexts.ravel()]), minlength=total.shape[1])
        kind, slot = np.nonzero(total)
        yield pd.DataFrame({"kind": kind, "slot": slot, "n": total[kind, slot]})

    sums = (rows.where(~F.col("apart")).mapInPandas(count, "kind long, slot long, n long")
            .groupBy("kind", "slot").agg(F.sum("n").alias("n")).toPandas())
    if sums["kind"].nunique() < 2:
        return None
    counts = np.zeros((2, 2 * ORDERS * SLOTS))
    counts[sums["kind"], sums["slot"]] = sums["n"]
    model = UrlModel(counts)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def bins(frames):
        for frame in frames:
            score = np.round(np.clip(shared.value.difference(frame["url"].tolist()), -5, 5) * 50) / 50
            yield pd.DataFrame({"score": score, "accepted": frame["accepted"]})

    seen = (rows.where("apart").mapInPandas(bins, "score double, accepted boolean")
            .groupBy("score", "accepted").count().toPandas())
    if seen["accepted"].nunique() == 2:
        model.slope, model.offset = _logistic(seen["score"].to_numpy(), seen["accepted"].to_numpy(float), seen["count"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit in which both outcomes weigh the same, drawn slightly to 1 and 0."""
    w = n / np.where(y > 0, (n * y).sum(), (n * (1 - y)).sum())
    a, b, pull = 1.0, 0.0, 0.01
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        g, h = w * (y - p), w * p * (1 - p)
        hessian = np.array([[(h * x * x).sum() + pull, (h * x).sum()], [(h * x).sum(), h.sum() + pull]])
        step = np.linalg.solve(hessian, [(g * x).sum() - pull * (a - 1), g.sum() - pull * b])
        a, b = a + np.clip(step[0], -0.5, 0.5), b + np.clip(step[1], -0.5, 0.5)
    return float(a), float(b)


def judge_urls(df: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``p_accept`` and ``verdict`` (allow or block) to every row.

    ``rules`` maps ``host/path-prefix`` to a verdict.  URLs that a rule decides teach the two models, and the models
    decide the URLs that no rule fits: allowed from a calibrated probability of one half.  If the rules leave
    no URL of one kind, ``p_accept`` is NULL and such URLs are allowed.  NULL and text without ``://`` have an
    empty host and path and are judged like other URLs.  Input columns with the new names are replaced.
    """
    address = df[url].cast("string")
    ruled = df.withColumns({"host": host_of(address), "path": path_of(address)})
    ruled = ruled.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    judged = ruled.withColumns({"verdict": by_rule, "__address": F.concat("host", "path")})
    model = train(judged.where(F.col("rule").isNotNull())
                  .select(F.col("__address").alias("url"), (F.col("verdict") == "allow").alias("accepted")))
    if model is None:
        return judged.drop("__address").withColumns({"p_accept": F.lit(None).cast("double"), "verdict": F.coalesce("verdict", F.lit("allow"))})
    shared = df.sparkSession.sparkContext.broadcast(model)
    scored = append_columns(judged, "__address", {"p_accept": "double"},
                            lambda: lambda urls: [shared.value.accepted(urls)], keep_text=False)
    return scored.withColumn("verdict", F.coalesce("verdict", F.when(F.col("p_accept") >= 0.5, "allow").otherwise("block")))
