"""Quality filtering with gradient-boosted trees over document statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.frames import append_columns, column
from mailsift.session import ship_package

_SPACE = b" \t\n\v\f\r"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# What the trees see, and how the odds of good quality may move with it: -1 never up, 0 freely.
FEATURES = {"words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeated_words": -1, "distinct_words": 0,
            "capitals": 0, "digits": 0, "marks": 0, "line_words": 0}


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts of ``STATISTICS`` and the shares of ``FEATURES`` for a whole text."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = len(words)
    if not n:
        return [0, 0, len(data) - len(data.translate(None, b"#*$%&|<>")), 0, 0], [0.0] * len(FEATURES)
    chars = len(data.translate(None, _SPACE).decode("utf-8", "replace"))
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        first: dict[tuple, int] = {}
        covered = bytearray(n)
        for i, w in enumerate(windows):
            j = first.setdefault(w, i)
            if j != i:
                covered[i:i + 3] = covered[j:j + 3] = b"\1\1\1"
        repeated = sum(covered)
    dup = len(lines) - len(set(lines))
    ascii_letters = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = len(data) - len(data.translate(None, b"0123456789"))
    marks = len(data) - len(data.translate(None, b"!?.,;:'\"()-_/\\=+@^~`[]{}"))
    shares = [np.log1p(n), chars / n, symbols / chars, dup / len(lines), repeated / n, len(set(words)) / n ** 0.8,
              ascii_letters / chars, digits / chars, marks / chars, np.log1p(n / len(lines))]
    return [n, chars, symbols, dup, repeated], [float(x) for x in shares]


@dataclass
class Trees:
    """Boosted trees as flat arrays; node 0 of each tree is its root and a leaf's children are the leaf itself."""

    feature: np.ndarray
    limit: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int
    start: float
    least: float = 0.5

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of ``x``: all rows walk all trees level by level."""
        trees = np.arange(self.feature.shape[0])[None, :]
        at = np.zeros((len(x), self.feature.shape[0]), np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            right = x[rows, self.feature[trees, at]] > self.limit[trees, at]
            at = self.child[trees, at, right.astype(np.int64)]
        return 1 / (1 + np.exp(-(self.start + self.value[trees, at].sum(1))))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32,
        least: int = 10, smooth: float = 1.0) -> Trees:
    """Logistic gradient boosting on quantile bins, both classes weighing the same.

    A split on a constrained feature must not raise the value on its right side, and the leaves below it stay on their
    side of the middle, so the whole model is monotonic in that feature.
    """
    signs = list(FEATURES.values()) if x.shape[1] == len(FEATURES) else [0] * x.shape[1]
    limits = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(limits[f], x[:, f], side="left") for f in range(x.shape[1])], 1)
    weight = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    score = np.zeros(len(y))
    nodes = 2 ** (depth + 1) - 1
    shape = (trees, nodes)
    out = Trees(np.zeros(shape, np.int64), np.full(shape, np.inf), np.tile(np.arange(nodes)[None, :, None], (trees, 1, 2)), np.zeros(shape), depth, 0.0)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, hessian = weight * (y - p), weight * p * (1 - p) + 1e-9

        def leaf(g, h, low, high):
            return np.clip(g / (h + smooth), low, high)

        work = [(0, np.arange(len(y)), 0, -np.inf, np.inf)]
        while work:
            node, rows, level, low, high = work.pop()
            g, h = gradient[rows], hessian[rows]
            here = float(leaf(g.sum(), h.sum(), low, high))
            best = (1e-6, None)
            for f in range(x.shape[1]) if level < depth else ():
                size = len(limits[f]) + 1
                gs, hs, ns = (np.cumsum(np.bincount(binned[rows, f], w, size))[:-1] for w in (g, h, None))
                left, right = leaf(gs, hs, low, high), leaf(g.sum() - gs, h.sum() - hs, low, high)
                gain = gs * left - (hs + smooth) * left ** 2 / 2 + (g.sum() - gs) * right - (h.sum() - hs + smooth) * right ** 2 / 2
                gain -= g.sum() * here - (h.sum() + smooth) * here ** 2 / 2
                gain[(ns < least) | (len(rows) - ns < least) | (signs[f] * (right - left) < 0)] = -np.inf
                if len(gain) and gain.max() > best[0]:
                    b = int(gain.argmax())
                    best = (float(gain[b]), (f, b, (left[b] + right[b]) / 2))
            if best[1] is None:
                out.value[t, node] = rate * here
                score[rows] += rate * here
                continue
            f, b, middle = best[1]
            goes_right = binned[rows, f] > b
            out.feature[t, node], out.limit[t, node] = f, limits[f][b]
            out.child[t, node] = 2 * node + 1, 2 * node + 2
            bounds = ((low, high), (low, high)) if not signs[f] else ((middle, high), (low, middle)) if signs[f] < 0 else ((low, middle), (middle, high))
            work += [(2 * node + 1, rows[~goes_right], level + 1, *bounds[0]), (2 * node + 2, rows[goes_right], level + 1, *bounds[1])]
    return out


def train(df: DataFrame, labels: DataFrame, rows: int = 20_000, key: str = "doc_id", text: str = "text", label: str = "quality") -> Trees | None:
    """Fit on about ``rows`` labelled documents, spread evenly by a hash of their key.

    ``rows`` bounds what the driver receives: one short row of numbers a document.  The score a document needs is set on
    a fifth kept apart, where it accepts 99 % of the good ones unless a stricter limit costs none of them.  Without labels of
    both kinds there is no model.
    """
    ship_package(df.sparkSession)
    marked = labels.select(column(key).alias("key"), column(label).cast("double").alias("good")).dropna()
    there = marked.count()
    if not there:
        return None
    part = F.pmod(F.xxhash64(F.col("key").cast("string"), F.lit("quality")), F.lit(1 << 30)) < int((1 << 30) * min(1.0, rows / there))

    def features(frames):
        for frame in frames:
            yield pd.DataFrame({"key": frame["key"], "good": frame["good"], "x": [statistics(t)[1] for t in frame["text"]]})

    got = (df.select(column(key).alias("key"), column(text).cast("string").alias("text")).join(marked.where(part), "key")
           .select(F.col("key").cast("string").alias("key"), "good", "text")
           .mapInPandas(features, "key string, good double, x array<double>").toPandas().sort_values(["key", "good"]))
    if got["good"].nunique() < 2:
        return None
    x, y = np.array(got["x"].tolist()), (got["good"].to_numpy() > 0).astype(float)
    apart = np.arange(len(y)) % 5 == 4
    if len(set(y[apart])) < 2 or len(set(y[~apart])) < 2:
        return fit(x, y)
    model = fit(x[~apart], y[~apart])
    p = model.probability(x[apart])
    good = np.sort(p[y[apart] > 0])
    model.least = float(min(0.5, good[int(0.01 * len(good))]))
    return model


def judge_quality(df: DataFrame, model: Trees | None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the counts of ``STATISTICS``, ``quality`` (0 to 1) and ``good`` for every whole text.

    NULL and blank texts have counts of 0 and quality 0.  Without a model ``quality`` is NULL and every text is good.
    Input columns with the new names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        def judge(texts):
            found = [statistics(t) for t in texts]
            counts = [list(c) for c in zip(*[c for c, _ in found])] if found else [[] for _ in STATISTICS]
            trees = shared.value
            if trees is None or not found:
                return [*counts, [None] * len(found), [True] * len(found)]
            p = np.where(np.array(counts[0]) > 0, trees.probability(np.array([x for _, x in found])), 0.0)
            return [*counts, p.tolist(), (p >= trees.least).tolist()]
        return judge

    return append_columns(df, text, dict.fromkeys(STATISTICS, "bigint") | {"quality": "double", "good": "boolean"}, make, keep_text)
