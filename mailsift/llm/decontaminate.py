"""Benchmark decontamination with a suffix automaton over the test items."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mailsift.llm.frames import column, small_batches, without, written
from mailsift.session import ship_package

# A word is a run of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# Words of test items in one automaton, which the driver and every Python worker hold.
MOST_WORDS = 1_000_000


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton of the items' words.

    A state stands for the word sequences that end at the same places of the items.  Reading a document word by word
    keeps the longest sequence that ends there and occurs in an item; if it has at least ``window`` words, the words
    lie in an occurrence of an item's window.  An item of fewer words is one window as a whole.

    Most states have one way on and belong to one item.  Those live in arrays of numbers, and only what goes beyond that
    in dictionaries, which keeps a state at some 40 bytes.
    """

    def __init__(self, items: list[tuple[object, str | None]], window: int = 10):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.word, self.to, self.more = array("i", [-1]), array("i", [-1]), {0: {}}
        self.link, self.length = array("i", [-1]), array("i", [0])
        self.names, sequences = [], []
        for item, text in items:
            words = array("i", [self.ids.setdefault(w, len(self.ids)) for w in words_of(text)])
            if words:
                self.names.append(item)
                sequences.append(words)
                last = 0
                for w in words:
                    last = self._extend(last, w)
        # Per state: the one item whose window it holds, or all of them; short items by their state, with their length.
        self.item = array("i", [-1]) * len(self.link)
        self.shared: dict[int, list[int]] = {}
        self.short: dict[int, list[tuple[int, int]]] = {}
        for number, words in enumerate(sequences):
            size = min(window, len(words))
            state = at = 0
            for w in words:
                state, at = self.step(state, at, w)
                if at >= size:
                    self._claim(self._holding(state, size), number, size)

    def _claim(self, state: int, number: int, size: int) -> None:
        if size < self.window:
            self.short.setdefault(state, []).append((size, number))
        elif self.item[state] == -1:
            self.item[state] = number
        elif self.item[state] != number:
            others = self.shared.setdefault(state, [])
            if number not in others[-1:]:
                others.append(number)

    def _holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match that is in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _next(self, state: int, w: int) -> int | None:
        if self.word[state] == w:
            return self.to[state]
        others = self.more.get(state)
        return others.get(w) if others else None

    def _connect(self, state: int, w: int, to: int) -> None:
        if state and self.word[state] in (-1, w):
            self.word[state], self.to[state] = w, to
        else:
            self.more.setdefault(state, {})[w] = to

    def _extend(self, last: int, w: int) -> int:
        old = self._next(last, w)
        if old is not None:
            return old if self.length[old] == self.length[last] + 1 else self._clone(last, w, old)
        new = self._state(self.length[last] + 1, 0)
        while last != -1 and self._next(last, w) is None:
            self._connect(last, w, new)
            last = self.link[last]
        if last != -1:
            old = self._next(last, w)
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._clone(last, w, old)
        return new

    def _clone(self, last: int, w: int, old: int) -> int:
        copy = self._state(self.length[last] + 1, self.link[old])
        self.word[copy], self.to[copy] = self.word[old], self.to[old]
        if old in self.more:
            self.more[copy] = dict(self.more[old])
        self.link[old] = copy
        while last != -1 and self._next(last, w) == old:
            self._connect(last, w, copy)
            last = self.link[last]
        return copy

    def _state(self, length: int, link: int) -> int:
        self.word.append(-1)
        self.to.append(-1)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def step(self, state: int, at: int, w: int) -> tuple[int, int]:
        """The longest match that ends with word ``w``, after a match of ``at`` words in ``state``."""
        to = self._next(state, w)
        while to is None and state:
            state = self.link[state]
            at = self.length[state]
            to = self._next(state, w)
        return (0, 0) if to is None else (to, at + 1)

    def matches(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Merged spans ``[first word, end]`` of all window occurrences, and the items they belong to."""
        spans: list[list[int]] = []
        found: set[int] = set()
        state = at = 0
        window, short = self.window, self.short
        only, to, from_root = self.word, self.to, self.more[0]
        for i, w in enumerate(map(self.ids.get, words)):
            if w is None:
                state = at = 0
                continue
            if not state:
                state, at = from_root[w], 1
            elif only[state] == w:
                state, at = to[state], at + 1
            else:
                state, at = self.step(state, at, w)
            size = 0
            if at >= window:
                top = self._holding(state, window)
                found.add(self.item[top])
                found.update(self.shared.get(top, ()))
                size = at
            if short:
                top = state
                while top > 0:
                    for n, item in short.get(top, ()):
                        if n <= at:
                            found.add(item)
                            size = max(size, n)
                    top = self.link[top]
            if size:
                first = i + 1 - size
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append([first, i + 1])
        return spans, {self.names[n] for n in found}


def _blocks(benchmark: DataFrame, item: str, text: str, most_words: int) -> Iterator[list[tuple[object, str]]]:
    """The test items in blocks of about ``most_words`` words, so that one automaton has a bounded size."""
    items = benchmark.select(column(item).alias("item"), column(text).cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // (5 * most_words)))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    for b in range(blocks):
        yield [(r["item"], r["text"]) for r in (items if blocks == 1 else items.where(part == b)).collect()]


def find_benchmark_spans(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                         window: int = 10, most_words: int = MOST_WORDS) -> DataFrame:
    """Replace ``text`` by ``n_words``, ``spans`` (first word and end of each hit) and ``items`` (ids as strings).

    One map over the documents for each block of items; usually there is one block.  NULL texts have no words, and
    NULL or empty items match nothing.  Input columns with the new names are replaced.
    """
    spark = df.sparkSession
    ship_package(spark)
    kept = without(df, ["n_words", "spans", "items", text])
    rows = df.select(*[column(c) for c in kept], column(text).cast("string").alias("text"), F.lit(0).cast("bigint").alias("n_words"),
                     F.expr("cast(array() as array<array<bigint>>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"))
    for n, block in enumerate(_blocks(benchmark, item, item_text, most_words)):
        shared = spark.sparkContext.broadcast(ItemAutomaton(block, window))
        rows = _search(written(rows, "benchmark-spans") if n else rows, shared)
    return rows.drop("text")


def _search(rows: DataFrame, shared) -> DataFrame:
    names = rows.columns
    spans_type, items_type = pa.list_(pa.list_(pa.int64())), pa.list_(pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in small_batches(batches):
            counts, spans, items = [], [], []
            texts, _, old_spans, old_items = (c.to_pylist() for c in batch.columns[-4:])
            for text, spans_before, items_before in zip(texts, old_spans, old_items, strict=True):
                words = words_of(text)
                found, ids = automaton.matches(words)
                counts.append(len(words))
                spans.append(merge(spans_before + found))
                items.append(sorted({*map(str, ids), *items_before}))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], pa.array(counts, pa.int64()), pa.array(spans, spans_type),
                                              pa.array(items, items_type)], names=names)

    return rows.mapInArrow(run, rows.schema)


def merge(spans: list[list[int]]) -> list[list[int]]:
    """Overlapping and touching spans joined."""
    joined: list[list[int]] = []
    for first, end in sorted(spans):
        if joined and first <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([first, end])
    return joined


def cut_spans(text: str, spans: list[list[int]]) -> str:
    """``text`` without the words of the spans; a line break marks each cut."""
    data = text.encode("utf-8", "replace")
    at = [m.span() for m in _WORD.finditer(data)]
    pieces, start = [], 0
    for first, end in spans:
        pieces.append(data[start:at[first][0]])
        start = at[end - 1][1]
    return b"\n".join([*pieces, data[start:]]).decode("utf-8", "replace")


def decontaminate(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                  window: int = 10, coverage: float = 0.8, most_words: int = MOST_WORDS) -> DataFrame:
    """Cut every benchmark passage out of the texts and drop rows that are little else.

    A row whose hit words make up more than ``coverage`` of its words goes as a whole.  Cutting repeats until no window is
    left, as a cut can bring the parts of another passage together.  Rows without a hit stay as they are, NULL and
    empty texts too.  Keeps the input's columns.  A benchmark of several blocks is searched as a whole before each cut,
    so the texts do not depend on ``most_words``.
    """
    ship_package(df.sparkSession)
    blocks = _blocks(benchmark, item, item_text, most_words)
    first = next(blocks)
    second = next(blocks, None)
    if second is None:
        return _cut_all(df, text, df.sparkSession.sparkContext.broadcast(ItemAutomaton(first, window)), coverage)
    # The row travels as one value, so no column of it clashes with what the search adds.
    rows = df.select(F.struct(*[column(c) for c in df.columns]).alias("row"), column(text).cast("string").alias("text"), F.lit(True).alias("whole"))
    clean = None
    while True:
        found = find_benchmark_spans(rows.withColumn("body", F.col("text")), benchmark, "text", item, item_text, window, most_words)
        hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])
        found = written(found.where(~F.col("whole") | (hit <= coverage * F.col("n_words"))), "benchmark-cuts")
        done = found.where(F.size("spans") == 0).select("row", F.col("body").alias("text"))
        clean = done if clean is None else clean.unionByName(done)
        left = found.where(F.size("spans") > 0)
        if left.isEmpty():
            break
        # Only texts that were cut are searched again, and they are no longer whole.
        rows = left.select("row", cut_texts("body", "spans").alias("text"), F.lit(False).alias("whole"))
    return clean.select(*[(F.col("text") if c == text else F.col("row")[c]).alias(c) for c in df.columns])


@F.arrow_udf(StringType())
def cut_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Every text without the words of its spans."""
    return pa.array([cut_spans(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist(), strict=True)], pa.string())


def _cut_all(df: DataFrame, text: str, shared, coverage: float) -> DataFrame:
    at, names = df.columns.index(text), df.columns
    rows = df.withColumn(text, column(text).cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(at).to_pylist()
            stays = [True] * len(texts)
            for i, body in enumerate(texts):
                words = words_of(body)
                spans, _ = shared.value.matches(words)
                stays[i] = sum(end - first for first, end in spans) <= coverage * len(words)
                while spans and stays[i]:
                    texts[i] = cut_spans(texts[i], spans)
                    spans, _ = shared.value.matches(words_of(texts[i]))
            columns = [pa.array(texts, pa.string()) if c == at else batch.column(c) for c in range(len(names))]
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(stays, pa.bool_()))

    return rows.mapInArrow(run, rows.schema)
