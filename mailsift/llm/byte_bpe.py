"""Byte-level BPE encoding and decoding by replaying the vocabulary's merges over many words at once."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.frames import column, without
from mailsift.session import ship_package

_END, _GONE = -1, -2            # entries of the symbol list that no merge can touch
_CACHED_WORDS = 300_000         # words a worker remembers
_CACHED_PAIRS = 500_000         # token pairs a worker remembers
_CHARACTERS = 2_000_000         # text whose words are looked up together
_ASTRAL = re.compile("[\U00010000-\U0010ffff]")
_VISIBLE_AFTER_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _character_class(name: str, astral: bool) -> str:
    """The characters of a Unicode class as ranges for a set of ``re``, as the tiktoken library classifies them."""
    import tiktoken
    single = tiktoken.Encoding("bytes", pat_str=name, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    planes = [range(0xD800), range(0xE000, 0x10000), *([range(0x10000, 0x110000)] if astral else [])]
    points = np.array([ord(c) for plane in planes for c in bytes(single.encode_ordinary("".join(map(chr, plane)))).decode()])
    breaks = np.flatnonzero(np.diff(points) != 1) + 1
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in np.split(points, breaks))


@lru_cache(maxsize=2)
def _word_pattern(astral: bool) -> re.Pattern:
    """English contractions, runs of letters, digits or other signs with the space before them, and white space.

    Without characters beyond U+FFFF the sets are tables, which are several times faster.
    """
    letter, number, space = (_character_class(name, astral) for name in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(rf" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+")


def load_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file with one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class _Merges(dict):
    """The token that a pair of tokens merges into, or -1; remembered while there is room.

    The key of a pair is ``left << 32 | right``, which is negative as soon as one of the two is no token.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.pieces = ranks, {i: token for token, i in ranks.items()}

    def __missing__(self, pair: int) -> int:
        made = self.ranks.get(self.pieces[pair >> 32] + self.pieces[pair & 0xFFFFFFFF], -1) if pair >= 0 else -1
        if len(self) < _CACHED_PAIRS:
            self[pair] = made
        return made


class _Known(dict):
    """Ids of words.  Frequent words come early and stay; what finds no room is held for the texts at hand."""

    rest: dict[str, bytes] = {}

    def keep(self, word: str, ids: bytes) -> None:
        (self if len(self) < _CACHED_WORDS else self.rest)[word] = ids

    def __missing__(self, word: str) -> bytes:
        return self.rest[word]


class MergeReplay:
    """Encodes words of one vocabulary; ids are the ranks of its tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.merges = ranks, _Merges(ranks)
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        self.tokens = [self.merges.pieces.get(i, b"") for i in range(max(ranks.values()) + 1)]
        self.known = _Known()

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of every word as little-endian 32-bit numbers.

        The words lie end to end in one list of symbols.  An index names the places of every pair that can merge, by
        the rank of the merge.  The lowest rank is replayed at all its places, from the left, and only the pairs on
        either side of a merged one enter the index anew.  Time grows with the number of merges, so one word of a
        million letters is no worse than many short ones.
        """
        if not words:
            return []
        merge, symbols = self.merges.__getitem__, []
        for word in words:
            symbols.extend(map(self.bytes.__getitem__, word))
            symbols.append(_END)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        row = np.array(symbols, np.int64)
        first = np.fromiter(map(merge, (row[:-1] << 32 | row[1:]).tolist()), np.int64, len(row) - 1)
        order = np.argsort(first, kind="stable")
        order = order[np.searchsorted(first[order], 0):]
        cuts = np.flatnonzero(np.diff(first[order], prepend=-1))
        ranks = first[order[cuts]].tolist()     # ascending, so already a heap
        places = {rank: part.tolist() for rank, part in zip(ranks, np.split(order, cuts[1:]))}
        while ranks:
            rank = heappop(ranks)
            for left in sorted(places.pop(rank)):
                right = after[left]
                if merge(symbols[left] << 32 | symbols[right]) != rank:
                    continue    # a merge next to it took one of the two
                symbols[left], symbols[right] = rank, _GONE
                previous, following = before[left], after[right]
                after[left], before[following] = following, left
                for at, made in ((previous, merge(symbols[previous] << 32 | rank)), (left, merge(rank << 32 | symbols[following]))):
                    if made >= 0:
                        if made in places:
                            places[made].append(at)
                        else:
                            places[made] = [at]
                            heappush(ranks, made)
        row = np.array(symbols, np.int64)
        row = row[row != _GONE]
        ends = np.flatnonzero(row == _END)
        data, ends = row.astype("<u4").tobytes(), (4 * ends).tolist()
        return [data[start:end] for start, end in zip([0, *(end + 4 for end in ends)], ends)]

    def _learn(self, words: set[str]) -> None:
        """Find the ids of words; one that is a token as a whole keeps that token."""
        known, self.known.rest, rest = self.known, {}, []
        for word in words:
            if word in known:
                continue
            data = word.encode("utf-8", "replace")
            if data in self.ranks:
                known.keep(word, self.ranks[data].to_bytes(4, "little"))
            else:
                rest.append((word, data))
        for (word, _), ids in zip(rest, self.encode_words([data for _, data in rest]), strict=True):
            known.keep(word, ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text as little-endian 32-bit numbers; None has none."""
        done: list[list[bytes]] = [[] for _ in texts]
        for held in _together(texts):
            split = [(i, split_words(section)) for i, section in held]
            self._learn({word for _, words in split for word in words})
            for i, words in split:
                done[i].append(b"".join(map(self.known.__getitem__, words)))
        return [b"".join(parts) for parts in done]

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=1)
def replay_of(ranks_file: str) -> MergeReplay:
    """The encoder of a vocabulary file.  A Python worker keeps it, with the words it knows, for its next tasks."""
    return MergeReplay(load_ranks(ranks_file))


def split_words(text: str) -> list[str]:
    """The words of a text, which merges never cross; together they are the text."""
    return _word_pattern(_ASTRAL.search(text) is not None).findall(text)


def _sections(text: str) -> Iterator[str]:
    """A text in sections of bounded length, cut where a new word starts in any case; only a text without spaces stays whole."""
    at = 0
    while len(text) - at > _CHARACTERS and (cut := _VISIBLE_AFTER_SPACE.search(text, at + _CHARACTERS)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def _together(texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
    """Numbered sections of texts, so many at a time as have about ``_CHARACTERS`` characters."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for section in _sections(text or ""):
            held.append((i, section))
            size += len(section)
            if size >= _CHARACTERS:
                yield held
                held, size = [], 0
    if held:
        yield held


def encode_text(df: DataFrame, ranks_file: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``token_ids``, the ids of each whole text as little-endian 32-bit numbers, and ``n_tokens``.

    ``ranks_file`` holds a byte-level BPE vocabulary, one base64 token and its rank per line, under the same path on every
    machine.  Texts are split into words as that kind of vocabulary expects, and nothing in a text is taken for a special
    token.  The merges are replayed over the distinct new words of many texts at once; workers remember a bounded number
    of words, and none is shuffled.  NULL and '' have no tokens.  Input columns with the new names are replaced; all rows
    are kept, repeated ones too.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        replay = replay_of(ranks_file)
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                yield pa.array(replay.encode(batch.slice(at, 1_000).to_pylist()), pa.binary())

    # Marked as not deterministic, so that several uses of the ids share one pass.
    encode = F.arrow_udf(run, "binary").asNondeterministic()
    kept = [column(c) for c in without(df, ["token_ids", "n_tokens", *([] if keep_text else [text])])]
    return (df.select(*kept, encode(column(text).cast("string")).alias("token_ids"))
            .withColumn("n_tokens", F.shiftright(F.octet_length("token_ids"), 2).cast("bigint")))


def decode_ids(spark: SparkSession, ids: Column, ranks_file: str) -> Column:
    """The bytes that a column of ``token_ids`` stands for; NULL gives none."""
    ship_package(spark)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        replay = replay_of(ranks_file)
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                yield pa.array(map(replay.decode, batch.slice(at, 1_000).to_pylist()), pa.binary())

    return F.arrow_udf(run, "binary").asNondeterministic()(ids)

