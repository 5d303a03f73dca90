"""Token ids of whole texts from a byte-level BPE file, with cached encodings of the words.

A byte-level BPE splits a text into pre-tokens before it merges anything, and a space that
is followed by a visible character always starts a new pre-token.  A text may therefore be cut at
those spaces and its pieces encoded apart: the ids are those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

_CUT = re.compile(r" (?=\S)")
_LONGER_SPACE = re.compile(r" (?:\s|\Z)")


@lru_cache(maxsize=2)
def _load(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@lru_cache(maxsize=2)
def cuts_at_spaces(path: str) -> bool:
    """Whether the file describes a byte-level BPE that may be cut at spaces."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    before = spec.get("pre_tokenizer") or {}
    return (spec["model"]["type"] == "BPE" and spec.get("normalizer") is None and before.get("type") == "ByteLevel"
            and before.get("use_regex", True) and not before.get("add_prefix_space"))


def frequent_words(path: str) -> list[str]:
    """The vocabulary's whole words: the pre-tokens that were frequent enough to get an id of their own.

    Their number is bounded by the vocabulary's size.
    """
    if not cuts_at_spaces(path):
        return []
    tokenizer = _load(path)
    texts = (tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size()))
    return sorted({t[1:] for t in texts if len(t) > 1 and t[0] == " " and not re.search(r"\s|�", t[1:])})


# Characters whose classes are the same in every Unicode version; both encoders below split them alike.
_SETTLED = re.compile(r"[\t\n\r -~\u00a1-\u024f]+")


@lru_cache(maxsize=2)
def _rank_encoder(path: str) -> Callable[[str], list[int]] | None:
    """A faster encoder for short strings, if the file's merges are made in the order of their ids."""
    import tiktoken
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    vocab, merges = model["vocab"], model["merges"]
    made = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if made != sorted(made) or len(merges) + 256 > len(vocab):
        return None
    # The byte-level alphabet: visible Latin-1 characters stand for themselves, the other bytes follow from U+0100 on.
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    byte = {chr(b if b in visible else next(others)): b for b in range(256)}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items() if all(c in byte for c in token)}
    ranks = {token: i for token, i in ranks.items() if i <= made[-1]}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class _Words(dict):
    """Values of words by word; a missing one is made, and kept while there is room for it."""

    def __init__(self, make: Callable[[str], object], room: int):
        super().__init__()
        self.make, self.room = make, room

    def __missing__(self, word: str):
        value = self.make(word)
        if len(self) < self.room:
            self[word] = value
        return value


class WordCache:
    """Encodes the texts of one task word by word; ``value`` turns the ids of a word into what callers add up.

    Frequent words come early and stay; of the rare rest up to ``room`` words are kept, so memory is bounded.
    """

    def __init__(self, path: str, value: Callable[[list[int]], object], room: int = 400_000):
        self.tokenizer, self.value = _load(path), value
        self.whole = not cuts_at_spaces(path)
        self.by_rank = None if self.whole else _rank_encoder(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _Words(self._word, room)

    def encode(self, text: str):
        """The value of a string as a whole, by the tokenizers library."""
        return self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str):
        if self.by_rank and _SETTLED.fullmatch(word):
            return self.value(self.by_rank(" " + word))
        return self.encode(" " + word)

    def parts(self, text: str) -> list:
        """The values of a text's words, in order."""
        if self.whole or any(s in text for s in self.special):
            return [self.encode(text)]
        head, *words = _CUT.split(text) if _LONGER_SPACE.search(text) else text.split(" ")
        return [self.encode(head), *map(self.words.__getitem__, words)]
