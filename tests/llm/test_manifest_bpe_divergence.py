"""The manifest, the merge replay and the source audit against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from mailsift.llm import byte_bpe, divergence, merkle, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def ranks_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: one large language, a small one, single ones, NULL and '' as language, odd texts."""
    rng = random.Random(3)
    pool = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    out = []
    for i in range(700):
        lang = "en" if i < 600 else ["de", "fr", None, "", "xx"][min(i % 7, 4)]
        text = " ".join(rng.choice(pool[i % 5 * 3:]).title() for _ in range(rng.randint(0, 60)))
        out.append((i * 7 % 701, text, lang, rng.choice(["a", "b", "é", "", None]), len(text) if i % 11 else None))
    out += [(900, None, "lone", "a", None), (901, "B7b-c _D", "two", "a", 1), (902, "", "two", "z", 0), (903, "word " * 30_000, "en", "rare", 5)]
    return out


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    return folder


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str], at: int) -> tuple[str, list[tuple[str, str]]]:
    """Root of a list of nodes and the siblings left and right of one of them at each level."""
    path = []
    while len(nodes) > 1:
        run = nodes[at // 8 * 8:at // 8 * 8 + 8]
        path.append(("".join(run[:at % 8]), "".join(run[at % 8 + 1:])))
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        at //= 8
    return nodes[0], path


def test_manifest_proofs(spark, tables, rows):
    branches = defaultdict(list)
    for doc_id, text, lang, source, n_chars in sorted(rows):
        branches[lang].append((doc_id, leaf(doc_id, source, lang, n_chars, text)))
    order = sorted(branches, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = [climb([digest for _, digest in branches[lang]], 0)[0] for lang in order]
    texts = {r[0]: r for r in rows}
    expected = {}
    for lang in order:
        nodes = [digest for _, digest in branches[lang]]
        for at, (doc_id, digest) in enumerate(branches[lang]):
            subroot, low = climb(nodes, at)
            root, high = climb(subroots, order.index(lang))
            _, text, _, source, n_chars = texts[doc_id]
            altered = zlib.crc32(str(doc_id).encode()) % 3 == 0 and text is not None
            node = leaf(doc_id, source, lang, n_chars, re.sub("[A-Z]", lambda m: m[0].lower(), text) if altered else text)
            for left, right in low + high:
                node = sha(left + node + right)
            expected[doc_id] = (digest, subroot, root, sha("".join(a + b for a, b in low + high)), node, node == root)
    found = queries.dataset_manifest(spark, tables).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected
    assert len(found) == len(rows)
    assert {True, False} == {r["verified"] for r in found}


def test_manifest_of_repeated_rows_and_of_none(spark):
    same = spark.createDataFrame([(1, "x", "en")] * 70 + [(2, "y", "en")], "doc_id long, text string, lang string")
    proofs = merkle.manifest(same).withColumn("folded", merkle.fold(merkle.column("leaf"), merkle.column("path"))).collect()
    assert len(proofs) == 71 and all(r["folded"] == r["root"] for r in proofs)
    assert merkle.manifest(same.limit(0)).count() == 0


def test_token_ids_match_the_library_and_decode(spark, tables, rows):
    import tiktoken
    path = ranks_path()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={})
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.token_round_trip(spark, tables).collect()}
    for doc_id, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        assert found[doc_id] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha(text or ""))

    rng = random.Random(8)
    signs = " 's'T're\n\t\r\x1c  é12³aAbBzΩ漢字🎉-_.,‍́<|endoftext|>"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["".join(map(chr, (rng.choice([rng.randrange(1, 0xD800), rng.randrange(0xE000, 0x110000)]) for _ in range(40)))) for _ in range(2000)]
    texts += ["a" * 5000, " " * 5000, "aab" * 2000 + "\n" * 50]
    replay = byte_bpe.MergeReplay(byte_bpe.load_ranks(path))
    for text, ids in zip(texts, replay.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert replay.decode(ids) == text.encode()


def test_words_beyond_the_cache_and_long_texts_in_sections(monkeypatch):
    path = ranks_path()
    ranks = byte_bpe.load_ranks(path)
    texts = ["It's  a long   text, cut at\n spaces before visible signs 'd " * 9, None, "unspacedtext" * 20, ""]
    whole = byte_bpe.MergeReplay(ranks).encode(texts)
    monkeypatch.setattr(byte_bpe, "_CHARACTERS", 7)
    monkeypatch.setattr(byte_bpe, "_CACHED_WORDS", 3)
    monkeypatch.setattr(byte_bpe, "_CACHED_PAIRS", 3)
    assert byte_bpe.MergeReplay(ranks).encode(texts) == whole


@pytest.mark.parametrize("held", [500_000, 10])
def test_source_differences(spark, tables, rows, monkeypatch, held):
    monkeypatch.setattr(divergence, "_HELD_TERMS", held)
    counts, docs, groups = defaultdict(Counter), Counter(), set()
    for _, text, lang, source, _ in rows:
        key = (lang or "", source or "")
        groups.add(key)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[key].update(terms)
        docs.update((key[0], t) for t in set(terms))
    expected = set()
    for lang, source in groups:
        kept = [t for (one, t), n in docs.items() if one == lang and n >= 30]
        of_lang = Counter()
        for one, two in groups:
            if one == lang:
                of_lang.update(counts[one, two])

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = shares(counts[lang, source]), shares(of_lang)
        pairs = []
        for one, other in groups:
            if one == lang and other != source:
                others = shares(counts[lang, other])
                pairs.append((-sum(abs(p[t] - others[t]) for t in kept), other.encode()))
        terms = [(q[t] - p[t], t.encode()) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
            expected |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    found = [tuple(r) for r in queries.source_differences(spark, tables).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_source_differences_of_an_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
