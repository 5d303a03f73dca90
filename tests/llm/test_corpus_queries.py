"""The result columns of the corpus queries, row by row against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mailsift.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    """The small tables, with rows made up for the test: missing, empty and repetitive texts, one with a benchmark passage, one copied twice."""
    out = str(tmp_path_factory.mktemp("corpus"))
    for name in ("benchmark", "labels", "pages"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    item = max((r["text"] or "" for r in spark.read.parquet(f"{out}/benchmark.parquet").collect()), key=len)
    long = documents.orderBy(F.desc(F.length("text"))).first()["text"]
    made = [None, "", " \n\t", "ONE\none\none", "a b c " * 40, f"Intro. {item.upper()} And more.", long, long + " end", "Ünïcode 漢字 #tag $5 <b>\n\nx\nx", long * 9]
    extra = documents.limit(1).crossJoin(spark.createDataFrame([(10_000_000 + i, t) for i, t in enumerate(made)], "i long, made string"))
    documents.unionByName(extra.withColumns({"doc_id": F.col("i").cast(documents.schema["doc_id"].dataType), "text": F.col("made")})
                          .select(*documents.columns)).write.parquet(f"{out}/documents.parquet")
    return out


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df, key="doc_id"):
    rows = [r.asDict() for r in df.collect()]
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_benchmark_hits(spark, folder, texts):
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = ITEM_WORD.findall(lowered(r["text"] or ""))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(str(r["item_id"]))
    got = by_id(queries.benchmark_hits(spark, folder))
    assert got.keys() == texts.keys() and got[10_000_005]["contaminated"]
    for doc_id, text in texts.items():
        words = ITEM_WORD.findall(lowered(text or ""))
        hit, items = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[i:i + size]))):
                    hit |= set(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        r = got[doc_id]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (len(words), len(hit), len(items), digest, bool(hit))


def test_quality_verdicts(spark, folder, texts):
    got = by_id(queries.quality_verdicts(spark, folder))
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r["kept"])


def test_duplicate_groups(spark, folder, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall(lowered(text or ""))
        sets[doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    got = by_id(queries.duplicate_groups(spark, folder))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def test_languages(spark, folder, texts):
    got = by_id(queries.languages(spark, folder))
    known = {r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert got.keys() == texts.keys()
    for doc_id, r in got.items():
        assert r["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[doc_id] or ""))
        assert r["lang_pred"] in known | {"und"} and 0 <= r["score"] <= 1


def test_shard_plan(spark, folder, texts):
    got = by_id(queries.shard_plan(spark, folder))
    assert got.keys() == texts.keys()
    slots = defaultdict(list)
    for doc_id, r in got.items():
        data = (texts[doc_id] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "rows", None)
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_tokens_and_packing(spark, folder, texts):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    counted = by_id(queries.document_tokens(spark, folder))
    assert {i: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for i, r in counted.items()} == {
        i: (len((texts[i] or "").encode()), len(v), len(v) > 512) for i, v in ids.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == ids.keys()
    for doc_id, rows in pieces.items():
        whole, at = [*ids[doc_id], 0], 0
        for n, r in enumerate(sorted(rows, key=lambda r: r["piece"])):
            part = whole[at:at + r["length"]]
            assert (r["piece"], r["start"], r["ids_crc32"]) == (n, at, zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
            assert r["length"] == 2048 or n == 0
            at += r["length"]
        assert at == len(whole) and (len(rows) == 1 or len(whole) > 2048)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_url_verdicts(spark, folder):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = by_id(queries.url_verdicts(spark, folder), "page_id")
    assert got.keys() == urls.keys()
    for page_id, url in urls.items():
        host = path = ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = lowered(host)
        fitting = []
        for rule in queries.URL_RULES:
            domain, rest = rule.split("/", 1)
            if (host == domain or host.endswith("." + domain)) and path.startswith("/" + rest):
                fitting.append(rule)
        rule = max(fitting, key=len, default=None)
        r = got[page_id]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == queries.URL_RULES[rule] if rule else r["verdict"] in ("allow", "block")
