"""How the sources of a corpus differ in their words, language by language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.frames import column, small_batches, written

SCALE = 1_000_000_000   # what shares are multiplied by
SMOOTHING = 5           # added to every count
_HELD_TERMS = 500_000   # counters a task holds before it hands them on
# ASCII letters with A-Z lower-cased and all bytes of characters beyond ASCII stay; the rest separates terms.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def count_terms(df: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents with the term).

    The term '' counts the documents of each group, so groups without terms are there too.  NULLs count as ''.  Every task
    adds up its own texts first, a bounded number of terms at a time.
    """
    names = ["lang", "source", "term", "n", "docs"]
    rows = df.select(*[F.coalesce(column(c).cast("string"), F.lit("")) for c in (lang, source, text)])

    def handed_on(held: dict[tuple, dict[bytes, list[int]]]) -> Iterator[pa.RecordBatch]:
        for (one, two), terms in held.items():
            counts = np.array(list(terms.values()), np.int64)
            size = len(terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array([one] * size, pa.string()), pa.array([two] * size, pa.string()),
                 pa.array(terms.keys(), pa.binary()).cast(pa.string()), pa.array(counts[:, 0]), pa.array(counts[:, 1])], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(dict), 0
        for batch in small_batches(batches):
            for one, two, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                group = held[one, two]
                size -= len(group)
                found = Counter(body.encode("utf-8", "replace").translate(_FOLD).split())
                found[b""] = 0
                for term, n in found.items():
                    if entry := group.get(term):
                        entry[0] += n
                        entry[1] += 1
                    else:
                        group[term] = [n, 1]
                size += len(group)
                if size > _HELD_TERMS:
                    yield from handed_on(held)
                    held, size = defaultdict(dict), 0
        yield from handed_on(held)

    counted = rows.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, a whole number.  Decimals keep it exact for any count."""
    wide = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", wide, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def _pair_distances(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``one``, ``two`` and ``value``: the summed difference of shares for every two sources of a language.

    ``vectors`` are the distinct rows of the vocabulary: the ``shares`` by source that differ from the source's share
    of an absent term, and how many terms have just these (``terms``).  Sorted, equal shares lie together, so
    every source's column is a few runs.  A task codes its part of the columns in runs and crosses the runs of each two
    sources: between two neighbouring boundaries both are constant, and the difference counts as often as there are terms.
    """
    absent = defaultdict(list)
    # One row for each source of a language; the result has their square.
    for r in groups.select("lang", "source", "absent").orderBy("lang", "source").collect():
        absent[r["lang"]].append((r["source"], r["absent"]))
    known = vectors.sparkSession.sparkContext.broadcast(dict(absent))

    def runs(batch: pa.RecordBatch, lang: str) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Every source's column as the ends of its runs and their shares."""
        shares = batch.column("shares")
        row = np.repeat(np.arange(batch.num_rows), shares.value_lengths().to_numpy())
        source, share = (shares.flatten().field(i) for i in (0, 1))
        source, share = source.to_pylist(), share.to_numpy()
        places = defaultdict(list)
        for at, name in enumerate(source):
            places[name].append(at)
        ends = np.cumsum(batch.column("terms").to_numpy())
        for name, base in known.value[lang]:
            column_ = np.full(batch.num_rows, base, np.int64)
            if name in places:
                column_[row[places[name]]] = share[places[name]]
            last = np.append(np.flatnonzero(np.diff(column_)), batch.num_rows - 1)
            yield name, ends[last], column_[last]

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()
        for batch in small_batches(batches):
            langs = batch.column("lang").to_pylist()
            starts = [i for i in range(len(langs)) if i == 0 or langs[i] != langs[i - 1]]
            for at, end in zip(starts, [*starts[1:], len(langs)]):
                columns = list(runs(batch.slice(at, end - at), langs[at]))
                for i, (one, ends_one, share_one) in enumerate(columns):
                    for two, ends_two, share_two in columns[i + 1:]:
                        ends = np.union1d(ends_one, ends_two)
                        difference = share_one[np.searchsorted(ends_one, ends)] - share_two[np.searchsorted(ends_two, ends)]
                        sums[langs[at], one, two] += int(np.abs(difference) @ np.diff(ends, prepend=0))
        rows = [(*pair, value) for pair, value in sums.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate([pa.string()] * 3 + [pa.int64()])],
                                         names=["lang", "one", "two", "value"])

    ordered = vectors.repartitionByRange("lang", "shares").sortWithinPartitions("lang", "shares")
    return (ordered.mapInArrow(distances, "lang string, one string, two string, value bigint")
            .groupBy("lang", "one", "two").agg(F.sum("value").alias("value")))


def source_divergence(df: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", least_docs: int = 30,
                      top: int = 50) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets each source of a language apart.

    A language's vocabulary is the terms that ``least_docs`` of its documents hold.  A term's share in a source, or in the
    language, is ``1 + floor(SCALE * (count + 5) / (all counts + 5 * vocabulary))``.  The part ``pair`` ranks the other sources by the
    summed difference of all shares, the most different first; a language without a vocabulary has distances of 0.  The part
    ``term`` names up to ``top`` terms whose share in the source exceeds that in the language the most.  Ties go by item.
    NULL and '' are the same language, source or text; an empty table gives no rows.
    """
    counts = written(count_terms(df, lang, source, text), "term-counts")
    groups = counts.where("term = ''").select("lang", "source")
    terms = counts.where("term <> ''")
    vocabulary = terms.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= least_docs)
    kept = written(terms.drop("docs").join(vocabulary.drop("docs"), ["lang", "term"]), "kept-terms")
    sizes = kept.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = written(groups.join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                     .join(sizes, "lang", "left").fillna(0).withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))),
                     "source-totals")
    shares = (kept.join(totals, ["lang", "source"])
              .withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
              .withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))))
    vectors = (shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p"))).alias("shares"))
               .groupBy("lang", "shares").agg(F.count("*").alias("terms")))
    distances = written(_pair_distances(vectors, totals), "source-distances")
    both = distances.select("lang", F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("two").alias("item")),
                                                      F.struct(F.col("two").alias("source"), F.col("one").alias("item")))).alias("pair"), "value")
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.join(others, "lang").where("source <> item")
             .join(both.select("lang", "pair.source", "pair.item", "value"), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = (shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    return pairs.withColumn("rank", F.row_number().over(best)).union(above)
