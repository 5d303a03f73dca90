"""Line deduplication relative to the site: lines that many pages of one host share are boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.frames import column, without, written
from mailsift.operators.joins import fits_broadcast

_NEW = ["n_lines", "n_dropped"]


def _trimmed(line: Column) -> Column:
    """A line without the white space around it."""
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def drop_site_boilerplate(df: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.02, least: int = 4,
                          long_line: int = 100, long_ratio: float = 0.0005) -> DataFrame:
    """Remove from ``text`` every line found on too many pages of its site.

    For most lines that is more than ``ratio`` of the site's pages.  A line of ``long_line`` characters or more does not
    recur by chance, so more than ``long_ratio`` is enough.  Both must be on ``least`` pages.  Copies of one text count as one
    page, and lines are compared without outer white space.  Blank lines stay.

    A page whose long recurring lines are over half of its text is a near copy of others and keeps these lines; one made of
    nothing but recurring lines stays as it is.  NULL texts stay NULL, rows without a site form one site.  Adds ``n_lines``
    and ``n_dropped``, replacing columns of that name; all rows are kept, repeated ones too.
    """
    body = column(text).cast("string")
    where, page = F.coalesce(column(site).cast("string"), F.lit("")), F.xxhash64(body)
    lines = F.filter(F.transform(F.split(body, "\n", -1), _trimmed), lambda line: line != "")
    hashed = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("item"), F.char_length(line).alias("length")))
    pages = written(df.where(body.isNotNull()).select(where.alias("site"), page.alias("page"), F.array_distinct(hashed).alias("lines"))
                    .groupBy("site", "page").agg(F.first("lines").alias("lines")), "page-lines")
    found = pages.select("site", "page", F.explode("lines").alias("line")).select("site", "page", "line.*")
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    counts = found.groupBy("site", "item", "length").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    share = F.when(F.col("length") >= long_line, long_ratio).otherwise(ratio)
    common = written(counts.join(totals, "site").where(F.col("n") > share * F.col("pages")).select("site", "item"), "site-lines")

    # The lines to look for on each row's page: all of its site while those are few, else only the ones found on the page.
    rows = df.select(*[column(c) for c in without(df, _NEW)], where.alias("__site"), page.alias("__page"))
    if fits_broadcast(common):
        of_site = common.groupBy(F.col("site").alias("__site")).agg(F.collect_list("item").alias("__common"))
        joined = rows.join(F.broadcast(of_site), "__site", "left")
    else:
        of_page = (found.join(common, ["site", "item"]).groupBy(F.col("site").alias("__site"), F.col("page").alias("__page"))
                   .agg(F.collect_list("item").alias("__common")))
        joined = rows.join(written(of_page, "recurring-lines"), ["__site", "__page"], "left")

    parts = F.split(body, "\n", -1)
    joined = joined.withColumn("__lines", F.when(F.col("__common").isNotNull(), F.array_distinct(hashed)))
    joined = joined.withColumn("__common", F.array_intersect("__common", F.transform("__lines", lambda line: line["item"])))
    long_lines = F.filter("__lines", lambda line: (line["length"] >= long_line) & F.array_contains("__common", line["item"]))
    joined = joined.withColumn("__long", F.when(F.size("__common") > 0, long_lines))
    near_copy = 2 * F.aggregate("__long", F.lit(0), lambda total, line: total + line["length"]) > F.char_length(body)
    joined = joined.withColumn("__common", F.when(near_copy, F.array_except("__common", F.transform("__long", lambda line: line["item"])))
                               .otherwise(F.col("__common")))
    rest = F.when(F.size("__common") > 0, F.filter(parts, lambda line: ~F.array_contains("__common", F.xxhash64(_trimmed(line))))).otherwise(parts)
    sized = joined.withColumn("__rest", rest).withColumn(
        "__rest", F.when(F.exists("__rest", lambda line: _trimmed(line) != ""), F.col("__rest")).otherwise(parts))
    return sized.select(*[F.array_join("__rest", "\n").alias(c) if c == text else column(c) for c in without(df, _NEW)],
                        F.coalesce(F.size(parts), F.lit(0)).cast("bigint").alias("n_lines"),
                        F.coalesce(F.size(parts) - F.size("__rest"), F.lit(0)).cast("bigint").alias("n_dropped"))
