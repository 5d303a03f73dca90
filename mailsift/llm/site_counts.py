"""What recurs on the pages of a site: the counts behind template and boilerplate removal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def recurring(pages: DataFrame, site: Column, items: Column, page: Column, ratio: float, least: int) -> DataFrame:
    """Per ``site`` the hashes (``array<bigint>``) found on more than ``ratio`` of its pages, ``recurring``.

    Pages with the same ``page`` value are copies and count once.  An item must be on ``least`` pages at the very
    least, so small sites have no false templates.  Counts are combined before each shuffle, which carries hashes
    only; a site keeps at most (items per page / ``ratio``) hashes, however many pages it has.
    """
    distinct = (pages.select(site.alias("site"), page.alias("page"), F.array_distinct(items).alias("items"))
                .groupBy("site", "page").agg(F.first("items").alias("items")))
    totals = distinct.groupBy("site").agg(F.count("*").alias("pages"))
    seen = (distinct.select("site", F.explode("items").alias("item")).groupBy("site", "item").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least))
    return (seen.join(totals, "site").where(F.col("n") > ratio * F.col("pages"))
            .groupBy("site").agg(F.collect_list("item").alias("recurring")))
