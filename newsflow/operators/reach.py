"""Distinct authors over any span of months, from stored monthly sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.times import month_start, parse_instant

PRECISION = 13  # 2 to this power are the sketch's registers: a standard error of about 1%


def monthly_authors(entries: DataFrame) -> DataFrame:
    """One summary per site and month of publication: the number of author
    entries and a sketch of the distinct names.  ``entries`` has one row per
    article and author."""
    name = F.concat(F.lit("="), "author_name")  # sketches leave out empty text
    dated = entries.where("author_name IS NOT NULL").withColumn("month", month_start(parse_instant("published_at"))).where("month IS NOT NULL")
    return dated.groupBy("news_site", "month").agg(F.count(F.lit(1)).alias("n_news"), F.hll_sketch_agg(name, PRECISION).alias("authors"))


def reach_by_span(summaries: DataFrame) -> DataFrame:
    """For each site and each pair of its months: entries and estimated distinct
    authors from the first month to the last.

    Only summaries are read.  The sketches of a span are those of the span that
    ends one month earlier and one more, so each span merges a single sketch.
    """
    first = summaries.select(F.col("news_site").alias("site"), F.col("month").alias("first_month"))
    later = F.col("site").eqNullSafe(F.col("news_site")) & (F.col("month") >= F.col("first_month"))
    so_far = Window.partitionBy("news_site", "first_month").orderBy("month")
    return first.join(summaries, later).select(
        "news_site", "first_month", F.col("month").alias("last_month"), F.sum("n_news").over(so_far).alias("n_news"),
        F.hll_sketch_estimate(F.hll_union_agg("authors").over(so_far)).alias("n_authors"),
    )
