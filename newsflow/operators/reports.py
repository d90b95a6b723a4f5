"""Trend and source reports over curated rows and current articles.

All are group-by counts; Spark aggregates partially on each map task before
the shuffle, which also absorbs hot groups such as a dominant site or topic.
Dimension filters are semi joins against small dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.times import month_start, parse_instant


def with_published(df: DataFrame, col: str = "published_at", out: str = "published_ts") -> DataFrame:
    return df.withColumn(out, parse_instant(col))


def topic_trend_month_of_year(curated: DataFrame) -> DataFrame:
    """Curated rows per month number (1-12, null when unparsable) and
    category; years merge."""
    return (
        curated.select(F.month(parse_instant("published_at")).alias("month"), "category")
        .groupBy("month", "category")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.asc_nulls_first("month"), F.desc("n"), "category")
    )


def topic_trend_monthly(curated: DataFrame, dim_category: DataFrame | None = None) -> DataFrame:
    """Curated rows per calendar month (first instant, null when
    unparsable) and category, for categories of the category dimension."""
    months = curated.select(month_start(parse_instant("published_at")).alias("month"), "category")
    counts = months.groupBy("month", "category").agg(F.count(F.lit(1)).alias("n"))
    if dim_category is not None:
        counts = counts.join(dim_category.select("category"), "category", "left_semi").select("month", "category", "n")
    return counts.orderBy(F.asc_nulls_first("month"), F.desc("n"), "category")


def topic_trend_by_article(labelled_current: DataFrame) -> DataFrame:
    """Distinct current articles per calendar month and category."""
    return (
        labelled_current.select("id", month_start(parse_instant("published_at")).alias("month"), "category")
        .groupBy("month", "category")
        .agg(F.countDistinct("id").alias("n"))
    )


def trending_topics_growth(trend_by_article: DataFrame) -> DataFrame:
    """Month-over-month change per category over the full month grid.

    The input is already aggregated (months x categories), so the grid and
    the per-category ``lag`` window work on a small table.
    """
    t = trend_by_article.where(F.col("month").isNotNull())
    everything = Window.partitionBy()
    ranged = t.select(
        "category",
        F.min("month").over(everything).alias("lo"),
        F.max("month").over(everything).alias("hi"),
    )
    grid = (
        ranged.groupBy("category")
        .agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
        .select("category", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    full = grid.join(t, ["month", "category"], "left").select(
        "month", "category", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
    w = Window.partitionBy("category").orderBy("month")
    prev = F.coalesce(F.lag("n").over(w), F.lit(0)).cast("long")
    return (
        full.withColumn("prev_n", prev)
        .withColumn("delta", F.col("n") - F.col("prev_n"))
        .withColumn(
            "growth",
            F.when(F.col("prev_n") == 0, F.lit(None).cast("double")).otherwise(
                F.col("delta").cast("double") / F.col("prev_n")
            ),
        )
    )


def active_sources(curated: DataFrame) -> DataFrame:
    """Rows per news site, null as its own group, most active first."""
    return curated.groupBy("news_site").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), F.asc_nulls_first("news_site")
    )


def influential_sources(curated: DataFrame, dim_site: DataFrame) -> DataFrame:
    """Rows per news site that is a member of the site dimension."""
    counts = curated.groupBy("news_site").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(dim_site.select("news_site"), "news_site", "left_semi").orderBy(F.desc("n"), "news_site")


def active_sources_by_article(current: DataFrame) -> DataFrame:
    """Distinct current articles per news site, null as its own group."""
    return current.groupBy("news_site").agg(F.countDistinct("id").alias("n"))


def author_topic_profile(labelled: DataFrame) -> DataFrame:
    """Per author name, distinct articles of each category and their share of
    the author's articles.  Reads id, authors and category of articles."""
    names = F.array_distinct(F.transform("authors", lambda a: a["name"]))
    rows = labelled.select("category", F.explode(names).alias("author_name")).where("author_name is not null")
    counts = rows.groupBy("author_name", "category").agg(F.count(F.lit(1)).alias("n_articles"))
    return counts.withColumn("share", F.col("n_articles") / F.sum("n_articles").over(Window.partitionBy("author_name")))


def site_category_share(labelled_current: DataFrame) -> DataFrame:
    """Per site, distinct articles per category and their share of the site."""
    counts = labelled_current.groupBy("news_site", "category").agg(F.countDistinct("id").alias("n"))
    total = F.sum("n").over(Window.partitionBy("news_site"))
    return counts.withColumn("share", F.col("n") / total)


def author_site_monthly(fanout: DataFrame) -> DataFrame:
    """Author fan-out rows per author, site and calendar month."""
    return (
        fanout.select("author_name", "news_site", month_start(parse_instant("published_at")).alias("month"))
        .groupBy("author_name", "news_site", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def author_activity(fanout: DataFrame) -> DataFrame:
    """Per author name: distinct articles and sites, first and last publication."""
    ts = parse_instant("published_at")
    return (
        fanout.where(F.col("author_name").isNotNull())
        .select("author_name", "id", "news_site", ts.alias("ts"))
        .groupBy("author_name")
        .agg(
            F.countDistinct("id").alias("n_articles"),
            F.countDistinct("news_site").alias("n_sites"),
            F.min("ts").alias("first_published"),
            F.max("ts").alias("last_published"),
        )
    )


def new_authors_monthly(activity: DataFrame) -> DataFrame:
    """Authors per calendar month of their first publication."""
    return (
        activity.where(F.col("first_published").isNotNull())
        .groupBy(month_start(F.col("first_published")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
