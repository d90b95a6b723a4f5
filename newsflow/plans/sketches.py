"""Approximate reports and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.times import month_start
from newsflow.operators import sketches as sk
from newsflow.operators.current import latest_versions
from newsflow.operators.text_analytics import keyword_occurrences
from newsflow.sources.tables import Tables


def approx_distinct_authors_per_site(spark: SparkSession, base: str) -> DataFrame:
    rows = Tables(spark, base).articles.select("news_site", F.explode("authors").alias("a")).select(
        "news_site", F.col("a.name").alias("name")
    ).where(F.col("name").isNotNull())
    return sk.approx_distinct(rows, "news_site", "name", "n_authors")


def approx_distinct_articles_monthly(spark: SparkSession, base: str) -> DataFrame:
    rows = Tables(spark, base).articles.select(month_start(F.col("fetched_at")).alias("month"), "id")
    ids = sk.approx_distinct(rows, "month", "id", "n_ids")
    counts = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"))
    return ids.join(counts, "month").select("month", "n_ids", "n_rows")


def approx_summary_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    cur = latest_versions(Tables(spark, base).articles)
    rows = cur.where(F.col("summary").isNotNull()).select("news_site", F.length("summary").alias("len"))
    return sk.length_quantiles(rows, "news_site", "len")


def approx_top_keywords(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    occ = keyword_occurrences(latest_versions(t.articles), t.lexicon)
    return sk.top_counts(occ, "keyword", 20)


def stratified_sample_by_site(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """``fraction`` of the current articles of every site, the same
    rows on every run."""
    cur = latest_versions(Tables(spark, base).articles)
    return sk.stratified_sample(cur, "news_site", "id", fraction, seed).select(
        "id", "news_site", "title", "published_at"
    )
