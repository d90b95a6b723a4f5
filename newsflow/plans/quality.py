"""Data-quality and feed-health queries over stored and current articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import misspellings
from newsflow.operators import quality as q
from newsflow.operators.current import first_deliveries, latest_versions
from newsflow.sources.tables import Tables


def validate_articles(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine failing rows with their reasons and return one row per
    (stored row, failed rule) read back from the quarantine table."""
    import os

    from newsflow.session import work_dir

    path = os.path.join(work_dir(spark, "quarantine"), "articles")
    _passing, counts = q.quarantine(Tables(spark, base).articles, path)
    return spark.read.parquet(path).select(
        "run_id", "page_offset", "position", "id", F.explode("reasons").alias("reason")
    )


def blank_fields_report(spark: SparkSession, base: str) -> DataFrame:
    return q.blank_fields(latest_versions(Tables(spark, base).articles))


def author_name_variants(spark: SparkSession, base: str) -> DataFrame:
    return q.author_name_variants(Tables(spark, base).articles)


def site_name_variants(spark: SparkSession, base: str) -> DataFrame:
    return q.site_name_variants(Tables(spark, base).articles)


def exact_duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    return q.exact_duplicate_rows(Tables(spark, base).articles)


def parse_published(spark: SparkSession, base: str) -> DataFrame:
    return q.parsed_published(latest_versions(Tables(spark, base).articles))


def publication_lag_stats(spark: SparkSession, base: str) -> DataFrame:
    return q.publication_lag(latest_versions(Tables(spark, base).articles))


def ingestion_lateness(spark: SparkSession, base: str) -> DataFrame:
    return q.ingestion_lateness(first_deliveries(Tables(spark, base).articles))


def featured_share(spark: SparkSession, base: str) -> DataFrame:
    return q.featured_share(latest_versions(Tables(spark, base).articles))


def launch_coverage(spark: SparkSession, base: str) -> DataFrame:
    return q.launch_coverage(latest_versions(Tables(spark, base).articles))


def event_coverage(spark: SparkSession, base: str) -> DataFrame:
    return q.event_coverage(latest_versions(Tables(spark, base).articles))


def editor_label_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of current articles per site and month that editors labelled."""
    t = Tables(spark, base)
    return q.editor_label_coverage(latest_versions(t.articles), t.editor_labels)


def editor_disagreement(spark: SparkSession, base: str) -> DataFrame:
    return q.editor_disagreement(Tables(spark, base).editor_labels)


def upsert_landing(spark: SparkSession, base: str) -> DataFrame:
    """Merge all fetch runs, in run order, into a landed table keyed by id."""
    import os

    from newsflow.operators.upsert import upsert_runs
    from newsflow.session import work_dir

    table = os.path.join(work_dir(spark, "landing"), "articles")
    return upsert_runs(spark, Tables(spark, base).articles, table)


def author_misspellings(spark: SparkSession, base: str) -> DataFrame:
    """Author names one or two characters apart, as candidates for merging."""
    return misspellings.author_misspellings(Tables(spark, base).articles)
