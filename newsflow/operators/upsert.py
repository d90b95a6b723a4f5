"""Run-by-run upsert of delivered articles into a landed table keyed by id.

Runs are applied in order of their start (earliest fetched_at), ties to the
greater run_id.  A run's version of an id is its first row in feed order
(page_offset, position).  The landed table keeps, per id, the version of the
last run that delivered it.  As a merge rule this is "greatest
(run_start, run_id) wins, then smallest (page_offset, position)", which is
associative, so a batch of several runs can be merged at once and a re-merge
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.sources import merge

VERSION_ORDER = ["run_start", "run_id", "neg_offset", "neg_position"]
LANDED = ["id", "title", "news_site", "summary", "published_at", "updated_at", "type", "run_id"]


def run_versions(rows: DataFrame) -> DataFrame:
    """Each delivered row with its run's start and the order columns."""
    starts = rows.groupBy("run_id").agg(F.min("fetched_at").alias("run_start"))
    return rows.join(starts, "run_id").select(
        *[c for c in rows.columns], "run_start",
        (-F.col("page_offset")).alias("neg_offset"), (-F.col("position").cast("long")).alias("neg_position"),
    )


def upsert_runs(spark: SparkSession, articles: DataFrame, table: str) -> DataFrame:
    """Merge every run not yet merged into the landed table at ``table``.

    Progress is a log of merged run ids beside the table.  All pending runs
    are merged in one pass, which the merge rule allows in any order; after a
    stop the next call merges them again without effect on the result.
    """
    log_path = table.rstrip("/") + "_runs"
    if merge.exists(spark, log_path):
        merged = spark.read.schema("run_id bigint").parquet(log_path)
        articles = articles.join(merged, "run_id", "left_anti")
    keep = [*LANDED, "run_start", "neg_offset", "neg_position"]
    merge.merge(table, run_versions(articles).select(*keep), ["id"], VERSION_ORDER, keep="max")
    articles.select("run_id").distinct().write.mode("append").parquet(log_path)
    return merge.read(spark, table).select(*LANDED)


def landed_versions(articles: DataFrame) -> DataFrame:
    """The same result computed in one batch pass."""
    rows = run_versions(articles)
    return merge.best_versions(rows, ["id"], VERSION_ORDER, "max").select(*LANDED)

