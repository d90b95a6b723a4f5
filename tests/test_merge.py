"""Keyed merges and jobs that must not lose or keep what they should not."""

import os

from pyspark.sql import functions as F

from newsflow.plans import warehouse
from newsflow.session import work_dir
from newsflow.sources import merge
from newsflow.sources.tables import Tables

SCHEMA = "id long, version long, text string"


def rows(spark, path):
    return sorted(map(tuple, merge.read(spark, path).collect()))


def test_empty_first_batch_repeats_and_late_versions(spark):
    path = os.path.join(work_dir(spark, "merge-test"), "table")
    for batch in ([], [(1, 5, "e"), (2, 1, None)], [(1, 5, "e")], [(1, 3, "c"), (1, 4, "d"), (None, 1, "x")], []):
        merge.merge(path, spark.createDataFrame(batch, SCHEMA), ["id"], ["version"])
    assert set(map(tuple, merge.read(spark, path).collect())) == {(1, 5, "e"), (2, 1, None), (None, 1, "x")}


def test_a_stopped_first_write_does_not_block_the_next(spark):
    path = os.path.join(work_dir(spark, "merge-test"), "table")
    os.makedirs(os.path.join(path, "_temporary", "0"))  # what a stopped job leaves
    merge.merge(path, spark.createDataFrame([(1, 2, "b"), (1, 1, "a")], SCHEMA), ["id"], ["version"], keep="min")
    assert rows(spark, path) == [(1, 1, "a")]


def test_queries_see_changed_input_and_empty_refresh_keeps_the_archive(spark, data_root):
    """The second call reads fewer articles from the same path."""
    base = os.path.join(data_root, "sf0.001")
    folder = work_dir(spark, "changing")
    os.makedirs(folder)
    for name in os.listdir(base):
        if name != "articles.parquet":
            os.symlink(os.path.join(base, name), os.path.join(folder, name))
    articles, target = spark.read.parquet(f"{base}/articles.parquet"), f"{folder}/articles.parquet"
    articles.write.parquet(target)
    warehouse.topic_trend_monthly(spark, folder).count()
    before = warehouse.curated_articles(spark, folder).count()
    articles.where(F.col("id") % 2 == 0).write.mode("overwrite").parquet(target)
    assert 0 < warehouse.curated_articles(spark, folder).count() < before

    t, out = Tables(spark, base), work_dir(spark, "refresh-test")
    full = warehouse.refresh(spark, t.articles, t.taxonomy, t.gazetteer, t.lexicon, out, "newsflow_empty_test")
    stored = spark.read.parquet(full.archive_path).count()
    warehouse.refresh(spark, t.articles.limit(0), t.taxonomy, t.gazetteer, t.lexicon, out, "newsflow_empty_test")
    assert spark.read.parquet(full.archive_path).count() == stored > 0
