"""Streaming jobs over several micro-batches equal their batch answers, and
a restart from the checkpoint changes nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from newsflow.operators.current import first_deliveries
from newsflow.operators.upsert import landed_versions
from newsflow.plans import streams
from newsflow.sources import merge
from newsflow.sources.tables import Tables
from newsflow.streaming import jobs


@pytest.fixture(scope="module")
def split_articles(spark, data_root):
    """The sf0.01 articles written as four files in fetched_at order."""
    articles = Tables(spark, os.path.join(data_root, "sf0.01")).articles
    folder = tempfile.mkdtemp(prefix="stream-in-")
    ts = articles.select(F.unix_micros("fetched_at").alias("t"))
    qs = ts.approxQuantile("t", [0.25, 0.5, 0.75], 0.0)
    edges = [None] + qs + [None]
    for i in range(4):
        part = articles
        if edges[i] is not None:
            part = part.where(F.unix_micros("fetched_at") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.unix_micros("fetched_at") <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(folder, f"chunk={i}"))
    return articles, folder, articles.schema


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(folder)


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_stream_dedup_equals_first_deliveries(spark, split_articles):
    articles, folder, schema = split_articles
    root = tempfile.mkdtemp(prefix="stream-dedup-")
    target, ckpt = os.path.join(root, "t"), os.path.join(root, "c")
    q = jobs.dedup_articles(_stream(spark, folder, schema), target, ckpt)
    q.awaitTermination()
    assert q.lastProgress is not None
    cols = ["id", "run_id", "page_offset", "position", "title", "summary", "updated_at"]
    want = _rows(first_deliveries(articles), cols)
    assert _rows(merge.read(spark, target), cols) == want
    # restart from the checkpoint: nothing new, nothing changes
    jobs.dedup_articles(_stream(spark, folder, schema), target, ckpt).awaitTermination()
    assert _rows(merge.read(spark, target), cols) == want


def test_stream_upsert_equals_batch_upsert(spark, split_articles):
    articles, folder, schema = split_articles
    root = tempfile.mkdtemp(prefix="stream-upsert-")
    target = os.path.join(root, "t")
    q = jobs.upsert_landing(_stream(spark, folder, schema), target, os.path.join(root, "runs"), os.path.join(root, "c"))
    q.awaitTermination()
    cols = ["id", "title", "news_site", "summary", "published_at", "updated_at", "type", "run_id"]
    assert _rows(merge.read(spark, target), cols) == _rows(landed_versions(articles), cols)


def test_stream_daily_counts_and_late_rows(spark, split_articles):
    articles, folder, schema = split_articles
    root = tempfile.mkdtemp(prefix="stream-misc-")
    counts = os.path.join(root, "counts")
    jobs.site_daily_counts(_stream(spark, folder, schema), counts, os.path.join(root, "c1")).awaitTermination()
    want = articles.groupBy(F.to_date("fetched_at").alias("day"), "news_site").count()
    assert _rows(merge.read(spark, counts), ["day", "news_site", "n"]) == _rows(want, ["day", "news_site", "count"])
    late, timely = os.path.join(root, "late"), os.path.join(root, "timely")
    jobs.late_rows(_stream(spark, folder, schema), late, timely, os.path.join(root, "c2")).awaitTermination()
    n_late = spark.read.parquet(late).count()
    n_timely = spark.read.parquet(timely).count()
    assert n_late + n_timely == articles.count()


@pytest.mark.parametrize("query", ["stream_site_daily_counts", "stream_topic_trend", "stream_upsert_landing"])
def test_many_small_files_make_one_micro_batch(spark, sf0001, tmp_path, monkeypatch, query):
    tables = Tables(spark, sf0001)
    tables.articles.repartition(5).write.parquet(str(tmp_path / "in/articles.parquet"))
    tables.taxonomy.write.parquet(str(tmp_path / "in/taxonomy.parquet"))
    monkeypatch.setattr(streams, "work_dir", lambda spark, name: str(tmp_path / name))
    found = getattr(streams, query)(spark, str(tmp_path / "in"))
    commits = [f for f in tmp_path.glob("*/checkpoint/commits/*") if f.name.isdigit()]
    assert len(commits) == 1 and found.count() > 0
