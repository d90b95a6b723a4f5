"""The warehouse refresh job: one snapshot feeds every output, and a rerun
rewrites identical tables."""

import datetime as dt
import json
import os
import tempfile

from newsflow.plans import warehouse
from newsflow.sources import catalog
from newsflow.sources.tables import Tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refresh_twice_gives_the_same_tables(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    t = Tables(spark, base)
    out = tempfile.mkdtemp(prefix="refresh-")
    db = "newsflow_refresh_test"
    first = warehouse.refresh(spark, t.articles, t.taxonomy, t.gazetteer, t.lexicon, out, db)
    assert first.violations == 0
    tables = {name: _rows(catalog.read_table(spark, db, name)) for name in catalog.STAR_TABLES}
    reports = {name: _rows(spark.read.parquet(os.path.join(out, "reports", name)))
               for name in ("topic_trend_month_of_year", "topic_trend_monthly", "active_sources", "influential_sources")}
    archive_rows = spark.read.parquet(first.archive_path).count()
    assert archive_rows == first.curated.count()
    assert tables["fact_news"] == _rows(warehouse.fact_news(spark, base))
    assert tables["dim_author"] == _rows(warehouse.dim_author(spark, base))

    second = warehouse.refresh(spark, t.articles, t.taxonomy, t.gazetteer, t.lexicon, out, db)
    assert second.violations == 0
    assert {name: _rows(catalog.read_table(spark, db, name)) for name in catalog.STAR_TABLES} == tables
    assert {name: _rows(spark.read.parquet(os.path.join(out, "reports", name))) for name in reports} == reports
    assert spark.read.parquet(second.archive_path).count() == archive_rows


def test_feed_responses_become_a_star_and_an_empty_feed_changes_nothing(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    out, db = tempfile.mkdtemp(prefix="feed-load-"), "newsflow_feed_load_test"

    def load(*bodies):
        rows = [(i, 1, "articles", 2 * i, 2, dt.datetime(2024, 5, 1, 0, i), 200, body) for i, body in enumerate(bodies)]
        pages = spark.createDataFrame(rows, t.feed_pages.schema)
        return warehouse.load_feed(spark, pages, t.taxonomy, t.gazetteer, t.lexicon, out, db)

    def record(i, site, *authors):
        return {"id": i, "news_site": site, "summary": "", "published_at": f"202{i}-01-01T00:00:00Z", "authors": [{"name": a} for a in authors]}

    # Made-up records: a repeated author, a second delivery, a null site and a null author.
    first = json.dumps({"results": [record(1, "A", "Ana", "Ana", "Ben"), record(2, None, "Ana")]})
    second = json.dumps({"results": [record(1, "B", "Cy"), record(3, "A", "Ana", None)]})
    assert load(first, second).violations == 0
    want = [("Ana", "A", "", 3), ("Ben", "A", "", 1)]
    assert _rows(warehouse.named_fact(spark, db)) == want
    assert load('{"results": []}', "<html>") is None
    assert _rows(warehouse.named_fact(spark, db)) == want
    assert spark.read.parquet(os.path.join(out, "archive")).count() == 6


def test_author_profiles_add_up(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    profile = warehouse.author_topic_profile(spark, base).toPandas().groupby("author_name")
    activity = {r.author_name: r.n_articles for r in warehouse.author_activity(spark, base).collect()}
    assert profile.n_articles.sum().to_dict() == activity
    assert (profile.share.sum() - 1).abs().max() < 1e-9


def test_preview_is_the_head_of_the_curated_table(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    shown = warehouse.curated_preview(spark, base)
    whole = warehouse.curated_articles(spark, base).select(shown.columns).toPandas()
    head = whole.sort_values(["id", "author_name"], na_position="first").head(10)
    assert shown.toPandas()[["id", "author_name"]].equals(head[["id", "author_name"]].reset_index(drop=True))
