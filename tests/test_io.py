"""Feed parsing faults, ingestion, landing, archive and catalog round trips."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from newsflow.operators.ingest import ingest, land_records
from newsflow.sources import archive, catalog
from newsflow.sources.landing import LANDED_ARTICLE_SCHEMA, conform, read_landing, write_landing

PAGE_SCHEMA = ("page_id bigint, run_id bigint, resource string, page_offset bigint, page_limit int, "
               "requested_at timestamp, status int, body string")
T0 = dt.datetime(2024, 5, 1)


def envelope(records, count=None):
    return json.dumps({"count": count if count is not None else len(records), "next": None,
                       "previous": None, "results": records})


def rec(i, site="A", **extra):
    return {"id": i, "title": f"t{i}", "news_site": site, "summary": f"s{i}", "authors": [{"name": "Ana"}], **extra}


def pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def t(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def feed_rows():
    # Made-up responses for the test, including deliberately broken bodies.
    return [
        (1, 10, "articles", 0, 2, t(0), 429, "{}"),
        (2, 10, "articles", 0, 2, t(1), 200, envelope([rec(1), rec(2)], 7)),
        (2, 10, "articles", 0, 2, t(1), 200, envelope([rec(1), rec(2)], 7)),  # stored twice
        (3, 10, "articles", 2, 2, t(2), 200, envelope([rec(2, "B"), 5, None, {"id": "9"}], 7)),
        (4, 10, "articles", 4, 2, t(3), 500, "<html>server error</html>"),
        (5, 10, "articles", 6, 2, t(4), 200, '{"count": 7, "results": [{"id": 3, "ti'),  # truncated
        (6, 11, "blogs", 0, 2, t(5), 200, envelope([rec(100)])),
        (7, 12, "articles", 0, 2, t(6), 200, envelope([])),
        (8, 12, "articles", 2, 2, t(7), 200, None),
    ]


def test_ingest_lands_first_delivery_and_keeps_output_when_empty(spark):
    df = pages(spark, feed_rows())
    landed = {r.id: (r.page_id, r.position, r.type, r.news_site) for r in land_records(df).collect()}
    assert landed == {1: (2, 0, "article", "A"), 2: (2, 1, "article", "A"), 9: (3, 3, "article", None)}
    out = os.path.join(tempfile.mkdtemp(prefix="landing-"), "articles")
    report = ingest(df, out)
    assert report.written and report.n_unique == 3
    assert report.skipped == {"status": 2, "unparsable": 2, "empty": 1}
    again = ingest(df, out)  # a rerun writes the same landing
    assert again.n_unique == 3
    assert read_landing(spark, out, land_records(df).schema).count() == 3
    nothing = pages(spark, [(1, 1, "articles", 0, 2, T0, 200, envelope([]))])
    report = ingest(nothing, out)
    assert not report.written
    assert read_landing(spark, out, land_records(df).schema).count() == 3


def test_landing_roundtrip_keeps_nulls_and_text(spark):
    text = "Zürich‑co‑op — tab\there, bell\x07, quote \" and newline\nend"  # made-up text
    rows = [(1, None, [], "A", text, None, "", None, "article", 1, dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
            (2, "t", None, None, None, "x", "y", True, None, 2, dt.datetime(2024, 1, 2))]
    df = spark.createDataFrame(rows, LANDED_ARTICLE_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="roundtrip-"), "a")
    write_landing(conform(df, LANDED_ARTICLE_SCHEMA), path)
    back = read_landing(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_archive_static_and_dynamic_overwrite(spark):
    cols = "id bigint, published_at string, category string"
    first = spark.createDataFrame([(1, "2023-05-01T00:00:00Z", "a"), (2, "2024-05-01T00:00:00Z", "b"),
                                   (3, "not a date", "c")], cols)
    batch = spark.createDataFrame([(4, "2024-07-01T00:00:00Z", "d")], cols)
    path = os.path.join(tempfile.mkdtemp(prefix="archive-"), "a")
    archive.write_archive(archive.archive_rows(first), path)
    assert {r.year for r in archive.read_archive(spark, path).collect()} == {2023, 2024, None}
    archive.write_archive(archive.archive_rows(batch), path, dynamic=True)
    got = sorted((r.id, r.year) for r in archive.read_archive(spark, path).collect())
    assert got == [(1, 2023), (3, None), (4, 2024)]
    archive.write_archive(archive.archive_rows(batch), path)
    assert [r.id for r in archive.read_archive(spark, path).collect()] == [4]
    plan = archive.read_year(spark, path, 2024)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan


def test_strict_dates_fail(spark):
    import pytest

    df = spark.createDataFrame([(1, "yesterday")], "id bigint, published_at string")
    with pytest.raises(Exception):
        archive.archive_rows(df, strict=True).collect()


def test_catalog_round_trip(spark):
    db = "newsflow_test_catalog"
    catalog.ensure_database(spark, db, os.path.join(tempfile.mkdtemp(prefix="wh-"), "wh"))
    dims = {
        "dim_author": spark.createDataFrame([(1, None), (2, "Ana")], "id_author int, author_name string"),
        "dim_site": spark.createDataFrame([(1, "A")], "id_site int, news_site string"),
        "dim_category": spark.createDataFrame([(1, "")], "id_category int, category string"),
        "fact_news": spark.createDataFrame([(2, 1, 1, 3, 1, 1)], "id_author int, id_site int, id_category int, "
                                           "n_news bigint, n_category bigint, n_site bigint"),
    }
    catalog.create_star(spark, db)
    assert spark.table(f"{db}.fact_news").count() == 0
    catalog.save_star(dims, db)
    catalog.save_star(dims, db)
    back = catalog.read_star(spark, db)
    for name, df in dims.items():
        assert back[name].schema == df.schema
        assert sorted(map(tuple, back[name].collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    catalog.save_table(dims["fact_news"], db, "fact_news", mode="append")
    assert catalog.read_table(spark, db, "fact_news").count() == 2
