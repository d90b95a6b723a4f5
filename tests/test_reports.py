"""Misspelt names, author reach and schema drift against plain versions."""

import itertools
import json
import os
import random
from collections import Counter

import duckdb
import pytest

from newsflow.operators.misspellings import author_misspellings, close_names
from newsflow.operators.schema_drift import schema_drift
from newsflow.plans import warehouse


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_names_equal_brute_force(spark):
    """Short names, swapped and missing letters, and characters beyond the basic plane."""
    rng = random.Random(6)
    names = {"", "a", "ab", "abc", "b", "ba", "é", "😀a", "a😀b", "anna smith", "ana smith", "nana smith", "anna smiht"}
    names |= {"".join(rng.choice("abé😀 ") for _ in range(rng.randrange(1, 9))) for _ in range(150)}
    found = close_names(spark.createDataFrame([(n,) for n in names if n], "name string")).collect()
    want = {(*sorted(pair), d) for pair in itertools.combinations(names - {""}, 2) if (d := edits(*pair)) <= 2}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_misspellings_count_entries_of_all_spellings(spark):
    rows = [(["Anna  Smith", "anna smith"],), (["Ana Smith", None, ""],), (["Bob"],), (None,)]
    articles = spark.createDataFrame([([{"name": n} for n in names[0]] if names[0] else None,) for names in rows], "authors array<struct<name string>>")
    assert [tuple(r) for r in author_misspellings(articles).collect()] == [("ana smith", "anna smith", 1, 1, 2)]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_author_reach_is_close_to_exact_counts(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    found = {tuple(r)[:3]: (r.n_news, r.n_authors) for r in warehouse.author_reach_by_span(spark, base).collect()}
    entries = warehouse._fanout(spark, base).toPandas()
    exact = duckdb.sql(
        r"""WITH e AS (SELECT news_site, author_name, date_trunc('month', TRY_CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS month FROM entries
        WHERE author_name IS NOT NULL AND regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')),
        m AS (SELECT DISTINCT news_site, month FROM e WHERE month IS NOT NULL)
        SELECT a.news_site, a.month::TIMESTAMP, b.month::TIMESTAMP, count(*), count(DISTINCT author_name) FROM m a JOIN m b ON a.news_site IS NOT DISTINCT FROM b.news_site AND a.month <= b.month
        JOIN e ON e.news_site IS NOT DISTINCT FROM a.news_site AND e.month BETWEEN a.month AND b.month GROUP BY 1, 2, 3"""
    ).fetchall()
    assert found.keys() == {row[:3] for row in exact}
    errors = [abs(found[row[:3]][1] / row[4] - 1) for row in exact]
    assert all(found[row[:3]][0] == row[3] for row in exact)
    assert max(errors) <= 0.2 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_schema_drift_of_made_up_runs(spark):
    bodies = {
        1: ['\n{"results": [{"id": 1, "a": [{"b": null}, 2.0]}, "text"]}', '{"results": [{"id": "7"}], "count": 3} '],
        2: ['{"results": []}', "{}", "<html>", None, '{"results": [{"id'],
        3: ['{"results": [{"id": 12345678901234567890, "a": [], "c": true, "d": 1e3, "D": {"x.y": 1}}]}'],
    }
    rows = [(10 * run + n, run, "blogs", n, 10, f"2024-01-0{4 - run}", 200, body) for run, found in bodies.items() for n, body in enumerate(found)]
    pages = spark.createDataFrame(rows, "page_id long, run_id long, resource string, page_offset long, page_limit int, at string, status int, body string")
    pages = pages.selectExpr("* EXCEPT (at)", "CAST(at AS TIMESTAMP) AS requested_at")
    first = {("", "object"): 1, ("id", "integer"): 1, ("a", "array"): 1, ("c", "boolean"): 1, ("d", "decimal"): 1, ("D", "object"): 1, ("D.x.y", "integer"): 1}
    last = {("", "object"): 2, ("", "string"): 1, ("id", "integer"): 1, ("id", "string"): 1, ("a", "array"): 1, ("a[]", "object"): 1, ("a[].b", "null"): 1, ("a[]", "decimal"): 1}
    want = {("blogs", 3, *key, n, None) for key, n in first.items()}  # run 3 was requested first, run 2 has no records
    want |= {("blogs", 1, *key, last.get(key, 0), first.get(key, 0)) for key in first.keys() | last.keys()}
    found = schema_drift(pages.unionByName(pages.where("page_id = 30"))).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_schema_drift_counts_every_record(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "odd", "feed_pages.parquet"))
    found = Counter()
    for row in schema_drift(pages).where("path = ''").collect():
        found[row.run_id] += row.n
    bodies = pages.dropDuplicates(["page_id"]).where("status = 200").select("run_id", "body").collect()
    want = Counter()
    for run, body in bodies:
        try:
            want[run] += len(json.loads(body)["results"])
        except (TypeError, ValueError, KeyError):
            pass
    assert +found == +want
