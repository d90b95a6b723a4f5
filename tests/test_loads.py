"""Incremental and published loads of the star schema."""

import datetime as dt

import pytest

from newsflow.operators.incremental import load_batch
from newsflow.plans import loads, warehouse
from newsflow.plans.oracle import load
from newsflow.sources.tables import Tables
from tests.compare import  spark_rows


def named(spark, fact, dims):
    for table in ("dim_author", "dim_site", "dim_category"):
        fact = fact.join(dims[table], table.replace("dim", "id"))
    return fact.select("author_name", "news_site", "category", "n_news", "n_category", "n_site")


@pytest.mark.parametrize("sf, cutoff", [("sf0.01", None), ("odd", None), ("odd", dt.datetime(2023, 6, 1)), ("odd", dt.datetime(1990, 1, 1))])
def test_incremental_load_equals_a_rebuild(spark, data_root, sf, cutoff):
    """By name, as the keys of names that came later differ."""
    base = f"{data_root}/{sf}"
    t, star = Tables(spark, base), loads._new_star(spark)
    stored = loads._is_before(t.articles, cutoff)
    load_batch(star, t.articles.where(stored), t.articles.where(stored), t.taxonomy)
    keys = {name: {tuple(r) for r in star.read(name).collect()} for name in loads.DIMENSIONS}
    load_batch(star, t.articles, t.articles.where(~stored), t.taxonomy)
    once = spark_rows(star.read("fact_news"))
    load_batch(star, t.articles, t.articles.where(~stored), t.taxonomy)
    assert spark_rows(star.read("fact_news")) == once  # the same batch again changes nothing

    rebuilt = warehouse.star_tables(t.articles, t)
    assert spark_rows(loads._named_fact(star)) == spark_rows(named(spark, rebuilt["fact_news"], rebuilt))
    for name, (key, _) in loads.DIMENSIONS.items():
        now = star.read(name).collect()
        assert keys[name] <= {tuple(r) for r in now}  # stored keys never change
        assert sorted(r[key] for r in now) == list(range(1, len(now) + 1))


def test_a_stopped_load_leaves_readers_on_the_old_tables(spark, data_root):
    rows = loads.star_publish(spark, f"{data_root}/odd").cache()
    by_load = [spark_rows(rows.where(f"load = {n}").drop("load")) for n in (1, 2, 3)]
    t = Tables(spark, f"{data_root}/odd")
    rebuilt = warehouse.star_tables(t.articles, t)
    assert by_load[0] == by_load[1] != by_load[2]
    assert by_load[2] == spark_rows(named(spark, rebuilt["fact_news"], rebuilt))


def test_first_load_of_no_rows(spark, data_root):
    t, star = Tables(spark, f"{data_root}/odd"), loads._new_star(spark)
    load_batch(star, t.articles.limit(0), t.articles.limit(0), t.taxonomy)
    assert star.read("fact_news").count() == 0
