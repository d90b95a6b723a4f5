"""Loads of a published star schema: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators.conform import spellings, with_members
from newsflow.operators.current import latest_versions
from newsflow.operators.incremental import DIMENSIONS, load_batch
from newsflow.operators.star import dense_keys, with_fact_totals
from newsflow.operators.topics import with_topic
from newsflow.plans.warehouse import job_database, named_fact, newest_run_start, star_tables
from newsflow.session import saved, work_dir
from newsflow.sources import catalog
from newsflow.sources.releases import PublishedStar
from newsflow.sources.tables import Tables


def _new_star(spark: SparkSession) -> PublishedStar:
    return PublishedStar(spark, job_database(), os.path.join(work_dir(spark, "star"), "warehouse"))


def _is_before(articles: DataFrame, cutoff) -> Column:
    """Rows fetched before ``cutoff`` (default: the first fetch of the newest run)."""
    cutoff = newest_run_start(articles) if cutoff is None else cutoff
    return F.col("fetched_at") < F.lit(cutoff).cast("timestamp")


def star_incremental_load(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    """The news fact after the rows fetched since ``cutoff`` were loaded into a
    star that held all earlier ones."""
    t, star = Tables(spark, base), _new_star(spark)
    stored = _is_before(t.articles, cutoff)
    earlier = t.articles.where(stored)
    load_batch(star, earlier, earlier, t.taxonomy)
    load_batch(star, t.articles, t.articles.where(~stored), t.taxonomy)
    return star.read("fact_news")


def _rebuild(star: PublishedStar, tables: dict[str, DataFrame], stop_after: str | None = None) -> None:
    """Write all tables and publish them, or stop like a failed load after one."""
    release = star.begin()
    for name in ("dim_author", "dim_site", "dim_category", "fact_news"):
        star.write(release, name, tables[name])
        if name == stop_after:
            return
    star.publish(release)


def _named_fact(star: PublishedStar) -> DataFrame:
    fact = star.read("fact_news")
    for table in DIMENSIONS:
        fact = fact.join(star.read(table), table.replace("dim", "id"))
    return fact.select("author_name", "news_site", "category", "n_news", "n_category", "n_site")


def star_publish(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    """What readers get after each of three loads: the rows before ``cutoff``,
    all rows but stopped before the fact is written, and all rows."""
    t, star = Tables(spark, base), _new_star(spark)
    everything = star_tables(t.articles, t)
    loads = [(star_tables(t.articles.where(_is_before(t.articles, cutoff)), t), None), (everything, "dim_category"), (everything, None)]
    seen = []
    for number, (tables, stop_after) in enumerate(loads, 1):
        _rebuild(star, tables, stop_after)
        path = os.path.join(work_dir(spark, "reader"), str(number))
        _named_fact(star).select(F.lit(number).alias("load"), "*").write.parquet(path)  # read now, before the next load
        seen.append(path)
    return spark.read.parquet(*seen)


def conformed_star(spark: SparkSession, base: str) -> DataFrame:
    """The news fact by name, where all spellings of an author or site are one
    member.  Stores the spellings, three dimensions and the fact."""
    t, db = Tables(spark, base), job_database()
    catalog.ensure_database(spark, db, os.path.join(work_dir(spark, "star"), "warehouse"))
    rows = with_topic(latest_versions(t.articles), t.taxonomy).select("news_site", "category", F.explode("authors.name").alias("author_name"))
    cells = saved(rows.groupBy("author_name", "news_site", "category").agg(F.count(F.lit(1)).alias("n")), "star-cells")
    members = {}
    for name in ("author_name", "news_site"):
        catalog.save_table(spellings(cells, name), db, f"{name}_spellings")
        members[name] = catalog.read_table(spark, db, f"{name}_spellings")
    fact = named = saved(with_members(cells, members), "conformed-cells")
    for table, (key, name) in DIMENSIONS.items():
        catalog.save_table(dense_keys(named, name, key), db, table)
        fact = fact.join(catalog.read_table(spark, db, table), name)
    catalog.save_table(with_fact_totals(fact.select(*[key for key, _ in DIMENSIONS.values()], "n_news")), db, "fact_news")
    return named_fact(spark, db)
