"""The warehouse: curated table, year archive, star schema and reports.

``refresh`` is the batch job: it computes the curated rows once (persisted),
exposes them as a SQL view, writes the archive, overwrites the dimensions and
then the fact, checks the star's keys and writes the four reports, all from
that one snapshot.  The other functions are the individual queries.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import reports as rep
from newsflow.operators import star
from newsflow.operators.as_of import topic_trend_as_of as trend_as_of
from newsflow.operators.current import latest_versions
from newsflow.operators.curate import curated_articles as build_curated
from newsflow.operators.curate import preview
from newsflow.operators.ingest import ingest
from newsflow.operators.reach import monthly_authors, reach_by_span
from newsflow.operators.topics import TOKEN, with_topic
from newsflow.session import saved, work_dir
from newsflow.sources import archive, catalog
from newsflow.sources.landing import INGESTED_SCHEMA, LANDED_ARTICLE_SCHEMA, conform, read_landing, write_landing
from newsflow.sources.tables import Tables

CURATED_VIEW = "curated_articles"


def curated(spark: SparkSession, base: str, mode: str = TOKEN) -> DataFrame:
    t = Tables(spark, base)
    return build_curated(latest_versions(t.articles), t.taxonomy, t.gazetteer, t.lexicon, mode=mode)


def labelled_current(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return with_topic(latest_versions(t.articles), t.taxonomy)


# ---------------------------------------------------------------- queries

def curated_articles(spark: SparkSession, base: str) -> DataFrame:
    """Curated rows, also exposed as the SQL view ``curated_articles``."""
    df = curated(spark, base)
    df.createOrReplaceTempView(CURATED_VIEW)
    return df


def curated_preview(spark: SparkSession, base: str) -> DataFrame:
    """The first ten curated rows; only their articles are enriched."""
    t = Tables(spark, base)
    current = latest_versions(t.articles)
    first = preview(current.select("id", F.explode("authors").alias("_a")).select("id", F.col("_a.name").alias("author_name")))
    few = current.join(saved(first.select("id").distinct(), "preview-ids"), "id", "left_semi")
    return preview(build_curated(few, t.taxonomy, t.gazetteer, t.lexicon)).select(
        "id", "author_name", "news_site", "category", "entity_company", "key_words"
    )


def topic_trend_month_of_year(spark: SparkSession, base: str) -> DataFrame:
    return rep.topic_trend_month_of_year(curated(spark, base))


def topic_trend_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Curated rows per calendar month and category.  The category dimension
    is built from these same rows, so each category is a member."""
    return rep.topic_trend_monthly(curated(spark, base))


def topic_trend_by_article(spark: SparkSession, base: str) -> DataFrame:
    return rep.topic_trend_by_article(labelled_current(spark, base))


def trending_topics_growth(spark: SparkSession, base: str) -> DataFrame:
    trend = rep.topic_trend_by_article(labelled_current(spark, base))
    return rep.trending_topics_growth(trend)


def site_category_share(spark: SparkSession, base: str) -> DataFrame:
    return rep.site_category_share(labelled_current(spark, base))


def active_sources(spark: SparkSession, base: str) -> DataFrame:
    # Curated rows per site equal author fan-out rows per site; no enrichment needed.
    t = Tables(spark, base)
    fan = latest_versions(t.articles).select("news_site", F.explode("authors").alias("_a"))
    return rep.active_sources(fan)


def influential_sources(spark: SparkSession, base: str) -> DataFrame:
    """Curated rows per member of the site dimension, which is built from these
    same rows; a null site matches no member."""
    return active_sources(spark, base).where(F.col("news_site").isNotNull())


def active_sources_by_article(spark: SparkSession, base: str) -> DataFrame:
    return rep.active_sources_by_article(latest_versions(Tables(spark, base).articles))


def _fanout(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return latest_versions(t.articles).select(
        "id", "news_site", "published_at", F.explode("authors").alias("_a")
    ).select("id", "news_site", "published_at", F.col("_a.name").alias("author_name"))


def author_site_monthly(spark: SparkSession, base: str) -> DataFrame:
    return rep.author_site_monthly(_fanout(spark, base))


def author_activity(spark: SparkSession, base: str) -> DataFrame:
    return rep.author_activity(_fanout(spark, base))


def new_authors_monthly(spark: SparkSession, base: str) -> DataFrame:
    return rep.new_authors_monthly(rep.author_activity(_fanout(spark, base)))


def _names(spark: SparkSession, base: str) -> DataFrame:
    return _fanout(spark, base).select("author_name", "news_site")


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Overwrite the catalog table ``name`` and read it back."""
    db = job_database()
    catalog.ensure_database(spark, db, os.path.join(work_dir(spark, "star"), "warehouse"))
    catalog.save_table(rows, db, name)
    return catalog.read_table(spark, db, name)


def dim_author(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, star.dim_author(_names(spark, base)), "dim_author")


def dim_site(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, star.dim_site(_names(spark, base)), "dim_site")


def dim_category(spark: SparkSession, base: str) -> DataFrame:
    return _stored(spark, star.dim_category(curated(spark, base)), "dim_category")


def author_topic_profile(spark: SparkSession, base: str) -> DataFrame:
    """How each author's current articles spread over the topics."""
    return rep.author_topic_profile(labelled_current(spark, base))


def star_tables(articles: DataFrame, t: Tables, totals: str = "cells") -> dict[str, DataFrame]:
    """The star over these stored rows, with the curated rows it counts."""
    rows = build_curated(latest_versions(articles), t.taxonomy, t.gazetteer, t.lexicon)
    c = saved(rows.select("author_name", "news_site", "category"), "star-rows")
    builders = {"dim_author": star.dim_author, "dim_site": star.dim_site, "dim_category": star.dim_category}
    stored = run_concurrently([lambda name=name, build=build: saved(build(c), name) for name, build in builders.items()])
    dims = dict(zip(builders, stored))
    fact = star.fact_news(c, dims["dim_author"], dims["dim_site"], dims["dim_category"], totals=totals)
    return {**dims, "fact_news": fact, "curated": c}


def _star(spark: SparkSession, base: str, totals: str = "cells") -> dict[str, DataFrame]:
    t = Tables(spark, base)
    return star_tables(t.articles, t, totals)


def fact_news(spark: SparkSession, base: str) -> DataFrame:
    return _star(spark, base)["fact_news"]


def fact_news_row_totals(spark: SparkSession, base: str) -> DataFrame:
    return _star(spark, base, totals="rows")["fact_news"]


def key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Key checks of a star whose author dimension is the earlier
    ``author_keys`` table; most current authors are absent from it, so their
    fact rows carry a null author key and show up as orphans."""
    t = Tables(spark, base)
    parts = _star(spark, base)
    keys = t.author_keys.select(F.col("id_author").cast("int").alias("id_author"), "author_name")
    fact = star.fact_with_author_keys(parts["curated"], keys, parts["dim_site"], parts["dim_category"])
    dims = {
        "author_keys": (keys, "id_author", "author_name"),
        "dim_site": (parts["dim_site"], "id_site", "news_site"),
        "dim_category": (parts["dim_category"], "id_category", "category"),
    }
    return star.key_violations(dims, fact)


def dim_author_stable_keys(spark: SparkSession, base: str) -> DataFrame:
    """Extend the earlier author dimension with this batch's new names,
    store the result and read it back.  Existing keys never change, so a
    rerun without new names stores the same table."""
    t = Tables(spark, base)
    extended = star.extend_dimension(t.author_keys, _names(spark, base))
    path = os.path.join(work_dir(spark, "dim_author"), "dim_author")
    extended.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------- jobs and sinks

@dataclass
class RefreshResult:
    curated: DataFrame
    archive_path: str
    database: str
    violations: int


def refresh(
    spark: SparkSession,
    articles: DataFrame,
    taxonomy: DataFrame,
    gazetteer: DataFrame,
    lexicon: DataFrame,
    out_dir: str,
    database: str,
    strict_dates: bool = False,
    dynamic_archive: bool = False,
    fact_mode: str = "overwrite",
    one_version: bool = False,
) -> RefreshResult:
    """Rebuild curated rows, archive, star schema and reports in one run.

    The curated rows are computed once and saved before the first sink; every
    output below reads that snapshot, so fact keys resolve in the dimensions
    written in the same run.  Rerunning on the same input rewrites identical
    tables.  ``one_version`` says that ``articles`` has one row for each id, as
    an ingested landing does, so no version has to be chosen.
    """
    current = articles if one_version else latest_versions(articles)
    cur = saved(build_curated(current, taxonomy, gazetteer, lexicon), "curated")
    archive_path = os.path.join(out_dir, "archive")
    if cur.isEmpty():  # an empty delivery must not replace what earlier runs stored
        return RefreshResult(cur, archive_path, database, 0)
    cur.createOrReplaceTempView(CURATED_VIEW)
    catalog.ensure_database(spark, database, os.path.join(out_dir, "warehouse"))
    catalog.create_star(spark, database)

    # Independent sinks run as concurrent Spark jobs; the fact is written
    # only after all three dimensions are stored.
    def write_archive():
        archive.write_archive(archive.archive_rows(cur, strict=strict_dates), archive_path, dynamic=dynamic_archive)

    def save_dimension(name, build):
        return lambda: catalog.save_table(build(cur), database, name)

    run_concurrently([
        write_archive,
        save_dimension("dim_author", star.dim_author),
        save_dimension("dim_site", star.dim_site),
        save_dimension("dim_category", star.dim_category),
    ])
    stored = {name: catalog.read_table(spark, database, name) for name in ("dim_author", "dim_site", "dim_category")}
    fact = star.fact_news(cur, stored["dim_author"], stored["dim_site"], stored["dim_category"])
    catalog.save_table(fact, database, "fact_news", mode=fact_mode)

    checks = star.key_violations(
        {
            "dim_author": (stored["dim_author"], "id_author", "author_name"),
            "dim_site": (stored["dim_site"], "id_site", "news_site"),
            "dim_category": (stored["dim_category"], "id_category", "category"),
        },
        catalog.read_table(spark, database, "fact_news"),
    )
    reports = {
        "topic_trend_month_of_year": rep.topic_trend_month_of_year(cur),
        "topic_trend_monthly": rep.topic_trend_monthly(cur, stored["dim_category"]),
        "active_sources": rep.active_sources(cur),
        "influential_sources": rep.influential_sources(cur, stored["dim_site"]),
    }

    def write_report(name, df):
        return lambda: df.write.mode("overwrite").parquet(os.path.join(out_dir, "reports", name))

    results = run_concurrently([checks.count] + [write_report(n, df) for n, df in reports.items()])
    n_bad = results[0]
    if n_bad and fact_mode == "overwrite":
        raise RuntimeError(f"star schema has {n_bad} key violations")
    return RefreshResult(cur, archive_path, database, n_bad)


def run_concurrently(tasks: list) -> list:
    """Run independent Spark actions from a few driver threads so their jobs
    overlap on the cluster; results in task order, first error re-raised."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(4, len(tasks)))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def job_database() -> str:
    return "newsflow_" + uuid.uuid4().hex[:10]


def refresh_warehouse(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    out = work_dir(spark, "refresh")
    result = refresh(spark, t.articles, t.taxonomy, t.gazetteer, t.lexicon, out, job_database())
    return result.curated


def load_feed(
    spark: SparkSession, pages: DataFrame, taxonomy: DataFrame, gazetteer: DataFrame, lexicon: DataFrame, out_dir: str, database: str
) -> RefreshResult | None:
    """Land feed responses as JSON Lines, read the landing back and refresh the
    warehouse from it.  Without a usable record nothing is written, earlier
    outputs stay, and the result is None."""
    landing = os.path.join(out_dir, "landing")
    if not ingest(pages, landing).written:
        return None
    landed = read_landing(spark, landing, INGESTED_SCHEMA)
    return refresh(spark, landed, taxonomy, gazetteer, lexicon, out_dir, database, one_version=True)


def named_fact(spark: SparkSession, database: str) -> DataFrame:
    """The stored fact with names in place of keys."""
    stored = catalog.read_star(spark, database)
    fact = stored["fact_news"].join(stored["dim_author"], "id_author").join(stored["dim_site"], "id_site")
    return fact.join(stored["dim_category"], "id_category").select("author_name", "news_site", "category", "n_news")


def feed_to_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """From raw feed responses to the stored star schema in one run."""
    t, out, db = Tables(spark, base), work_dir(spark, "feed-load"), job_database()
    catalog.ensure_database(spark, db, os.path.join(out, "warehouse"))
    catalog.create_star(spark, db)
    load_feed(spark, t.feed_pages, t.taxonomy, t.gazetteer, t.lexicon, out, db)
    return named_fact(spark, db)


def star_schema_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Overwrite the three dimensions and then the fact in the catalog,
    check the keys of what was stored and return the stored fact."""
    parts = _star(spark, base)
    db = job_database()
    catalog.ensure_database(spark, db, os.path.join(work_dir(spark, "star"), "warehouse"))
    catalog.save_star(parts, db)
    stored = catalog.read_star(spark, db)
    bad = star.key_violations(
        {
            "dim_author": (stored["dim_author"], "id_author", "author_name"),
            "dim_site": (stored["dim_site"], "id_site", "news_site"),
            "dim_category": (stored["dim_category"], "id_category", "category"),
        },
        stored["fact_news"],
    ).count()
    if bad:
        raise RuntimeError(f"star schema has {bad} key violations")
    return stored["fact_news"]


def star_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    parts = _star(spark, base)
    db = job_database()
    catalog.ensure_database(spark, db, os.path.join(work_dir(spark, "star"), "warehouse"))
    catalog.save_star(parts, db)
    stored = catalog.read_star(spark, db)
    for name, table in stored.items():
        if table.dtypes != parts[name].dtypes:
            raise RuntimeError(f"{name} was read back with other columns than it was written with")
    return stored["fact_news"]


def fact_append(spark: SparkSession, base: str, runs: int = 2) -> DataFrame:
    """The stored fact after ``runs`` identical appends into an empty table."""
    fact = saved(_star(spark, base)["fact_news"], "fact")
    db = job_database()
    catalog.ensure_database(spark, db, os.path.join(work_dir(spark, "fact"), "warehouse"))
    for _ in range(runs):
        catalog.save_table(fact, db, "fact_news", mode="append")
    return catalog.read_table(spark, db, "fact_news")


def archive_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Write the year archive and read it back."""
    path = os.path.join(work_dir(spark, "archive"), "archive")
    archive.write_archive(archive.archive_rows(curated(spark, base)), path)
    return archive.read_archive(spark, path).select(*archive_columns())


def archive_columns() -> list[str]:
    from newsflow.operators.curate import CURATED_COLUMNS

    return CURATED_COLUMNS + ["year"]


def archive_year_slice(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Read one year back from the archive (default: the latest year
    present; without any, no rows); only that partition is scanned."""
    path = os.path.join(work_dir(spark, "archive"), "archive")
    archive.write_archive(archive.archive_rows(curated(spark, base)), path)
    if year is None:
        year = archive.read_archive(spark, path).agg(F.max("year")).first()[0]
    columns = ["id", "author_name", "news_site", "category", "published_at", "year"]
    if year is None:  # no row has a publication year
        return archive.read_archive(spark, path).select(*columns).limit(0)
    return archive.read_year(spark, path, int(year)).select(*columns)


def newest_run_start(articles: DataFrame):
    """When the run that fetched last began (None without rows)."""
    runs = articles.groupBy("run_id").agg(F.min("fetched_at").alias("start"), F.max("fetched_at").alias("end"))
    return runs.agg(F.max_by("start", F.struct("end", "run_id"))).first()[0]


def archive_dynamic_overwrite(spark: SparkSession, base: str, cutoff=None) -> DataFrame:
    """Archive rows fetched before ``cutoff``, then write the batch fetched
    at or after it with dynamic partition overwrite, and read back.

    Default cutoff: the first fetch of the newest run.
    """
    t = Tables(spark, base)
    articles = t.articles
    if cutoff is None:
        cutoff = newest_run_start(articles)
    cut = F.lit(cutoff).cast("timestamp")
    path = os.path.join(work_dir(spark, "archive"), "archive")

    def batch(rows: DataFrame) -> DataFrame:
        return archive.archive_rows(build_curated(latest_versions(rows), t.taxonomy, t.gazetteer, t.lexicon))

    archive.write_archive(batch(articles.where(F.col("fetched_at") < cut)), path)
    archive.write_archive(batch(articles.where(F.col("fetched_at") >= cut)), path, dynamic=True)
    return archive.read_archive(spark, path).select("id", "author_name", "category", "published_at", "year")


def landing_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write current articles as JSON Lines and read them back with the
    declared schema."""
    cur = latest_versions(Tables(spark, base).articles)
    path = os.path.join(work_dir(spark, "landing"), "articles")
    write_landing(conform(cur, LANDED_ARTICLE_SCHEMA), path)
    return read_landing(spark, path)


def topic_trend_as_of(spark: SparkSession, base: str) -> DataFrame:
    """The monthly topic trend as it stood at the start of every past month."""
    t = Tables(spark, base)
    return trend_as_of(t.articles, t.taxonomy)


def author_reach_by_span(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct authors per site over every span of months, answered
    from one stored summary per site and month."""
    return reach_by_span(saved(monthly_authors(_fanout(spark, base)), "monthly-authors"))
