"""Keeping the star schema right without a full rebuild.

A batch changes the fact only through the articles that it delivers.  Those are
labelled anew, what their earlier versions had counted is taken back, and the
difference is added to the stored fact.  The work grows with the batch and the
size of the aggregated fact, not with the articles stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.operators.current import latest_versions
from newsflow.operators.star import append_members, with_fact_totals
from newsflow.operators.topics import with_topic
from newsflow.session import saved
from newsflow.sources.releases import PublishedStar

DIMENSIONS = {"dim_author": ("id_author", "author_name"), "dim_site": ("id_site", "news_site"), "dim_category": ("id_category", "category")}


def delivered_versions(articles: DataFrame, batch: DataFrame) -> DataFrame:
    """Current versions, over all ``articles``, of the ids in ``batch``, the
    newest rows of ``articles``.

    A run can have begun before the batch did, so the runs in the batch are
    looked at as a whole; older runs cannot hold a current version of these ids.
    """
    rows = articles.join(batch.select("run_id").distinct(), "run_id", "left_semi")
    return latest_versions(rows.join(batch.select("id").distinct(), "id", "left_semi"))


def counted_rows(articles: DataFrame, n: int) -> DataFrame:
    """Names that articles count for, one row per author entry, each as ``n``."""
    return articles.select(F.explode("authors").alias("author_name"), "news_site", "category", F.lit(n).alias("n"))


def load_batch(star: PublishedStar, articles: DataFrame, batch: DataFrame, taxonomy: DataFrame) -> None:
    """Load the rows of ``batch`` into the published star.

    ``articles`` holds all rows landed so far and ``batch`` those fetched since
    the last load (into an empty star: all).  Stored keys never change; names
    that a dimension lacks get the keys after its greatest.  Loading the same
    batch again changes nothing.
    """
    current = with_topic(delivered_versions(articles, batch), taxonomy)
    names = F.coalesce(F.transform("authors", lambda a: a["name"]), F.array().cast("array<string>"))
    after = saved(current.select("id", "news_site", "category", names.alias("authors")), "delivered-articles")
    before = star.articles(after.select("id"))
    release = star.begin()

    added = saved(counted_rows(after, 1), "delivered-rows")
    changes = added.unionByName(counted_rows(before, -1)).where("author_name IS NOT NULL AND news_site IS NOT NULL")
    changes = changes.groupBy("author_name", "news_site", "category").agg(F.sum("n").alias("n_news")).where("n_news <> 0")
    for table, (key, name) in DIMENSIONS.items():
        members = saved(append_members(star.read(table), added.select(name), key, name), table)
        star.write(release, table, members)
        changes = changes.join(members, name)

    keys = [key for key, _ in DIMENSIONS.values()]
    cells = star.read("fact_news").select(*keys, "n_news").unionByName(changes.select(*keys, "n_news"))
    cells = saved(cells.groupBy(*keys).agg(F.sum("n_news").alias("n_news")).where("n_news > 0"), "fact-cells")
    star.write(release, "fact_news", with_fact_totals(cells))
    star.write(release, "star_articles", after)
    star.publish(release)
