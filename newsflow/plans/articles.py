"""Queries over current articles: resolution, fan-out, topics, entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import current as cur
from newsflow.operators import entities as ent
from newsflow.operators import topics as top
from newsflow.operators.curate import explode_authors
from newsflow.sources.tables import Tables

LATEST_COLUMNS = [
    "id", "title", "authors", "news_site", "summary", "published_at", "updated_at",
    "featured", "type", "run_id", "fetched_at",
]


def current_articles(spark: SparkSession, base: str) -> DataFrame:
    return cur.latest_versions(Tables(spark, base).articles)


def latest_articles(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every article id, stored columns unchanged."""
    return current_articles(spark, base).select(*LATEST_COLUMNS)


def dedup_keep_first(spark: SparkSession, base: str) -> DataFrame:
    """First delivery of every article id in feed order."""
    return cur.first_deliveries(Tables(spark, base).articles).select(
        "id", "run_id", "page_offset", "position", "title", "summary", "updated_at"
    )


def article_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each article with the time span in which it was current."""
    return cur.version_history(Tables(spark, base).articles).select(
        "id", "version", "valid_from", "valid_to", "run_id", "title", "news_site", "summary", "published_at", "updated_at"
    )


def author_fanout(spark: SparkSession, base: str) -> DataFrame:
    """One row per current article and author entry."""
    return explode_authors(current_articles(spark, base)).select(
        "id", "author_name", "news_site", "summary", "published_at", "title", "type"
    )


def author_fanout_keep_authorless(spark: SparkSession, base: str) -> DataFrame:
    """Author fan-out keeping authorless articles as one null-author row."""
    return explode_authors(current_articles(spark, base), keep_authorless=True).select(
        "id", "author_name", "news_site"
    )


def topic_scores(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top.topic_scores(current_articles(spark, base), t.taxonomy, mode=top.TOKEN)


def topic_scores_phrase(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top.topic_scores(current_articles(spark, base), t.taxonomy, mode=top.PHRASE)


def topic_label(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top.topic_labels(current_articles(spark, base), t.taxonomy, mode=top.TOKEN)


def topic_label_phrase(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return top.topic_labels(current_articles(spark, base), t.taxonomy, mode=top.PHRASE)


def entity_spans(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ent.entity_spans(current_articles(spark, base), t.gazetteer)


def _entity_column(spark: SparkSession, base: str, column: str, label: str) -> DataFrame:
    t = Tables(spark, base)
    spans = ent.with_spans(current_articles(spark, base).select("id", "summary"), t.gazetteer)
    return spans.select("id", ent.entity_string(F.col("spans"), label, F.col("summary")).alias(column))


def entity_orgs(spark: SparkSession, base: str) -> DataFrame:
    return _entity_column(spark, base, "entity_company", "ORG")


def entity_people(spark: SparkSession, base: str) -> DataFrame:
    return _entity_column(spark, base, "entity_people", "PERSON")


def entity_places(spark: SparkSession, base: str) -> DataFrame:
    return _entity_column(spark, base, "entity_place", "LOC")


def article_keywords(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ent.article_keywords(current_articles(spark, base), t.lexicon)
