"""Queries over enriched text: entity and keyword trends, pairs, TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import suggestions
from newsflow.operators import taxonomy as tax
from newsflow.operators import text_analytics as ta
from newsflow.operators.current import latest_versions
from newsflow.operators.quality import latest_editor_labels
from newsflow.operators.topics import with_topic
from newsflow.sources.tables import Tables


def _current(spark: SparkSession, base: str) -> DataFrame:
    return latest_versions(Tables(spark, base).articles)


def top_entities_monthly(spark: SparkSession, base: str) -> DataFrame:
    return ta.top_entities_monthly(_current(spark, base), Tables(spark, base).gazetteer)


def entity_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    return ta.entity_cooccurrence(_current(spark, base), Tables(spark, base).gazetteer)


def keyword_trend_monthly(spark: SparkSession, base: str) -> DataFrame:
    return ta.keyword_trend_monthly(_current(spark, base), Tables(spark, base).lexicon)


def keyword_tfidf(spark: SparkSession, base: str) -> DataFrame:
    return ta.keyword_tfidf(_current(spark, base))


def topic_label_changes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ta.topic_label_changes(t.articles, t.taxonomy)


def coauthor_pairs(spark: SparkSession, base: str) -> DataFrame:
    return ta.coauthor_pairs(_current(spark, base))


def rule_vs_editor_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts of the keyword-rule label against editors' latest
    label, over articles that have a current version."""
    t = Tables(spark, base)
    editors = latest_editor_labels(t.editor_labels, t.taxonomy).withColumnRenamed("article_id", "id")
    rule = with_topic(_current(spark, base).select("id", "summary"), t.taxonomy).select(
        "id", F.col("category").alias("rule_label")
    )
    return (
        editors.join(rule, "id")
        .groupBy(F.col("label").alias("editor_label"), "rule_label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def taxonomy_audit(spark: SparkSession, base: str) -> DataFrame:
    """Reach of every taxonomy keyword and how often editors agree with it."""
    t = Tables(spark, base)
    return tax.keyword_audit(_current(spark, base), t.taxonomy, t.editor_labels)


def taxonomy_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Words that set a category's labelled articles apart and are no keywords yet."""
    t = Tables(spark, base)
    return tax.keyword_suggestions(_current(spark, base), t.taxonomy, t.editor_labels)


def entity_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Capitalised phrases in current summaries that the gazetteer lacks."""
    return suggestions.entity_suggestions(_current(spark, base), Tables(spark, base).gazetteer)
