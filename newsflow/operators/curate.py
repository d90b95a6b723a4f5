"""The curated table: current articles enriched once, then fanned out by author.

Enrichment (entities, keywords, topic) runs on each article before the
author fan-out, so a text is analysed once however many authors it lists;
the answers are the same as enriching after the fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import is_blank_text, sorted_join
from newsflow.operators.entities import (
    ENTITY_COLUMNS,
    KEYWORD_TAGS,
    span_texts,
    with_keyword_tokens,
    with_spans,
)
from newsflow.operators.topics import TOKEN, with_topic

CURATED_COLUMNS = [
    "id", "summary", "news_site", "published_at", "updated_at", "title", "type",
    "author_name", "entity_company", "entity_people", "entity_place", "key_words", "category",
]


def explode_authors(df: DataFrame, keep_authorless: bool = False) -> DataFrame:
    """One row per author entry with ``author_name`` lifted out.

    Articles with null or empty ``authors`` give no row, or one row with a
    null author when ``keep_authorless`` is set.  Names are kept as stored.
    """
    gen = F.explode_outer if keep_authorless else F.explode
    return df.select("*", gen("authors").alias("_author")).select(
        "*", F.col("_author")["name"].alias("author_name")
    ).drop("_author")


def enrich(
    articles: DataFrame,
    taxonomy: DataFrame,
    gazetteer: DataFrame,
    lexicon: DataFrame,
    text: str = "summary",
    mode: str = TOKEN,
    keyword_tags: tuple[str, ...] = KEYWORD_TAGS,
) -> DataFrame:
    """Add entity_company, entity_people, entity_place, key_words and
    category to each article.

    The four term columns hold distinct terms sorted by code point and joined
    with ', ', or 'None' when empty or when the text is null or empty;
    category is '' for null or empty text.
    """
    blank = is_blank_text(F.col(text))
    out = with_keyword_tokens(with_spans(articles, gazetteer, text, "_spans"), lexicon, text, "_kw", keyword_tags)
    for column, label in ENTITY_COLUMNS.items():
        out = out.withColumn(column, F.when(blank, F.lit("None")).otherwise(sorted_join(span_texts(F.col("_spans"), label))))
    out = out.withColumn("key_words", F.when(blank, F.lit("None")).otherwise(sorted_join(F.col("_kw"))))
    out = with_topic(out, taxonomy, text, mode)
    return out.drop("_spans", "_kw")


def curated_articles(
    current: DataFrame,
    taxonomy: DataFrame,
    gazetteer: DataFrame,
    lexicon: DataFrame,
    mode: str = TOKEN,
    keep_authorless: bool = False,
) -> DataFrame:
    """Curated rows: one per current article and author entry."""
    base = current.select("id", "summary", "news_site", "published_at", "updated_at", "title", "type", "authors")
    enriched = enrich(base, taxonomy, gazetteer, lexicon, mode=mode)
    return explode_authors(enriched, keep_authorless).select(*CURATED_COLUMNS)


def preview(curated: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` curated rows by id, then author (nulls first): a
    top-k, planned as a per-partition take-ordered plus a final merge."""
    return curated.orderBy(F.col("id").asc(), F.col("author_name").asc_nulls_first()).limit(n)
