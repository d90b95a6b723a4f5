"""Each query against its DuckDB statement of what it returns."""

import pytest

from newsflow.plans import articles, quality, sketches, streams, text, warehouse
from newsflow.plans.oracle import load_all

from .compare import diff, duck, duck_rows, spark_rows

QUERIES = {
    "latest_articles": articles.latest_articles,
    "dedup_keep_first": articles.dedup_keep_first,
    "article_history": articles.article_history,
    "author_fanout": articles.author_fanout,
    "author_fanout_keep_authorless": articles.author_fanout_keep_authorless,
    "topic_scores": articles.topic_scores,
    "topic_label": articles.topic_label,
    "topic_scores_phrase": articles.topic_scores_phrase,
    "topic_label_phrase": articles.topic_label_phrase,
    "article_keywords": articles.article_keywords,
    "entity_spans": articles.entity_spans,
    "entity_orgs": articles.entity_orgs,
    "entity_people": articles.entity_people,
    "entity_places": articles.entity_places,
    "curated_articles": warehouse.curated_articles,
    "active_sources": warehouse.active_sources,
    "active_sources_by_article": warehouse.active_sources_by_article,
    "influential_sources": warehouse.influential_sources,
    "topic_trend_month_of_year": warehouse.topic_trend_month_of_year,
    "topic_trend_monthly": warehouse.topic_trend_monthly,
    "topic_trend_by_article": warehouse.topic_trend_by_article,
    "site_category_share": warehouse.site_category_share,
    "author_site_monthly": warehouse.author_site_monthly,
    "author_activity": warehouse.author_activity,
    "new_authors_monthly": warehouse.new_authors_monthly,
    "dim_author": warehouse.dim_author,
    "dim_site": warehouse.dim_site,
    "dim_category": warehouse.dim_category,
    "fact_news": warehouse.fact_news,
    "fact_news_row_totals": warehouse.fact_news_row_totals,
    "validate_articles": quality.validate_articles,
    "blank_fields_report": quality.blank_fields_report,
    "site_name_variants": quality.site_name_variants,
    "exact_duplicate_rows": quality.exact_duplicate_rows,
    "parse_published": quality.parse_published,
    "publication_lag_stats": quality.publication_lag_stats,
    "ingestion_lateness": quality.ingestion_lateness,
    "featured_share": quality.featured_share,
    "launch_coverage": quality.launch_coverage,
    "event_coverage": quality.event_coverage,
    "editor_disagreement": quality.editor_disagreement,
    "editor_label_coverage": quality.editor_label_coverage,
    "coauthor_pairs": text.coauthor_pairs,
    "taxonomy_audit": text.taxonomy_audit,
    "taxonomy_suggestions": text.taxonomy_suggestions,
    "entity_cooccurrence": text.entity_cooccurrence,
    "keyword_trend_monthly": text.keyword_trend_monthly,
    "keyword_tfidf": text.keyword_tfidf,
    "topic_label_changes": text.topic_label_changes,
    "top_entities_monthly": text.top_entities_monthly,
    "rule_vs_editor_agreement": text.rule_vs_editor_agreement,
    "upsert_landing": quality.upsert_landing,
    "author_name_variants": quality.author_name_variants,
    "trending_topics_growth": warehouse.trending_topics_growth,
    "topic_trend_as_of": warehouse.topic_trend_as_of,
    "stream_feed_ingest": streams.stream_feed_ingest,
    "stream_dedup_articles": streams.stream_dedup_articles,
    "stream_upsert_landing": streams.stream_upsert_landing,
    "stream_site_daily_counts": streams.stream_site_daily_counts,
    "stream_late_rows": streams.stream_late_rows,
    "stream_topic_trend": streams.stream_topic_trend,
}

SQL = load_all()
CASES = sorted(n for n in SQL if n in QUERIES)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, sf):
    import os

    base = os.path.join(data_root, sf)
    got = spark_rows(QUERIES[name](spark, base))
    want = duck_rows(duck(base), SQL[name])
    assert got == want, diff(got, want)
