"""Large dictionaries give the answers of compiled ones."""

import pytest
from pyspark.sql import functions as F

from newsflow.operators import dictionaries, entities, topics
from newsflow.operators.current import latest_versions
from newsflow.operators.curate import curated_articles
from newsflow.operators.dictionary_joins import words_with_keywords
from newsflow.sources.tables import Tables
from tests.compare import spark_rows


@pytest.fixture
def no_compiling(monkeypatch):
    def refuse(df, what, limit=0):
        raise dictionaries.TooLarge(what)

    return lambda: monkeypatch.setattr(dictionaries, "collect_small", refuse)


def test_joined_answers_equal_compiled_ones(spark, data_root, no_compiling):
    t = Tables(spark, f"{data_root}/odd")
    current = latest_versions(t.articles).where("id % 3 = 0").cache()

    def answers():
        return [
            spark_rows(entities.entity_spans(current, t.gazetteer)),
            spark_rows(topics.topic_scores(current, t.taxonomy).where("score > 0")),
            spark_rows(topics.topic_scores(current, t.taxonomy, mode=topics.PHRASE).where("score > 0")),
            spark_rows(curated_articles(current, t.taxonomy, t.gazetteer, t.lexicon)),
        ]

    compiled = answers()
    no_compiling()
    assert answers() == compiled


def test_a_million_phrases(spark):
    """Made-up phrases of one to three words; longer ones win."""
    phrases = spark.range(1_000_000).select(
        F.concat_ws(" ", F.concat(F.lit("W"), "id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("V"), "id")), F.when(F.col("id") % 3 > 1, F.lit("End"))).alias("phrase"),
        F.lit("ORG").alias("label"),
    )
    texts = spark.createDataFrame([(1, "Here W3 and W5 V5 End, W5 V5. End W4"), (2, None), (3, "nothing")], "id long, summary string")
    found = entities.entity_spans(texts, phrases).orderBy("start").collect()
    assert [(r.id, r.start, r.text) for r in found] == [(1, 1, "W3"), (1, 3, "W5 V5 End"), (1, 6, "W5 V5 End")]


def test_keywords_of_every_length_inside_words(spark):
    words, keywords = ["startup", "star", "a", "é", "aba", "mission", "emission"], ["star", "a", "é", "ab", "mission", "zzz", "", "ssi"]
    pairs = words_with_keywords(spark.createDataFrame([(w,) for w in words], "word string"), spark.createDataFrame([(k,) for k in keywords], "keyword string"))
    assert sorted(map(tuple, pairs.collect())) == sorted((w, k) for w in words for k in keywords if k and k in w)
