"""The statistical tagger on held-out articles and on words it never saw."""

import itertools
import os

import pytest
from pyspark.sql import functions as F

from newsflow.operators import tagger
from newsflow.operators.current import latest_versions
from newsflow.sources.tables import Tables


@pytest.fixture(scope="module")
def texts(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    return t, latest_versions(t.articles).select("id", "summary").cache()


def test_held_out_accuracy(texts):
    """Articles not learnt from, against the tags that the dictionaries give them."""
    t, current = texts
    known = tagger.tagged_tokens(current, t.gazetteer, t.lexicon).cache()
    found = tagger.annotated(current.where("id % 5 = 0"), tagger.fit(known.where("id % 5 <> 0")))
    found = found.select("id", F.posexplode(F.arrays_zip("words", "tags"))).select("id", F.col("pos").alias("place"), "col.tags")
    both = known.where("tag IS NOT NULL").join(found, ["id", "place"])
    share, n = both.agg(F.avg((F.col("tag") == F.col("tags")).cast("int")), F.count(F.lit(1))).first()
    assert n > 1000 and share >= 0.97


def test_words_that_no_dictionary_has(spark):
    """Made-up words are tagged by their endings and neighbours."""
    parts = ["bra", "kel", "mos", "tiv", "zan", "dor"]
    lexicon = spark.createDataFrame([(p + "tion", "NOUN") for p in parts] + [(p + "ous", "ADJ") for p in parts] + [(p + "ates", "VERB") for p in parts], "word string, tag string")
    articles = [(n, f"the {a}ous {b}tion {a}ates the {b}ous {a}tion") for n, (a, b) in enumerate(itertools.product(parts, parts))]
    gazetteer = spark.createDataFrame([], "phrase string, label string")
    fitted = tagger.fit(tagger.tagged_tokens(spark.createDataFrame(articles, "id long, summary string"), gazetteer, lexicon))
    found = tagger.annotated(spark.createDataFrame([(1, "the fipous wugtion blickates the jexous quxtion")], "id long, summary string"), fitted).first()
    assert found.tags == ["OTHER", "ADJ", "NOUN", "VERB", "OTHER", "ADJ", "NOUN"]


def test_entities_and_odd_texts(spark):
    gazetteer = spark.createDataFrame([("Kestrel Dynamics", "ORG"), ("Mara Voss", "PERSON")], "phrase string, label string")
    lexicon = spark.createDataFrame([("rocket", "NOUN"), ("launched", "VERB")], "word string, tag string")
    rows = [(n, "Kestrel Dynamics launched a rocket with Mara Voss") for n in range(9)] + [(10, None), (11, ""), (12, "Mara Voss?")]
    articles = spark.createDataFrame(rows, "id long, summary string")
    found = {r.id: r for r in tagger.annotated(articles, tagger.fit(tagger.tagged_tokens(articles, gazetteer, lexicon))).collect()}
    assert found[3].tags == ["ORG", "ORG", "VERB", "OTHER", "NOUN", "OTHER", "PERSON", "PERSON"]
    assert [(e.text, e.label) for e in found[3].entities] == [("Kestrel Dynamics", "ORG"), ("Mara Voss", "PERSON")]
    assert found[10].tags == found[11].tags == [] and len(found) == len(rows)


def test_entities_belong_to_their_own_row(spark):
    """Two articles may have the same id."""
    gazetteer = spark.createDataFrame([("Mara Voss", "PERSON")], "phrase string, label string")
    lexicon = spark.createDataFrame([("rocket", "NOUN")], "word string, tag string")
    articles = spark.createDataFrame([(1, "Mara Voss"), (1, "a rocket")], "id long, summary string")
    found = tagger.tagged_tokens(articles, gazetteer, lexicon).collect()
    assert sorted((r.word, r.tag) for r in found) == [("Mara", "PERSON"), ("Voss", "PERSON"), ("a", "OTHER"), ("rocket", "NOUN")]
