"""A statistical tagger for entities and parts of speech.

Dictionaries know only the words that they list.  This tagger learns from texts
tagged by them how tags follow each other and which words and word shapes each
tag has (a hidden Markov model), and so also tags words that no dictionary has.
Spark counts the tags, and each text is then decoded on its own: the most
probable row of tags, by the Viterbi algorithm.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.text import tokens
from newsflow.operators.entities import with_spans
from newsflow.session import saved, ship_package

OTHER = "OTHER"
START = "^"
ENTITY_LABELS = ("ORG", "PERSON", "LOC", "GPE", "FAC")
SMOOTHING = 0.1
TAGGED = "tags array<string>, entities array<struct<text:string,label:string>>"


def word_shape(word: Column) -> Column:
    """What is known of an unknown word: case, digits and its last two letters."""
    kind = F.when(word.rlike(r"\p{N}"), "9").when(word.rlike(r"^\p{Lu}"), "A").otherwise("a")
    return F.concat(kind, F.lower(F.right(word, F.lit(2))))


def tagged_tokens(articles: DataFrame, gazetteer: DataFrame, lexicon: DataFrame, text: str = "summary") -> DataFrame:
    """(id, place, word, tag) as the dictionaries see it.

    Words of an entity have its label, others their part of speech, of which the
    first by name counts.  Lower-case words in no dictionary are OTHER.
    Capitalised ones may be names that the gazetteer lacks: their tag is null.
    """
    rows = with_spans(articles.select("id", text), gazetteer, text, "spans")
    ends = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), (s["start"] + F.size(tokens(s["text"]))).alias("end"), s["label"].alias("label")))
    rows = rows.select("id", tokens(text).alias("words"), ends.alias("spans"))

    def labelled(word: Column, place: Column) -> Column:
        around = F.filter("spans", lambda s: (s["start"] <= place) & (place < s["end"]))
        return F.struct(word.alias("word"), F.get(around, F.lit(0))["label"].alias("label"))

    # Labelled before the words become rows, which are too many to be joined to the spans.
    words = rows.select("id", F.posexplode(F.transform("words", labelled)).alias("place", "found"))
    words = words.select("id", "place", "found.*").withColumn("lower", F.lower("word"))
    known = lexicon.groupBy(F.lower("word").alias("lower")).agg(F.min("tag").alias("tag"))
    found = words.join(known, "lower", "left")
    plain = F.when(F.col("word") == F.col("lower"), OTHER)
    return found.select("id", "place", "word", F.coalesce("label", "tag", plain).alias("tag"))


@dataclass
class Tagger:
    """Logarithms of the model's probabilities."""

    tags: list[str]
    start: np.ndarray
    follows: np.ndarray  # from tag, to tag
    words: dict[str, np.ndarray]
    shapes: dict[str, np.ndarray]
    unseen: np.ndarray

    def _emits(self, word: str, shape: str) -> np.ndarray:
        """How probable a word is for each tag: as written, in lower case, as at
        the start of a sentence, or by its shape."""
        for table, term in ((self.words, word), (self.words, word.lower()), (self.shapes, shape)):
            if term in table:
                return table[term]
        return self.unseen

    def tag(self, words: list[str], shapes: list[str]) -> list[str]:
        """The most probable tags of one text."""
        if not len(words):
            return []
        seen = [self._emits(w, s) for w, s in zip(words, shapes)]
        best, back = self.start + seen[0], []
        for row in seen[1:]:
            paths = best[:, None] + self.follows
            back.append(paths.argmax(0))
            best = paths.max(0) + row
        place = int(best.argmax())
        places = [place] + [place := int(step[place]) for step in reversed(back)]
        return [self.tags[p] for p in reversed(places)]


def _table(counts: pd.DataFrame, rows: str, tags: list[str]) -> pd.DataFrame:
    return counts.pivot_table(index=rows, columns="tag", values="n", aggfunc="sum", fill_value=0).reindex(columns=tags, fill_value=0) + SMOOTHING


def fit(tagged: DataFrame, vocabulary: int = 50_000) -> Tagger:
    """Count tags, their words and their order in tagged tokens.

    The model keeps the ``vocabulary`` most frequent words and as many shapes;
    it takes other words by their shape.  Tokens without a tag teach nothing.
    """
    tagged = saved(tagged, "tagged-tokens")
    before = F.lag(F.struct("tag")).over(Window.partitionBy("id").orderBy("place"))
    order = tagged.withColumn("before", F.when(F.col("place") == 0, START).otherwise(before["tag"])).dropna(subset=["tag", "before"])
    order = order.groupBy("before", "tag").agg(F.count(F.lit(1)).alias("n")).toPandas()
    tags = sorted(order["tag"].unique())
    if not tags:
        raise ValueError("no tagged tokens to learn from")

    learnt = tagged.where("tag IS NOT NULL").groupBy("word", "tag").agg(F.count(F.lit(1)).alias("n"))
    learnt = saved(learnt, "word-tags")
    uses = _table(learnt.groupBy(F.lit("all").alias("term"), "tag").agg(F.sum("n").alias("n")).toPandas(), "term", tags).loc["all"]

    def logs(counts: DataFrame) -> dict[str, np.ndarray]:
        top = counts.groupBy("term").agg(F.sum("n").alias("all")).orderBy(F.col("all").desc(), "term").limit(vocabulary)
        table = _table(counts.join(top, "term").toPandas(), "term", tags)
        return dict(zip(table.index, np.log(table / uses).to_numpy()))

    # How many different words a tag has, for the times it is used, tells how often it has a new one.
    shapes = learnt.groupBy(word_shape(F.col("word")).alias("term"), "tag").agg(F.count(F.lit(1)).alias("n"))
    follows = _table(order, "before", tags).reindex([START, *tags], fill_value=SMOOTHING)
    follows = np.log(follows.div(follows.sum(axis=1), axis=0).to_numpy())
    words = learnt.select(F.col("word").alias("term"), "tag", "n")
    return Tagger(tags, follows[0], follows[1:], logs(words), logs(shapes), np.log(SMOOTHING / uses.to_numpy()))


def named_entities(words: list[str], tags: list[str]) -> list[dict]:
    """Neighbouring words with the same entity label as one entity."""
    found = []
    for tag, group in groupby(zip(words, tags), lambda pair: pair[1]):
        if tag in ENTITY_LABELS:
            found.append({"text": " ".join(word for word, _ in group), "label": tag})
    return found


def annotated(articles: DataFrame, tagger: Tagger, text: str = "summary") -> DataFrame:
    """(id, words, tags, entities) of each article: one tag for each word, and
    the entities that they make up.  Null and empty texts have no words."""
    spark = articles.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(tagger)

    @F.pandas_udf(TAGGED)
    def decoded(words: pd.Series, shapes: pd.Series) -> pd.DataFrame:
        tags = [model.value.tag(w, s) for w, s in zip(words, shapes)]
        return pd.DataFrame({"tags": tags, "entities": [named_entities(w, t) for w, t in zip(words, tags)]})

    rows = articles.select("id", tokens(text).alias("words"))
    found = rows.select("id", "words", decoded("words", F.transform("words", word_shape)).alias("found"))
    return found.select("id", "words", "found.tags", "found.entities")
