"""Toxicity by gradient-boosted trees over a few dense features.

A lexicon is learnt from labelled texts: words and word beginnings that are more
frequent in toxic texts than chance explains, in two tiers by how clear that
is.  A text is then described by how densely it uses them, how near they stand
to words that address the reader, how many are disguised by digits, signs or
spaces between letters, and by its rates of capitals, punctuation and disguised
words.  Boosted trees turn these features into a score, and an isotonic
regression on texts that the trees have not seen turns the score into a
probability.

A labelled text that helped to learn the lexicon is described by what the
lexicon would be without it.  Otherwise rare words of toxic texts, which say
nothing about other texts, would look telling to the trees.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.session import saved, ship_package

WORD = re.compile(r"[^\W\d_]+")
# Signs that are written for letters.
LOOKALIKES = str.maketrans("013457@$!|+", "oieastasiit")
NOT_LETTER = re.compile(r"[\W\d_]+")
EDGES = ".,;:!?\"'()[]{}<>#$%&*|/-–—…«»„“”¿¡"
CAPITALS = string.ascii_uppercase.encode()
SPELLED_OUT = 4  # single letters in a row that count as one word
# Words that address the reader, in English, German, French, Spanish, Italian and Portuguese.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch ihr toi tu te ton ta tes vous votre vos ti tú tus usted ustedes vosotros voi tuo tua você vocês seu sua".split()
)
NEAR = 4  # words
BEGINNINGS = range(4, 8)  # letters
# Evidence (a log-likelihood ratio) from which a term belongs to the second and first tier.
TIERS = (4.0, 9.0)


def word_terms(word: str) -> Iterator[str]:
    """A word's entries in the lexicon: itself and its beginnings (with '*')."""
    yield word
    for size in BEGINNINGS:
        if len(word) > size:
            yield word[:size] + "*"


def disguised_words(text: str) -> list[str]:
    """Words written with digits, signs or spaces among the letters, restored
    by reading the signs as letters and by leaving them out."""
    words = text.split()
    mixed = {core for w in words if not w.isalpha() and (core := w.strip(EDGES)) and not core.isalpha() and not core.isdecimal()}
    found = [form for w in mixed for form in {NOT_LETTER.sub("", w.translate(LOOKALIKES)), NOT_LETTER.sub("", w)} if form]
    sizes = list(map(len, words))
    if sizes.count(1) >= SPELLED_OUT:
        for single, row in itertools.groupby((w.strip(EDGES) for w in words), lambda w: len(w) == 1):
            if single and len(letters := "".join(row)) >= SPELLED_OUT:
                found.append(letters)
    return found


def text_terms(text: str) -> set[str]:
    return {term for word in set(WORD.findall(text.lower())) for term in word_terms(word)}


@dataclass
class Lexicon:
    """Terms with the numbers of toxic and other labelled texts that hold them."""

    counts: dict[str, tuple[int, int]]
    toxic_share: float

    @functools.cached_property
    def tiers(self) -> dict[str, int]:
        return {term: self.term_tier(*counts) for term, counts in self.counts.items()}

    def term_tier(self, toxic: int, others: int) -> int:
        return sum(evidence(toxic, others, self.toxic_share) >= least for least in TIERS)

    def tier(self, word: str, label: float | None = None) -> int:
        """2 for clear evidence that the word is toxic, 1 for some, 0 for none,
        leaving out one text that holds it and has this label."""
        known = self.tiers
        best = known.get(word, 0)
        if len(word) > BEGINNINGS.start and word[: BEGINNINGS.start] in self.starts:
            best = max(known.get(term, 0) for term in word_terms(word))
        if best and label is not None:
            left = [self.counts[term] for term in word_terms(word) if term in known]
            best = max(self.term_tier(toxic - (label > 0), others - (label <= 0)) for toxic, others in left)
        return best

    @functools.cached_property
    def starts(self) -> set[str]:
        """How the words begin of which a beginning is in the lexicon."""
        return {term[: BEGINNINGS.start] for term in self.counts if term.endswith("*")}


def evidence(toxic: int, others: int, share: float) -> float:
    """How much better a term's toxic texts are explained by a rate of its own
    than by the share of toxic texts (0 if they are no more than expected)."""
    expected = (toxic + others) * share
    return toxic * math.log(toxic / expected) - toxic + expected if toxic > expected else 0.0


def features(text: str, lexicon: Lexicon, label: float | None = None) -> list[float]:
    """The dense features of a whole text; an empty text has only zeros.  The
    label is given for texts that the lexicon was learnt from."""
    lower, data = text.lower(), text.encode()
    words = WORD.findall(lower)
    counts = Counter(words)
    tiers = {w: tier for w in counts if (tier := lexicon.tier(w, label))}
    at = [i for i, w in enumerate(words) if tiers.get(w) == 2] if tiers else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in at)
    mixed = disguised_words(lower)
    disguised = sum(lexicon.tier(w, label) == 2 for w in mixed)
    clear, some = (sum(counts[w] for w, tier in tiers.items() if tier == wanted) for wanted in (2, 1))
    n_words, n_chars, letters = max(1, len(words)), max(1, len(text)), sum(map(len, words))
    spaces = text.count(" ") + text.count("\n")
    return [
        clear / n_words, some / n_words, float(min(clear + disguised, 10)), near / n_words, disguised / n_words, len(mixed) / n_words,
        (len(data) - len(data.translate(None, CAPITALS))) / n_chars, text.count("!") / n_chars, max(0, len(text) - letters - spaces) / n_chars,
    ]


@dataclass
class Classifier:
    """The lexicon and the fitted stages; without stages, one score for all."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    isotonic: IsotonicRegressionModel | None
    share: float


def labelled_texts(docs: DataFrame, labels: DataFrame, id: str, text: str, label: str, sample: int) -> DataFrame:
    """At most ``sample`` labelled rows by a hash of their id, each text once:
    (text, label, part), where part deals the texts to ten parts."""
    chosen = labels.where(F.col(id).isNotNull() & F.col(label).isNotNull()).select(F.col(id).alias("_id"), F.col(label).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(sample)
    rows = docs.select(F.col(id).alias("_id"), F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(chosen), "_id")
    return rows.groupBy("text").agg(F.max("label").alias("label")).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(10)))


def learnt_lexicon(texts: DataFrame, share: float, size: int) -> Lexicon:
    """The ``size`` terms with the most evidence, from labelled texts."""

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            toxic, others = Counter(), Counter()
            for text, label in zip(rows["text"], rows["label"]):
                (toxic if label > 0 else others).update(text_terms(text))
            found = list(toxic.keys() | others.keys())
            yield pd.DataFrame({"term": found, "toxic": [toxic[t] for t in found], "others": [others[t] for t in found]})

    counted = texts.select("text", "label").mapInPandas(terms, "term string, toxic long, others long")
    counted = counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others"))
    expected = (F.col("toxic") + F.col("others")) * F.lit(share)
    counted = counted.where(F.col("toxic") > expected).withColumn("evidence", F.col("toxic") * F.log(F.col("toxic") / expected) - F.col("toxic") + expected)
    telling = counted.where(F.col("evidence") >= TIERS[0]).orderBy(F.col("evidence").desc(), "term").limit(size)
    return Lexicon({row.term: (row.toxic, row.others) for row in telling.collect()}, share)


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 20_000, lexicon_size: int = 20_000) -> Classifier:
    """Learn from at most ``sample`` labelled rows, chosen by a hash of their id.

    Rows without an id or a label are left out, and copies of a text count
    once, as toxic if one of them is.  Seven tenths of the texts grow the
    trees, the others calibrate them.  If the labels do not show both classes,
    every text gets the share of toxic ones (0 without labels).
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = saved(labelled_texts(docs, labels, id, text, label, sample), "labelled-texts")
    grows = F.col("part") < 7
    shares = texts.groupBy(grows.alias("grows")).agg(F.avg("label").alias("share")).collect()
    share = texts.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    if len(shares) < 2 or any(row.share in (0, 1) for row in shares):
        return Classifier(Lexicon({}, share), None, None, share)
    lexicon = learnt_lexicon(texts, share, lexicon_size)
    rows = texts.select("label", "part", _features(spark, lexicon)("text", "label").alias("features"))
    rows = saved(rows.coalesce(2), "toxicity-features").withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, seed=7).fit(rows.where(grows))
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(_raw_scores(trees, rows.where(~grows)))
    return Classifier(lexicon, trees, isotonic, share)


def _features(spark: SparkSession, lexicon: Lexicon) -> Callable[..., Column]:
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series, labels: pd.Series) -> pd.Series:
        own = (None if label != label else label for label in labels)
        return pd.Series([features(text, shared.value, label) for text, label in zip(texts, own)], dtype=object)

    return described


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])


def score(docs: DataFrame, classifier: Classifier, text: str = "text", name: str = "score") -> DataFrame:
    """Add the toxicity of each whole text, from 0 to 1 (null counts as empty).

    Other columns pass through, whatever their names; one that is called
    ``name`` is replaced.
    """
    if classifier.trees is None:
        return docs.withColumn(name, F.lit(float(classifier.share)))
    ship_package(docs.sparkSession)
    described = _features(docs.sparkSession, classifier.lexicon)(F.coalesce(F.col(text), F.lit("")), F.lit(None).cast("double"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), array_to_vector(described).alias("features"))
    found = classifier.isotonic.transform(_raw_scores(classifier.trees, rows))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != name]
    return found.select(*kept, F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias(name))
