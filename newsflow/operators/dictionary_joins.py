"""Dictionaries of any size, joined to the texts.

Small dictionaries are compiled into expressions (see ``dictionaries``).  These
joins give the same answers for dictionaries too large for that:

* Phrases: every run of tokens as long as some phrase is looked up by a hash
  join, and each text then keeps the leftmost-longest of the overlapping hits.
* Keywords inside tokens: an inverted index of character trigrams over the
  distinct tokens.  A keyword looks only at tokens that hold its rarest
  trigram, so no pair of token and keyword is tried without need.

Texts are told apart by a unique ``id``.  Spark picks the join by measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import lower_tokens, tokens

GRAM = 3
NO_PRIORITY = 1 << 30


def _runs(toks: Column, sizes: list[int]) -> Column:
    """array<struct<start, n, run>>: all runs of these numbers of tokens, each
    joined by spaces, which no token holds."""

    def of_size(n: int) -> Column:
        starts = F.when(F.size(toks) >= n, F.sequence(F.lit(0), F.size(toks) - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(n).alias("n"), F.array_join(F.slice(toks, i + 1, n), " ").alias("run")))

    return F.flatten(F.array(*map(of_size, sizes)))


def _hits(texts: DataFrame, entries: DataFrame, toks: Column, id: str) -> DataFrame:
    """Rows (id, start, n, and the columns of ``entries``) where an entry's tokens stand in a text."""
    entries = entries.withColumns({"n": F.size("toks"), "run": F.array_join("toks", " ")}).drop("toks").where("n > 0")
    sizes = sorted(row.n for row in entries.select("n").distinct().collect())  # at most the length of the longest entry
    if not sizes:
        sizes = [1]
    runs = texts.select(id, toks.alias("toks")).select(id, F.inline(_runs(F.col("toks"), sizes)))
    return runs.join(entries, ["n", "run"]).drop("run")


def phrase_spans(texts: DataFrame, gazetteer: DataFrame, text: str = "summary", id: str = "id") -> DataFrame:
    """(id, spans) of the texts with at least one phrase: the same spans as
    ``entities.spans_column`` finds with a compiled gazetteer."""
    phrases = gazetteer.where("phrase IS NOT NULL AND label IS NOT NULL").select("phrase", "label", tokens("phrase").alias("toks"))
    hits = _hits(texts, phrases, tokens(text), id)
    found = hits.groupBy(id).agg(F.array_sort(F.collect_list(F.struct("start", (-F.col("n")).alias("longest"), "phrase", "label"))).alias("hits"))
    none = F.array().cast("array<struct<start:int,text:string,label:string>>")

    def take(kept: Column, hit: Column) -> Column:
        span = F.struct(hit["start"].alias("start"), hit["phrase"].alias("text"), hit["label"].alias("label"))
        taken = F.struct((hit["start"] - hit["longest"]).alias("free"), F.array_append(kept["spans"], span).alias("spans"))
        return F.when(hit["start"] >= kept["free"], taken).otherwise(kept)

    start = F.struct(F.lit(0).alias("free"), none.alias("spans"))
    return found.select(id, F.aggregate("hits", start, take, lambda kept: kept["spans"]).alias("spans"))


def lexicon_words(texts: DataFrame, lexicon: DataFrame, tags: tuple[str, ...], text: str = "summary", id: str = "id") -> DataFrame:
    """(id, words): the distinct tokens, as written, that the lexicon has with one of ``tags``."""
    wanted = lexicon.where(F.col("tag").isin(list(tags))).select(F.lower("word").alias("lower")).distinct()
    toks = texts.select(id, F.explode(F.array_distinct(tokens(text))).alias("word")).withColumn("lower", F.lower("word"))
    return toks.join(wanted, "lower").groupBy(id).agg(F.collect_set("word").alias("words"))


def _grams(word: str, size: Column) -> Column:
    """Distinct parts of ``word`` that have ``size`` characters."""
    starts = F.when(F.length(word) >= size, F.sequence(F.lit(1), F.length(word) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(word), i, size)))


def words_with_keywords(words: DataFrame, keywords: DataFrame) -> DataFrame:
    """Pairs (word, keyword) of which the keyword is part of the word.

    Both inputs hold distinct non-null values; empty keywords match nothing.
    """
    keywords = keywords.where("keyword <> ''")
    sizes = F.array(*[F.lit(n) for n in range(1, GRAM + 1)])
    index = words.select("word", F.explode(F.flatten(F.transform(sizes, lambda n: _grams("word", n)))).alias("gram"))
    wanted = keywords.select("keyword", F.explode(_grams("keyword", F.least(F.length("keyword"), F.lit(GRAM)))).alias("gram"))
    common = index.join(wanted.select("gram").distinct(), "gram", "left_semi").groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    rarest = wanted.join(common, "gram", "left").groupBy("keyword").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "gram"))["gram"].alias("gram"))
    return index.join(rarest, "gram").where(F.col("word").contains(F.col("keyword"))).select("word", "keyword")


def keyword_scores(texts: DataFrame, taxonomy: DataFrame, text: str = "summary", id: str = "id", phrases: bool = False) -> DataFrame:
    """(id, category, score) of the categories with a hit, by the rules of
    ``topics.topic_scores`` in token mode, or in phrase mode with ``phrases``."""
    keywords = taxonomy.where("category IS NOT NULL").select("category", F.lower("keyword").alias("keyword")).dropna().distinct()
    if phrases:
        hits = _hits(texts, keywords.select("category", F.transform(tokens("keyword"), F.lower).alias("toks"), "keyword"), lower_tokens(text), id)
        return hits.groupBy(id, "category").agg(F.count(F.lit(1)).alias("score"))
    counts = texts.select(id, F.explode(lower_tokens(text)).alias("word")).groupBy(id, "word").agg(F.count(F.lit(1)).alias("n"))
    pairs = words_with_keywords(counts.select("word").distinct(), keywords.where(r"NOT keyword RLIKE '(?U)\\s'").select("keyword").distinct())
    per_word = pairs.join(keywords, "keyword").groupBy("word", "category").agg(F.count(F.lit(1)).alias("keywords"))
    return counts.join(per_word, "word").groupBy(id, "category").agg(F.sum(F.col("n") * F.col("keywords")).alias("score"))


def best_categories(scores: DataFrame, taxonomy: DataFrame, id: str = "id") -> tuple[DataFrame, str | None]:
    """(id, category) with the best score, ties to the smallest priority, and
    the category of texts without a hit."""
    priority = F.coalesce(F.min("priority"), F.lit(NO_PRIORITY))
    categories = taxonomy.where("category IS NOT NULL AND keyword IS NOT NULL").groupBy("category").agg((-priority).alias("order"))
    first = categories.agg(F.max(F.struct("order", "category"))["category"]).first()[0]
    ranked = scores.join(categories, "category").groupBy(id).agg(F.max(F.struct("score", "order", "category"))["category"].alias("category"))
    return ranked, first
