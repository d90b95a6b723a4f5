"""Analytics over the enriched text: entity and keyword trends,
co-occurrence, TF-IDF and label changes between versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.text import is_blank_text, lower_tokens, tokens
from newsflow.functions.times import month_start, parse_instant
from newsflow.operators.current import ROW_KEY, FEED_ORDER
from newsflow.operators.dictionaries import compile_gazetteer, compile_lexicon
from newsflow.operators.entities import KEYWORD_TAGS, keyword_tokens, spans_column
from newsflow.operators.topics import with_topic
from newsflow.session import saved


def unordered_pairs(values: Column) -> Column:
    """All pairs (a, b) with a < b of the distinct non-null values of an
    array, as array<struct<a, b>>.  Used per article, where the array is
    bounded by the article itself."""
    v = F.array_sort(F.array_distinct(F.filter(values, lambda x: x.isNotNull())))
    n = F.size(v)
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.transform(
                F.filter(F.sequence(F.lit(0), n - 1), lambda j: j > i),
                lambda j: F.struct(v[i].alias("a"), v[j].alias("b")),
            ),
        )
    )
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<struct<a:string,b:string>>"))


def with_entity_texts(current: DataFrame, gazetteer: DataFrame, labels=("ORG", "PERSON", "LOC")) -> DataFrame:
    phrases = [p for p in compile_gazetteer(gazetteer)]
    spans = current.select("id", "published_at", tokens("summary").alias("_t")).select(
        "id", "published_at", spans_column(F.col("_t"), phrases).alias("spans")
    )
    texts = F.transform(F.filter("spans", lambda s: s["label"].isin(*labels)), lambda s: s["text"])
    return spans.withColumn("entities", F.array_distinct(texts))


def top_entities_monthly(current: DataFrame, gazetteer: DataFrame, top: int = 5) -> DataFrame:
    """Per calendar month, organisations ranked by distinct articles
    mentioning them; rank ties share a rank, so a month may keep more than
    ``top`` rows."""
    ents = with_entity_texts(current, gazetteer, ("ORG",))
    rows = ents.select(
        "id", month_start(parse_instant("published_at")).alias("month"), F.explode("entities").alias("entity")
    ).where(F.col("month").isNotNull())
    counts = rows.groupBy("month", "entity").agg(F.countDistinct("id").alias("n"))
    w = Window.partitionBy("month").orderBy(F.desc("n"))
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


def entity_cooccurrence(current: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Unordered pairs of distinct entity texts (ORG, PERSON, LOC) named in
    the same article, with the number of such articles."""
    ents = with_entity_texts(current, gazetteer)
    pairs = ents.select("id", F.explode(unordered_pairs(F.col("entities"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("entity_a"), F.col("p.b").alias("entity_b")).agg(
        F.count(F.lit(1)).alias("n")
    )


def keyword_trend_monthly(current: DataFrame, lexicon: DataFrame, tags=KEYWORD_TAGS) -> DataFrame:
    """Distinct current articles per calendar month and lower-cased keyword."""
    words = compile_lexicon(lexicon, tags)
    kws = F.array_distinct(F.transform(keyword_tokens(tokens("summary"), words), lambda t: F.lower(t)))
    rows = current.select(
        "id", month_start(parse_instant("published_at")).alias("month"), F.explode(kws).alias("keyword")
    ).where(F.col("month").isNotNull())
    return rows.groupBy("month", "keyword").agg(F.countDistinct("id").alias("n"))


def keyword_occurrences(current: DataFrame, lexicon: DataFrame, tags=KEYWORD_TAGS) -> DataFrame:
    """Every occurrence of a lower-cased keyword token in current summaries."""
    words = compile_lexicon(lexicon, tags)
    kws = F.transform(keyword_tokens(tokens("summary"), words), lambda t: F.lower(t))
    return current.select(F.explode(kws).alias("keyword"))


def keyword_tfidf(current: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` terms of each summary by tf * ln(N / df), ties by term.

    N is a single scalar count (of documents that are saved once and reused); document frequencies are a group-by on the term joined back
    (AQE splits a hot term's partition if it is skewed).
    """
    docs = current.where(~is_blank_text(F.col("summary"))).select("id", "summary")
    docs = saved(docs, "summaries")
    n_docs = docs.count()
    terms = docs.select("id", F.explode(lower_tokens("summary")).alias("term"))
    tf = terms.groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weighted = tf.join(df, "term").select(
        "id", "term", (F.col("tf") * F.log(F.lit(float(max(n_docs, 1))) / F.col("df"))).alias("weight")
    )
    w = Window.partitionBy("id").orderBy(F.desc("weight"), F.asc("term"))
    return (
        weighted.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("id", "rank", "term", "weight")
    )


def topic_label_changes(articles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Ids whose first and last delivered versions (distinct stored rows in
    feed order) get different topic labels."""
    rows = articles.dropDuplicates(ROW_KEY).select("id", *FEED_ORDER, "summary")
    labelled = with_topic(rows, taxonomy)
    key = F.struct(*[F.col(c) for c in FEED_ORDER], F.col("category"))
    per_id = labelled.groupBy("id").agg(
        F.min(key)["category"].alias("first_category"),
        F.max(key)["category"].alias("last_category"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return per_id.where(F.col("first_category") != F.col("last_category"))


def coauthor_pairs(current: DataFrame) -> DataFrame:
    """Unordered pairs of distinct author names (non-null, non-empty, as
    stored) signing the same current article, with the number of articles."""
    names = F.filter(F.transform("authors", lambda a: a["name"]), lambda x: x.isNotNull() & (x != ""))
    pairs = current.select("id", F.explode(unordered_pairs(names)).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("author_a"), F.col("p.b").alias("author_b")).agg(
        F.count(F.lit(1)).alias("n")
    )


def author_vertices(current: DataFrame) -> DataFrame:
    """Distinct non-null, non-empty author names of current articles."""
    names = current.select(F.explode("authors").alias("a")).select(F.col("a.name").alias("author_name"))
    return names.where(F.col("author_name").isNotNull() & (F.col("author_name") != "")).distinct()
