"""Mix sources to target weights by repeating and thinning documents.

Each source gets a share of a word budget by weight, but at most ``limit``
times its own words; what a capped source leaves is shared again by weight.
A source's rate is its target over its size.  Every document of it is taken
floor(rate) times, and once more if a hash of the document falls below the
fraction, so the choice is the same on every run and on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.operators.star import dense_keys
from newsflow.session import saved

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Words of a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, source: str, weights: list[float]) -> DataFrame:
    """Weights by code point order of the sources, null last, repeating."""
    named = dense_keys(sizes.where(F.col(source).isNotNull()), source, "place")
    count = named.count()
    unnamed = sizes.where(F.col(source).isNull()).select(F.lit(count + 1).alias("place"), source)
    weight = F.array(*map(F.lit, map(float, weights)))[F.pmod(F.col("place") - 1, F.lit(len(weights)))]
    return named.unionByName(unnamed).select(source, weight.alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, source: str, budget: float, limit: float) -> DataFrame:
    """(source, source_size, target): ``budget`` times all words shared by weight."""
    weights = weights.select(F.col(source).alias("_source"), "weight")
    joined = sizes.join(weights, F.equal_null(source, "_source"), "left")
    table = saved(joined.select(source, "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), "source-weights")
    cap = F.col("source_size") * F.lit(float(limit))
    total = (table.agg(F.sum("source_size")).first()[0] or 0) * budget
    level, capped = 0.0, -1
    while True:  # words per unit of weight; it only rises, and each round caps at least one more source
        full = F.col("weight") * F.lit(level) >= cap
        n, taken, open_weight = table.agg(F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not open_weight:
            break
        level, capped = max(level, (total - (taken or 0.0)) / open_weight), n
    return table.select(source, "source_size", F.least(F.col("weight") * F.lit(level), cap).alias("target"))


def repetitions(
    docs: DataFrame, weights: list[float] | DataFrame, budget: float = 1.0, limit: float = 2.0, seed: int = 17,
    id: str = "doc_id", source: str = "source", text: str = "text",
) -> DataFrame:
    """Add to each document its ``size``, its source's ``source_size`` and
    ``target``, and how many ``copies`` of it the mix takes.

    ``weights``: a table (source, weight), or a list dealt to the sources in
    code point order.  A null source is a source of its own.  Null and empty
    texts have no words.  Sources without words have rate 0.  Rows that
    repeat an id and a text share one draw.  Columns of ``docs`` that have an
    added name are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(text))
    sizes = saved(docs.groupBy(source).agg(F.sum("size").alias("source_size")), "source-sizes")
    if isinstance(weights, list):
        weights = cyclic_weights(sizes, source, weights)
    targets = saved(source_targets(sizes, weights, source, budget, limit).withColumnRenamed(source, "_source"), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id), F.col(text)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")
    return docs.join(targets, F.equal_null(source, "_source"), "left").drop("_source").withColumn("copies", copies.cast("int"))


def mixed(docs: DataFrame, *args, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    taken = repetitions(docs, *args, **options).where("copies > 0")
    return taken.withColumn("_copy", F.explode(F.expr("sequence(1, copies)"))).select(*docs.columns)
