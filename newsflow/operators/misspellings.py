"""Names that differ by one or two characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import collapse_spaces
from newsflow.operators.quality import nfc
from newsflow.session import saved, ship_package

MAX_DISTANCE = 2


def _part(length: Column, number: int) -> tuple[Column, Column]:
    """Start (from 1) and size of one of the parts that names of a length are cut into."""
    parts = MAX_DISTANCE + 1
    start, stop = (F.floor(length * n / parts).cast("int") for n in (number, number + 1))
    return start + 1, stop - start


def close_names(names: DataFrame) -> DataFrame:
    """(name_a, name_b, distance) of all pairs at most two edits apart, where
    ``names`` holds distinct non-null values in ``name``; name_a comes first by
    code point.

    The shorter name of a pair is cut into three parts.  Two edits leave at
    least one part as it is, and it stands in the longer name at most two places
    away.  So names meet only on equal parts, never all against all.
    """
    size = F.length("name")
    cut, placed = [], []
    for number in range(MAX_DISTANCE + 1):
        start, length = _part(size, number)
        cut.append(F.struct(size.alias("size"), F.lit(number).alias("number"), F.substring(F.col("name"), start, length).alias("part")))
        for shorter in range(MAX_DISTANCE + 1):
            other = size - shorter
            start, length = _part(other, number)
            for shift in range(-MAX_DISTANCE, MAX_DISTANCE + 1):
                fits = (other > 0) & (start + shift >= 1) & (start + shift + length <= size + 1)
                part = F.struct(other.alias("size"), F.lit(number).alias("number"), F.substring(F.col("name"), start + shift, length).alias("part"))
                placed.append(F.when(fits, part))
    shorter = names.select(F.col("name").alias("short"), F.inline(F.array(*cut)))
    longer = names.select(F.col("name").alias("long"), F.explode(F.array_distinct(F.array_compact(F.array(*placed)))).alias("p")).select("long", "p.*")
    pairs = shorter.join(longer, ["size", "number", "part"]).where("short <> long")
    distance = F.levenshtein("short", "long", MAX_DISTANCE)
    ordered = pairs.select(F.least("short", "long").alias("name_a"), F.greatest("short", "long").alias("name_b"), distance.alias("distance"))
    return ordered.where("distance > 0").distinct()


def author_misspellings(articles: DataFrame) -> DataFrame:
    """Pairs of author names that differ by one or two characters, each with its
    number of author entries, to find misspelt ones.  Case, spacing and Unicode
    form make no difference."""
    ship_package(articles.sparkSession)
    entries = articles.select(F.explode("authors.name").alias("written")).dropna().groupBy("written").agg(F.count(F.lit(1)).alias("n"))
    names = entries.groupBy(collapse_spaces(nfc("written")).alias("name")).agg(F.sum("n").alias("n")).where("name <> ''")
    names = saved(names, "author-names")
    pairs = close_names(names.select("name"))
    for side in ("a", "b"):
        pairs = pairs.join(names.select(F.col("name").alias(f"name_{side}"), F.col("n").alias(f"n_{side}")), f"name_{side}")
    return pairs.select("name_a", "name_b", "distance", "n_a", "n_b")
