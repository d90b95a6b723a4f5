"""Star schema: dense-keyed dimensions, the news fact and key checks.

Dimension keys number the distinct names 1..n in ascending order, null
first, then by code point.  A global ``row_number`` would pull every name
into one task; instead the distinct names are written once, range-partitioned
(sampled boundaries), materialised so the boundaries stay fixed, sorted within
each partition, and numbered by partition offset plus position.  Only a
per-partition count table (one row per partition) is broadcast.

The fact's per-category and per-site totals are group-by counts joined back,
not windows partitioned by a low-cardinality key, so no task holds a whole
category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.session import materialize, saved


def dense_keys(values: DataFrame, name: str, key: str, partitions: int | None = None) -> DataFrame:
    """Distinct ``name`` values numbered 1..n (nulls first, then code point)
    as ``key int``; columns (key, name).  Spark chooses the number of sorted
    ranges unless ``partitions`` gives it."""
    distinct = saved(values.select(name).distinct(), "distinct-names")
    order = F.col(name).asc_nulls_first()
    ranges = [order] if partitions is None else [partitions, order]
    ranged = materialize(distinct.repartitionByRange(*ranges).sortWithinPartitions(order))
    local = ranged.select(
        name,
        F.spark_partition_id().alias("_p"),
        F.monotonically_increasing_id().alias("_m"),
    )
    sizes = local.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    offsets = sizes.select("_p", (F.sum("_c").over(Window.orderBy("_p")) - F.col("_c")).alias("_off"))
    index = F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)
    return local.join(F.broadcast(offsets), "_p").select(
        (F.col("_off") + index + 1).cast("int").alias(key), name
    )


def dim_author(curated: DataFrame, **kw) -> DataFrame:
    return dense_keys(curated, "author_name", "id_author", **kw)


def dim_site(curated: DataFrame, **kw) -> DataFrame:
    return dense_keys(curated, "news_site", "id_site", **kw)


def dim_category(curated: DataFrame, **kw) -> DataFrame:
    return dense_keys(curated, "category", "id_category", **kw)


def fact_news(
    curated: DataFrame,
    dim_author: DataFrame,
    dim_site: DataFrame,
    dim_category: DataFrame,
    totals: str = "cells",
) -> DataFrame:
    """Curated rows per (id_author, id_site, id_category).

    Rows with a null author or site are left out; names map to keys by exact
    equality.  ``totals="cells"`` makes n_category / n_site the number of
    fact rows sharing the key; ``totals="rows"`` makes them the number of
    news rows.  Rows are counted by name before the keys are looked up, so a
    busy author or site joins as a few rows.  Joins to the dimensions are left
    to AQE, which broadcasts a dimension only when its measured size is under
    the threshold.
    """
    return with_fact_totals(_keyed_counts(curated, dim_author, dim_site, dim_category, "inner"), totals)


def _keyed_counts(curated: DataFrame, authors: DataFrame, dim_site: DataFrame, dim_category: DataFrame, how: str) -> DataFrame:
    named = curated.where(F.col("author_name").isNotNull() & F.col("news_site").isNotNull())
    counts = named.groupBy("author_name", "news_site", "category").agg(F.count(F.lit(1)).alias("n"))
    keyed = (
        counts.join(authors.select("id_author", "author_name"), "author_name", how)
        .join(dim_site.select("id_site", "news_site"), "news_site")
        .join(dim_category.select("id_category", "category"), "category")
    )
    return keyed.groupBy("id_author", "id_site", "id_category").agg(F.sum("n").alias("n_news"))


def with_fact_totals(cells: DataFrame, totals: str = "cells") -> DataFrame:
    if totals == "cells":
        measure = F.count(F.lit(1))
    elif totals == "rows":
        measure = F.sum("n_news")
    else:
        raise ValueError(f"unknown totals {totals!r}")
    by_cat = cells.groupBy("id_category").agg(measure.cast("long").alias("n_category"))
    by_site = cells.groupBy("id_site").agg(measure.cast("long").alias("n_site"))
    return (
        cells.join(by_cat, "id_category")
        .join(by_site, "id_site")
        .select("id_author", "id_site", "id_category", F.col("n_news").cast("long"), "n_category", "n_site")
    )


def fact_with_author_keys(curated: DataFrame, author_keys: DataFrame, dim_site: DataFrame, dim_category: DataFrame) -> DataFrame:
    """The fact with author keys looked up in an existing author table by
    exact name; all names that it lacks share the null key."""
    return with_fact_totals(_keyed_counts(curated, author_keys, dim_site, dim_category, "left"))


def key_violations(dims: dict[str, tuple[DataFrame, str, str]], fact: DataFrame, fact_name: str = "fact") -> DataFrame:
    """Broken star keys.

    ``dims`` maps a table name to (dimension, key column, name column); the
    fact references each dimension through the same key column.  Rows are
    (kind, target, key, n): repeated keys ('dimension_key', n = rows),
    names held by several keys ('dimension_name', key = smallest, n = keys)
    and fact keys absent from their dimension ('orphan', target
    'fact.column', null keys included, n = fact rows).
    """
    parts = []
    for table, (dim, key, name) in dims.items():
        parts.append(
            dim.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
                F.lit("dimension_key").alias("kind"), F.lit(table).alias("target"),
                F.col(key).cast("int").alias("key"), "n")
        )
        parts.append(
            dim.groupBy(name).agg(F.countDistinct(key).alias("n"), F.min(key).alias("k")).where("n > 1").select(
                F.lit("dimension_name").alias("kind"), F.lit(table).alias("target"),
                F.col("k").cast("int").alias("key"), "n")
        )
        fk = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            fk.join(dim.select(key).distinct(), key, "left_anti").select(
                F.lit("orphan").alias("kind"), F.lit(f"{fact_name}.{key}").alias("target"),
                F.col(key).cast("int").alias("key"), "n")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_members(existing: DataFrame, names: DataFrame, key: str, name: str) -> DataFrame:
    """``existing`` with the names that it lacks, null included, under the keys
    after its greatest one, null first, then by code point."""
    known = existing.select(F.col(name).alias("_known"), F.lit(True).alias("_is_known"))
    fresh = names.select(name).distinct().join(known, F.col(name).eqNullSafe(F.col("_known")), "left_anti")
    top = existing.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    numbered = dense_keys(fresh, name, "_k").select((F.col("_k") + top).cast("int").alias(key), name)
    return existing.select(key, name).unionByName(numbered)


def extend_dimension(existing: DataFrame, names: DataFrame, key: str = "id_author", name: str = "author_name") -> DataFrame:
    """Keep every existing (key, name) and give names not yet present new
    keys max(key)+1, +2, ... in code-point order; ``is_new`` marks them.

    Only the new names are numbered (with :func:`dense_keys`), and the
    current maximum is a single scalar.
    """
    fresh = names.where(F.col(name).isNotNull()).select(name).distinct().join(
        existing.select(name), name, "left_anti"
    )
    top = existing.agg(F.max(key)).first()[0] or 0
    numbered = dense_keys(fresh, name, "_k")
    added = numbered.select((F.col("_k") + F.lit(int(top))).cast("int").alias(key), name, F.lit(True).alias("is_new"))
    kept = existing.select(F.col(key).cast("int").alias(key), name, F.lit(False).alias("is_new"))
    return kept.unionByName(added)
