"""Keyed merges into a Parquet table: upserts without a table format.

A merge appends the best versions among its updates; reading keeps, for every
key, the best version of all that were appended (greatest or smallest under
the merge's order).  An append is one atomic commit, so a stop leaves the
table as it was and the merge can simply run again: the rule makes merges
idempotent and independent of the order in which batches arrive.  A merge
costs as much as its updates, whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def best_versions(rows: DataFrame, key: list[str], order: list[str], keep: str = "max") -> DataFrame:
    """One row per key: the greatest (``keep="max"``) or smallest version
    under ``order``."""
    cols = [F.col(c).desc() if keep == "max" else F.col(c).asc() for c in order]
    w = Window.partitionBy(*key).orderBy(*cols)
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def merge(path: str, updates: DataFrame, key: list[str], order: list[str], keep: str = "max") -> None:
    """Merge ``updates`` into the table at ``path`` by ``key``; an empty
    update of a new table creates it without rows."""
    fresh = best_versions(updates, key, order, keep)
    rule = {"_key": F.struct(*key), "_order": F.struct(*order), "_keep": F.lit(keep)}
    fresh.withColumns(rule).write.mode("append").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The best version of every key."""
    rows = spark.read.parquet(path)
    row = F.struct(*[c for c in rows.columns if c not in ("_key", "_order", "_keep")])
    best = F.when(F.first("_keep") == "max", F.max_by(row, "_order")).otherwise(F.min_by(row, "_order"))
    return rows.groupBy("_key").agg(best.alias("row")).select("row.*")
