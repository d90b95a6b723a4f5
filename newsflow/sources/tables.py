"""Load the project's tables from a folder of Parquet files.

Each table lives at ``<base>/<name>.parquet``.  Reads are lazy, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from newsflow.session import configure

TABLES = (
    "articles",
    "feed_pages",
    "editor_labels",
    "taxonomy",
    "gazetteer",
    "lexicon",
    "author_keys",
)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; the session is pinned to UTC first."""
    configure(spark)
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).articles`` reads articles.parquet."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.base, name)
