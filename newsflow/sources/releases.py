"""A star schema that readers see change as one.

Each load writes its tables under a release name of its own and ends with a
single row in ``star_releases``.  Readers use four fixed views, which all show
the release of the newest such row, so they move to the new tables together
and never meet half a load.  A load that stops before its last step leaves
files that no view shows; the next load takes another name and needs no repair.

``star_articles`` keeps what each article counts for in the fact, as changes by
release, so a later load can take back what a replaced version had counted.
Loads of one star must follow each other; readers can come at any time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.sources.catalog import STAR_DDL, ensure_database

ARTICLES_DDL = "id BIGINT, news_site STRING, category STRING, authors ARRAY<STRING>"


class PublishedStar:
    """The releases of one star schema in the catalog database ``database``."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark, self.database = spark, database
        ensure_database(spark, database, location)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self._name('star_releases')} (number BIGINT, release STRING) USING parquet")
        newest = f"(SELECT max_by(release, number) FROM {self._name('star_releases')})"
        for name, columns in {**STAR_DDL, "star_articles": ARTICLES_DDL}.items():
            table = name if name == "star_articles" else f"{name}_releases"
            spark.sql(f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({columns}, release STRING) USING parquet PARTITIONED BY (release)")
            if name in STAR_DDL:
                names = ", ".join(c.split()[0] for c in columns.split(", "))
                spark.sql(f"CREATE VIEW IF NOT EXISTS {self._name(name)} AS SELECT {names} FROM {self._name(table)} WHERE release = {newest}")

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def read(self, name: str) -> DataFrame:
        """What readers see under ``name``: one of the three dimensions or the fact."""
        return self.spark.table(self._name(name))

    def articles(self, ids: DataFrame) -> DataFrame:
        """What the articles in ``ids`` count for in the published fact."""
        done = self.spark.table(self._name("star_releases"))
        changes = self.spark.table(self._name("star_articles")).join(ids, "id", "left_semi").join(done, "release")
        last = changes.groupBy("id").agg(F.max_by(F.struct("news_site", "category", "authors"), "number").alias("last"))
        return last.select("id", "last.*")

    def begin(self) -> str:
        """A name for a new release."""
        return uuid.uuid4().hex

    def write(self, release: str, name: str, rows: DataFrame) -> None:
        """Store one table of a release; no reader sees it yet."""
        table = name if name == "star_articles" else f"{name}_releases"
        columns = [c for c in self.spark.table(self._name(table)).columns if c != "release"]
        rows = rows.select(*columns, F.lit(release).alias("release"))
        rows.write.mode("append").format("parquet").partitionBy("release").saveAsTable(self._name(table))

    def publish(self, release: str) -> None:
        """Show the release to readers: one row, written as one file."""
        number = self.spark.table(self._name("star_releases")).agg(F.coalesce(F.max("number"), F.lit(0)) + 1).first()[0]
        row = self.spark.createDataFrame([(number, release)], "number bigint, release string").coalesce(1)
        row.write.mode("append").format("parquet").saveAsTable(self._name("star_releases"))
