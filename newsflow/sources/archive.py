"""The year-partitioned Parquet archive of curated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.times import parse_instant, strict_instant


def archive_rows(curated: DataFrame, strict: bool = False) -> DataFrame:
    """Curated rows with published_at parsed to a UTC instant and its UTC
    year added; unparsable values give null (or fail when ``strict``)."""
    parse = strict_instant if strict else parse_instant
    cols = [parse("published_at").alias("published_at") if c == "published_at" else F.col(c) for c in curated.columns]
    out = curated.select(*cols)
    return out.withColumn("year", F.year("published_at").cast("int"))


def write_archive(rows: DataFrame, path: str, dynamic: bool = False) -> None:
    """Write archive rows partitioned by year (null year in its own
    partition).

    By default the whole archive is replaced, so years absent from the batch
    disappear; with ``dynamic`` only the years present in the batch are
    replaced and the others are left untouched.
    """
    writer = rows.write.mode("overwrite").partitionBy("year")
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """One publication year; the filter on the partition column prunes the
    scan to that year's folder."""
    return read_archive(spark, path).where(F.col("year") == F.lit(int(year)))
