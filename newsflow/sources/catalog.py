"""Star-schema tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAR_TABLES = ("dim_author", "dim_site", "dim_category", "fact_news")


# Declared star schema: three dimensions keyed by a dense integer and the
# news fact referencing them.  Catalog tables are plain Parquet: the built-in
# catalog records no key constraints, so keys are checked by
# ``operators.star.key_violations`` after each load.
STAR_DDL = {
    "dim_author": "id_author INT, author_name STRING",
    "dim_site": "id_site INT, news_site STRING",
    "dim_category": "id_category INT, category STRING",
    "fact_news": "id_author INT, id_site INT, id_category INT, n_news BIGINT, n_category BIGINT, n_site BIGINT",
}


def create_star(spark: SparkSession, database: str) -> None:
    """Declare the four star tables if they do not exist yet."""
    for name, columns in STAR_DDL.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet")


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def save_table(df: DataFrame, database: str, name: str, mode: str = "overwrite") -> None:
    """Save ``df`` as a catalog table (Parquet)."""
    df.write.mode(mode).format("parquet").saveAsTable(f"`{database}`.`{name}`")


def read_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"`{database}`.`{name}`")


def save_star(tables: dict[str, DataFrame], database: str, fact_mode: str = "overwrite") -> None:
    """Overwrite the three dimensions, then write the fact (last, so its
    keys always refer to dimensions already stored)."""
    for name in ("dim_author", "dim_site", "dim_category"):
        save_table(tables[name], database, name)
    save_table(tables["fact_news"], database, "fact_news", mode=fact_mode)


def read_star(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, database, name) for name in STAR_TABLES}
