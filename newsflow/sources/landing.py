"""JSON Lines landing: landed article records written and read back with a
declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.sources.feed import AUTHOR, RECORD_SCHEMA

# The current-article shape as landed: record fields plus type and fetch run.
LANDED_ARTICLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.ArrayType(AUTHOR)),
    T.StructField("news_site", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("featured", T.BooleanType()),
    T.StructField("type", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Records landed by ingestion: feed fields, type tag and where they came from.
INGESTED_SCHEMA = T.StructType(
    [f for f in RECORD_SCHEMA.fields if f.name not in ("launches", "events")]
    + [
        T.StructField("type", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
)

JSON_OPTIONS = {
    # Keep null fields as explicit nulls, so a null never turns into a
    # missing key and back into something else.
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_landing(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as JSON Lines, replacing the previous landing."""
    df.write.mode(mode).options(**JSON_OPTIONS).json(path)


def read_landing(spark: SparkSession, path: str, schema: T.StructType = LANDED_ARTICLE_SCHEMA) -> DataFrame:
    """Read JSON Lines with a declared schema (no inference pass)."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns, in order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
