"""From raw documents to training tokens.

Each stage works on all that the stage before it kept; its result is written
as Parquet and read again, so a stage that fails can be run anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm import bpe, jaccard_join, mixing, pii, quality
from newsflow.llm.queries import GOOD_SCORE, MIX_BUDGET, SOURCE_WEIGHTS, quality_voters, vocabulary
from newsflow.session import saved, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return quality.score(docs, quality_voters(docs, labels), name="_score").where(F.col("_score") >= GOOD_SCORE).drop("_score")


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class.

    Ids may repeat or be null (a null comes last), so rows are told apart by
    numbers, which are saved because Spark may number the rows anew otherwise.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    classes = jaccard_join.near_duplicate_classes(rows, id="_row").join(rows.select("_row", "doc_id"), "_row")
    first = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_row")
    return rows.join(classes.groupBy("component_id").agg(first).select("_row"), "_row", "left_semi").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.masked(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat and thin documents until sources have their weights."""
    return mixing.mixed(docs, SOURCE_WEIGHTS, MIX_BUDGET)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Packed token ids of each document taken."""
    tokens = bpe.encode(docs, vocabulary())
    return tokens.select("doc_id", "source", "lang", (F.length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_copy),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = spark.read.parquet(f"{tables}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
