"""The corpus operators applied to whole tables: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm import bpe, grid_join, jaccard_join, licenses, mixing, multi_index, pii, quality, term_search, token_alignment, toxicity, url_rules, warc

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
WORD_PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def vocabulary(folder: str | None = None) -> str:
    """Path of the byte-level vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_LEVEL_VOCABULARY)


# (verdict, host, path): the longest that fits decides.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
# Weights dealt to the sources in code point order, and words to take for each word there is.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
MIX_BUDGET = 1.5
GOOD_SCORE = 0.7
TOXIC_SCORE = 0.5


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's address is blocked, by explicit rules and by rules
    mined from the addresses that those decide."""
    judged = url_rules.judged(_table(spark, tables, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How often the mix takes each document, and what its source aims at."""
    found = mixing.repetitions(_table(spark, tables, "documents").select("doc_id", "source", "text"), SOURCE_WEIGHTS, MIX_BUDGET)
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that classifiers never learn from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def quality_voters(docs: DataFrame, labels: DataFrame) -> quality.Voters:
    return quality.fit(docs, labels.where(~is_held_out()))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of each document, learnt from labels outside the held-out part."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_voters(docs, _table(spark, tables, "labels")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def page_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence of each page: its own statement, or that of the nearest
    directory of its site with a page titled as a licence."""
    pages = _table(spark, tables, "pages")
    title = F.regexp_extract("html", r"(?is)<title[^>]*>([^<]*)", 1)
    files = pages.select(
        "page_id", F.concat(url_rules.host("url"), url_rules.path("url")).alias("path"),
        F.split("html", r"<[^>]*>").alias("passages"), F.coalesce(title.rlike("(?i)licen[cs]e"), F.lit(False)).alias("notice"),
    )
    return licenses.licensed(files).select("page_id", "path", "license", "license_from")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: counts and digest of the fixed forms,
    and all spans, those that contexts reveal included."""
    return pii.report(_table(spark, tables, "documents"))


def archive_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC archives and read what they hold."""
    pages = _table(spark, tables, "pages")
    folder = warc.archive_folder(spark)
    warc.write(pages, folder)
    kind = pages.schema["page_id"].dataType
    return warc.read(spark, folder).select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )


def vector_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate embeddings of equal label, by a cosine of 0.98."""
    return grid_join.near_duplicate_vectors(_table(spark, tables, "embeddings"))


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = _table(spark, tables, "embeddings")
    return multi_index.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of each document's tokens and of the text they
    decode to, to verify a tokenized corpus without storing it twice."""
    tokens = bpe.encode(_table(spark, tables, "documents").select("doc_id", "text"), vocabulary())
    return bpe.decode(tokens.drop("text"), vocabulary()).select(
        "doc_id",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def shingle_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class of each document: texts connected by links of 0.75
    Jaccard similarity over five-word shingles."""
    return jaccard_join.near_duplicate_classes(_table(spark, tables, "documents"))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see where a
    corpus holds what a benchmark asks."""
    return term_search.ranked(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def is_toxicity_test(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents that the toxicity classifier never learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each document, learnt from labels outside the held-out part."""
    docs, labels = _table(spark, tables, "documents").select("doc_id", "text"), _table(spark, tables, "labels")
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(~is_toxicity_test())))
    return scored.select("doc_id", is_toxicity_test().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def token_alignment_measures(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer line up in each
    document, to judge whether a model can move from one to the other."""
    pieces = os.path.join(os.path.dirname(vocabulary()), WORD_PIECES)
    return token_alignment.aligned(_table(spark, tables, "documents"), vocabulary(), pieces)
