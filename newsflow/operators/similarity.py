"""Near-duplicate detection with MinHash and locality-sensitive hashing.

Documents are sets of word 3-shingles.  Plan:

1. Shingle each summary and hash the shingles (64-bit, for the exact
   Jaccard; 31-bit for the MinHash arithmetic, which then fits in a long).
2. Collapse documents with identical shingle sets to one representative, so
   a pile of exact copies costs one signature and no candidate pairs.
3. MinHash signature of ``bands * rows`` values per representative, computed
   where its row lies; bands are hashed to bucket keys.
4. Candidate pairs: an equi-join of bucket rows with id_a < id_b,
   then de-duplicated; exact Jaccard is computed for candidates only and
   filtered by the threshold.
5. Pairs among representatives expand back to member pairs, plus the pairs
   inside each group of copies (similarity 1).

With 20 bands of 5 rows, a pair at similarity 0.9 becomes a candidate with
probability > 0.9999 and one at 0.8 with 0.9997; candidates are verified
exactly, so no pair below the threshold is reported.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import let, lower_tokens
from newsflow.session import saved

PRIME = 2147483647  # 2^31 - 1


def shingles(toks: Column, k: int = 3) -> Column:
    """Distinct word k-shingles (tokens joined by one space); ``toks`` must
    be a column reference or lambda variable of lower-cased tokens."""
    n = F.size(toks)
    grams = F.transform(
        F.sequence(F.lit(0), n - k),
        lambda i: F.array_join(F.slice(toks, i + 1, k), " "),
    )
    return F.when(n >= k, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def shingle_sets(docs: DataFrame, text: str = "summary", min_shingles: int = 5) -> DataFrame:
    """(id, sh: sorted array<bigint> of shingle hashes) for documents with at
    least ``min_shingles`` distinct shingles."""
    hashed = let(
        lower_tokens(text),
        lambda toks: F.array_sort(F.array_distinct(F.transform(shingles(toks), lambda s: F.xxhash64(s)))),
    )
    return docs.select("id", hashed.alias("sh")).where(F.size("sh") >= min_shingles)


def _coefficients(n: int, seed: int) -> tuple[list[int], list[int]]:
    rng = random.Random(seed)
    return [rng.randrange(1, PRIME) for _ in range(n)], [rng.randrange(0, PRIME) for _ in range(n)]


def _groups(sets: DataFrame) -> DataFrame:
    """Map each id to the representative (smallest id) of its identical set."""
    key = F.xxhash64(F.col("sh"))
    keyed = sets.select("id", "sh", key.alias("gk"))
    reps = keyed.groupBy("gk", "sh").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    return keyed.join(reps, ["gk", "sh"]).select("id", "rep", "sh", "copies")


def signatures(reps: DataFrame, bands: int, rows: int, seed: int = 7) -> DataFrame:
    """(rep, sig array<bigint>) MinHash signatures.

    Each is computed from its own row, for many rows at a time, so neither
    shingles nor signatures are shuffled."""
    coefficients = list(zip(*_coefficients(bands * rows, seed)))

    @F.arrow_udf("array<bigint>")
    def smallest(sets: pa.Array) -> pa.Array:
        x = sets.flatten().to_numpy(zero_copy_only=False) % PRIME
        ends = np.cumsum(sets.value_lengths().to_numpy(zero_copy_only=False))
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        mins = [np.minimum.reduceat((a * x + b) % PRIME, starts) for a, b in coefficients] if len(sets) else []
        values = np.stack(mins, axis=1).ravel() if mins else np.empty(0, np.int64)
        return pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * len(coefficients), values)

    return reps.where(F.size("sh") > 0).select("rep", smallest("sh").alias("sig"))


def candidate_pairs(reps: DataFrame, bands: int = 20, rows: int = 5, seed: int = 7) -> DataFrame:
    """Distinct (id_a < id_b) representative pairs sharing a band bucket."""
    sig = signatures(reps, bands, rows, seed)
    keys = [F.xxhash64(F.lit(i), F.slice("sig", i * rows + 1, rows)) for i in range(bands)]
    buckets = sig.select("rep", F.explode(F.array(*keys)).alias("bucket"))
    left, right = (buckets.withColumnRenamed("rep", name) for name in ("id_a", "id_b"))
    return left.join(right, "bucket").where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct()


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_pairs(docs: DataFrame, threshold: float = 0.8, text: str = "summary",
                         bands: int = 20, rows: int = 5, seed: int = 7) -> DataFrame:
    """(id_a, id_b, similarity) for id_a < id_b with exact Jaccard similarity
    of their shingle sets >= ``threshold``, found through LSH candidates."""
    groups = saved(_groups(shingle_sets(docs, text)), "shingle-groups")
    reps = groups.where(F.col("id") == F.col("rep")).select("rep", "sh")
    cand = candidate_pairs(reps, bands, rows, seed)
    sa = reps.select(F.col("rep").alias("id_a"), F.col("sh").alias("sa"))
    sb = reps.select(F.col("rep").alias("id_b"), F.col("sh").alias("sb"))
    rep_pairs = (
        cand.join(sa, "id_a").join(sb, "id_b")
        .select("id_a", "id_b", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    members = groups.select("id", "rep")
    ma = members.select(F.col("rep").alias("id_a"), F.col("id").alias("x"))
    mb = members.select(F.col("rep").alias("id_b"), F.col("id").alias("y"))
    across = rep_pairs.join(ma, "id_a").join(mb, "id_b").select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity"
    )
    multi = groups.where(F.col("copies") > 1).select("id", "rep")
    within = (
        multi.alias("p").join(multi.alias("q"), "rep")
        .where(F.col("p.id") < F.col("q.id"))
        .select(F.col("p.id").alias("id_a"), F.col("q.id").alias("id_b"), F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(within)


def near_duplicate_edges(docs: DataFrame, threshold: float = 0.8, text: str = "summary",
                         bands: int = 20, rows: int = 5, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Vertices and a spanning edge set of the near-duplicate graph without
    enumerating pairs inside groups of copies: each copy links to its
    representative, and representatives link by verified similarity."""
    groups = saved(_groups(shingle_sets(docs, text)), "shingle-groups")
    reps = groups.where(F.col("id") == F.col("rep")).select("rep", "sh")
    cand = candidate_pairs(reps, bands, rows, seed)
    sa = reps.select(F.col("rep").alias("id_a"), F.col("sh").alias("sa"))
    sb = reps.select(F.col("rep").alias("id_b"), F.col("sh").alias("sb"))
    rep_edges = (
        cand.join(sa, "id_a").join(sb, "id_b")
        .where(jaccard(F.col("sa"), F.col("sb")) >= threshold)
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    )
    copy_edges = groups.where(F.col("id") != F.col("rep")).select(F.col("rep").alias("a"), F.col("id").alias("b"))
    return groups.select(F.col("id").alias("v")), rep_edges.unionByName(copy_edges)
