"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into halves, and each half is quantised to the nearest of a
few centroids, so a pair of centroids is a cell of the index.  A query walks
the cells in the order of its summed distance to both centroids, kept in a
heap, until the cells walked hold a set share of all entries.  The entries of
those cells are reranked with exact inner products.

Cells with the same first centroid form a shard; shards are cut into pieces of
bounded size, and queries meet them in blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.vectors import filled, longest, matrix, sample, usable
from newsflow.session import saved, ship_package


def centroids(vectors: np.ndarray, count: int, rounds: int = 25) -> np.ndarray:
    """Lloyd's algorithm from evenly spaced rows; the same result every time."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)]
    for _ in range(rounds):
        own = nearest(vectors, centres)
        centres = np.stack([vectors[own == i].mean(0) if (own == i).any() else c for i, c in enumerate(centres)])
    return centres


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * vectors @ centres.T).argmin(1)


def walk(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """Cells by the sum of two distances, until they hold ``wanted`` entries."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, walked, held = [(first[rows[0]] + second[columns[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]), int(columns[j])
        if sizes[cell]:
            walked.append(cell)
            held += sizes[cell]
        for n in ((i + 1, j), (i, j + 1)):
            if n not in seen and n[0] < len(rows) and n[1] < len(columns):
                seen.add(n)
                heapq.heappush(heap, (first[rows[n[0]]] + second[columns[n[1]]], *n))
    return walked


def nearest_neighbours(
    entries: DataFrame, queries: DataFrame, id: str = "vec_id", vector: str = "embedding", k: int = 20,
    cells: int = 16, share: float = 0.7, fit_rows: int = 10000, piece: int = 8192, block: int = 2048,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` entries of largest inner product
    found for each query, its own id left out, ties to the smaller id.

    Null, zero and non-finite vectors take no part, as entries or as queries.
    Shorter vectors count as filled up with zeros.
    Centroids are fitted on at most ``fit_rows`` entries; every entry is
    indexed.  A query with no more than ``k`` entries to find gets them all.
    """
    ship_package(entries.sparkSession)
    rows = usable(entries.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector")), "vector")
    asked = usable(queries.select(F.col(id).alias("query"), F.col(vector).cast("array<double>").alias("vector")), "vector")
    length = max(longest(rows, "vector"), longest(asked, "vector"))
    rows, asked = filled(rows, "vector", length), filled(asked, "vector", length)
    result = f"query_id long, rank int, {id} long, score double"
    fitted = sample(rows, "id", "vector", fit_rows)
    if not len(fitted):
        return entries.sparkSession.createDataFrame([], result)
    half = fitted.shape[1] // 2
    one, two = centroids(fitted[:, :half], cells), centroids(fitted[:, half:], cells)

    def celled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                v = matrix(batch["vector"])
                yield batch.assign(i=nearest(v[:, :half], one), j=nearest(v[:, half:], two))

    index = saved(rows.mapInPandas(celled, "id long, vector array<double>, i int, j int"), "multi-index")
    sizes = np.zeros((len(one), len(two)), np.int64)
    for i, j, n in index.groupBy("i", "j").count().collect():  # cells squared at most
        sizes[i, j] = n
    pieces = np.maximum(1, -(-sizes.sum(1) // piece))
    wanted = max(share * sizes.sum(), k + 1)
    blocks = max(1, -(-asked.count() // block))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                v = np.asarray(row.vector)
                shards: dict[int, list[int]] = {}
                for i, j in walk(-(one @ v[:half]), -(two @ v[half:]), sizes, wanted):
                    shards.setdefault(i, []).append(j)
                found += [(row.query, row.vector, i, js, p) for i, js in shards.items() for p in range(pieces[i])]
            yield pd.DataFrame(found, columns=["query", "vector", "i", "js", "piece"])

    def reranked(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"query": [], "id": [], "score": []})
        ids, own = held["id"].to_numpy(), held["j"].to_numpy()
        entry, found = matrix(held["vector"]), []
        for query, v, js in zip(asking["query"], asking["vector"], asking["js"]):
            scores = np.where(np.isin(own, js) & (ids != query), entry @ v, -np.inf)
            best = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
            best = best[np.lexsort((ids[best], -scores[best]))][:k]
            best = best[scores[best] > -np.inf]
            found.append(pd.DataFrame({"query": query, "id": ids[best], "score": scores[best]}))
        return pd.concat(found)

    met = asked.mapInPandas(visits, "query long, vector array<double>, i int, js array<int>, piece int")
    met = met.withColumn("block", F.expr(f"cast(pmod(xxhash64(query), {blocks}) as int)"))
    by_shard = F.array(*[F.lit(int(n)) for n in pieces])[F.col("i")]
    held = index.withColumn("piece", F.pmod(F.xxhash64("id"), by_shard).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["i", "piece", "block"]
    found = met.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(reranked, "query long, id long, score double")
    ranked = found.selectExpr("query as query_id", "cast(row_number() over (partition by query order by score desc, id) as int) as rank", f"id as {id}", "score")
    return ranked.where(F.col("rank") <= k)
