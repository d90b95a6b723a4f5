"""Graph algorithms over edge tables, as iterative DataFrame jobs.

Both algorithms keep one row per vertex and one per directed edge, join them
each round and aggregate by vertex; partial aggregation and AQE's skew-join
splitting keep a hub vertex (one author with thousands of co-authors) from
landing in a single task.  Rounds are chained lazily in batches; after each
batch the state is written as a reliable checkpoint in the shared checkpoint
folder (cutting the lineage, so a lost executor recomputes at most one
batch) and convergence is checked once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.session import checkpoint_root, materialize


def _both_directions(edges: DataFrame, src: str, dst: str, *extra) -> DataFrame:
    fwd = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), *extra)
    back = edges.select(F.col(dst).alias("u"), F.col(src).alias("v"), *extra)
    return fwd.unionByName(back).where(F.col("u") != F.col("v"))


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "v", src: str = "a", dst: str = "b",
                         rounds_per_batch: int = 3) -> DataFrame:
    """Component label of every vertex: the smallest vertex id reachable.

    Each round a vertex takes the smallest label among itself and its
    neighbours and then jumps to its label's label (pointer jumping), which
    shortens label chains quickly.  Stops when a batch changes no label.
    """
    checkpoint_root(vertices.sparkSession)
    adj = materialize(_both_directions(edges, src, dst).distinct())
    labels = materialize(vertices.select(F.col(vertex).alias("v"), F.col(vertex).alias("label")).distinct())
    while True:
        new = labels
        for _ in range(rounds_per_batch):
            from_nbrs = adj.join(new.withColumnRenamed("v", "u"), "u").select("v", "label")
            mins = new.unionByName(from_nbrs).groupBy("v").agg(F.min("label").alias("label"))
            parent = mins.select(F.col("v").alias("label"), F.col("label").alias("l2"))
            new = mins.join(parent, "label", "left").select("v", F.least("label", F.coalesce("l2", "label")).alias("label"))
        new = materialize(new)
        changed = (
            new.join(labels.withColumnRenamed("label", "old"), "v")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            break
    return labels.select(F.col("v").alias(vertex), F.col("label").alias("component"))


def pagerank(vertices: DataFrame, edges: DataFrame, vertex: str = "v", src: str = "a", dst: str = "b", weight: str = "w",
             damping: float = 0.85, rel_error: float = 1e-6, rounds_per_batch: int = 10) -> DataFrame:
    """Weighted PageRank on an undirected graph.

    rank(v) = (1-d)/N + d * (sum over neighbours u of rank(u) w(u,v)/W(u) + D/N)
    where W(u) is u's total edge weight and D the rank held by vertices
    without edges.  In an undirected graph those are exactly the isolated
    vertices, all with the same rank r0 = (1-d) / (N - d k) for k of them, so
    D = k r0 is a constant known up front and every round is a join and a
    sum with literal coefficients; no global aggregate per round.

    Ranks start uniform over the linked vertices.  Stopping rule:
    with e the error and y(v) = e(v) / W(v), one round maps y to d times a
    weighted average of y over each vertex's neighbours, so max|y| shrinks
    by d per round.  If one more round moves rank(v) by c(v), then
    max|y| <= max(c/W) / (1 - d), and the relative error of every rank is at
    most max(c/W) * max(W/rank) / (1 - d); iteration stops when that is
    below ``rel_error``.
    """
    checkpoint_root(vertices.sparkSession)
    verts = materialize(vertices.select(F.col(vertex).alias("v")).distinct())
    n = verts.count()
    if n == 0:
        return verts.select(F.col("v").alias(vertex), F.lit(0.0).alias("rank"))
    directed = materialize(_both_directions(edges, src, dst, F.col(weight).cast("double").alias("w")))
    out_w = materialize(directed.groupBy("u").agg(F.sum("w").alias("wsum")))
    trans = materialize(directed.join(out_w, "u").select("u", "v", (F.col("w") / F.col("wsum")).alias("p")))
    linked = trans.select("u").distinct().withColumnRenamed("u", "v")
    isolated = materialize(verts.join(linked, "v", "left_anti"))
    k = isolated.count()
    r_iso = (1.0 - damping) / (n - damping * k)
    base = (1.0 - damping) / n + damping * (k * r_iso) / n
    start = (1.0 - k * r_iso) / max(n - k, 1)
    ranks = materialize(linked.select("v", F.lit(start).alias("rank")))
    while True:
        new = ranks
        for _ in range(rounds_per_batch):
            contrib = trans.join(new.withColumnRenamed("v", "u"), "u").groupBy("v").agg(
                F.sum(F.col("rank") * F.col("p")).alias("c")
            )
            new = contrib.select("v", (F.lit(base) + F.lit(damping) * F.col("c")).alias("rank"))
        new = materialize(new)
        last = trans.join(new.withColumnRenamed("v", "u"), "u").groupBy("v").agg(
            F.sum(F.col("rank") * F.col("p")).alias("c")
        ).select("v", (F.lit(base) + F.lit(damping) * F.col("c")).alias("rank"))
        check = (
            last.join(new.withColumnRenamed("rank", "old"), "v")
            .join(out_w.withColumnRenamed("u", "v"), "v")
            .agg(
                F.max(F.abs(F.col("rank") - F.col("old")) / F.col("wsum")).alias("moved"),
                F.max(F.col("wsum") / F.col("old")).alias("spread"),
            )
            .first()
        )
        ranks = new
        if check["moved"] is None or check["moved"] * check["spread"] / (1.0 - damping) < rel_error:
            break
    out = ranks.unionByName(isolated.select("v", F.lit(r_iso).alias("rank")))
    return out.select(F.col("v").alias(vertex), "rank")
