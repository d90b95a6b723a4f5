"""Near-duplicate queries over current articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import similarity as sim
from newsflow.operators.current import latest_versions
from newsflow.operators.graph import connected_components
from newsflow.session import saved
from newsflow.sources.tables import Tables


def near_duplicate_pairs(spark: SparkSession, base: str) -> DataFrame:
    cur = latest_versions(Tables(spark, base).articles)
    return sim.near_duplicate_pairs(cur)


def near_duplicate_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Connected components (size >= 2) of the near-duplicate graph; the
    cluster is the smallest id."""
    cur = latest_versions(Tables(spark, base).articles)
    _, edges = sim.near_duplicate_edges(cur)
    edges = saved(edges, "near-duplicate-edges")
    # Articles without an edge are in no cluster; most have none.
    verts = edges.select(F.explode(F.array("a", "b")).alias("v"))
    comp = connected_components(verts, edges, vertex="v", src="a", dst="b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where("size >= 2")
    return comp.join(sizes, "component").select(F.col("v").alias("id"), F.col("component").alias("cluster"), "size")
