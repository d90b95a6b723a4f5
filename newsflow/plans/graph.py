"""Co-authorship graph queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators import graph
from newsflow.operators.current import latest_versions
from newsflow.operators.text_analytics import author_vertices, coauthor_pairs
from newsflow.session import materialize
from newsflow.sources.tables import Tables


def _graph(spark: SparkSession, base: str):
    """Vertices and weighted edges, both derived from one materialized copy
    of the current articles' author lists."""
    cur = materialize(latest_versions(Tables(spark, base).articles).select("id", "authors"))
    return author_vertices(cur), coauthor_pairs(cur)


def coauthor_components(spark: SparkSession, base: str) -> DataFrame:
    """Each author with the smallest name of its co-authorship component and
    the component's size."""
    verts, pairs = _graph(spark, base)
    comp = graph.connected_components(verts, pairs, vertex="author_name", src="author_a", dst="author_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("author_name", "component", "size")


def author_pagerank(spark: SparkSession, base: str) -> DataFrame:
    verts, pairs = _graph(spark, base)
    return graph.pagerank(verts, pairs, vertex="author_name", src="author_a", dst="author_b", weight="n")
