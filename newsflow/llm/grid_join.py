"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least t are within eps = sqrt(2 - 2t) of each
other.  The leading principal dimensions are cut into cells of that width, and
vectors are sorted by cell and cut into blocks.  Intervals of this sequence are
joined recursively: a pair of intervals is split into pairs of smaller ones
unless their bounding boxes are more than eps apart, which proves that no
vector of one is near any of the other.  Only the pairs of blocks that are
left are compared, each by one matrix product.

Principal dimensions are fitted on a bounded sample.  They only decide how much
is skipped: a projection never lengthens a distance, so no link is lost.
Equal vectors are joined as one, and a pair of blocks returns link counts and a
spanning forest, so a crowd of copies makes no rows for its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.forest import spanning_edges, square
from newsflow.llm.vectors import filled, is_usable, longest, matrix, sample
from newsflow.operators.graph import connected_components
from newsflow.session import saved, ship_package

# Bits of a block's number within its partition, and bits that each split resolves.
PLACE_BITS, SPLIT_BITS = 20, 5
BLOCK_TYPE = "block long, label string, low array<double>, high array<double>, ids array<long>, copies array<long>, vectors binary"


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    _, found = np.linalg.eigh(np.cov(_unit(vectors).T)) if len(vectors) > 1 else (None, np.eye(vectors.shape[1]))
    return found[:, ::-1][:, :dimensions]


def grid_blocks(distinct: DataFrame, directions: np.ndarray, eps: float, block: int) -> DataFrame:
    """The vectors in epsilon grid order, packed into blocks of one label."""

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                cells = np.floor(_unit(matrix(rows["vector"])) @ directions / eps).astype(int)
                yield rows.assign(cell=cells.tolist())

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, waiting = 0, None
        for rows in _then_none(batches):
            waiting = rows if waiting is None else waiting if rows is None else pd.concat([waiting, rows])
            while waiting is not None and len(waiting) and (rows is None or len(waiting) > block):
                same = (waiting["label"] == waiting["label"].iloc[0]).to_numpy()
                n = min(block, len(same) if same.all() else int(same.argmin()))
                part, waiting = waiting.iloc[:n], waiting.iloc[n:]
                vectors = _unit(matrix(part["vector"]))
                at = vectors @ directions
                yield pd.DataFrame([{
                    "block": (int(part["partition"].iloc[0]) << PLACE_BITS) + number, "label": part["label"].iloc[0], "low": at.min(0), "high": at.max(0),
                    "ids": part["id"].to_numpy(), "copies": part["copies"].to_numpy(), "vectors": vectors.tobytes(),
                }])
                number += 1

    cells = distinct.mapInPandas(placed, "label string, vector array<double>, id long, copies long, cell array<long>")
    ordered = cells.repartitionByRange("label", "cell", "id").sortWithinPartitions("label", "cell", "id")
    return saved(ordered.withColumn("partition", F.spark_partition_id()).mapInPandas(packed, BLOCK_TYPE), "grid-blocks")


def _then_none(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def near_blocks(blocks: DataFrame, eps: float) -> DataFrame:
    """Pairs (a, b), a <= b, of blocks that may hold near vectors."""
    boxes = saved(blocks.select("block", "label", "low", "high"), "block-boxes")
    dimensions = len((boxes.select("low").first() or [[]])[0])
    top = boxes.agg(F.max("block")).first()[0] or 0
    levels = [shift for shift in range(0, top.bit_length() + SPLIT_BITS, SPLIT_BITS)][::-1]
    pairs = None
    for shift in levels:
        sides = [F.min(F.col("low")[i]).alias(f"low{i}") for i in range(dimensions)] + [F.max(F.col("high")[i]).alias(f"high{i}") for i in range(dimensions)]
        nodes = boxes.groupBy(F.shiftright("block", shift).alias("node")).agg(F.min("label").alias("first"), F.max("label").alias("last"), *sides)
        a, b = [nodes.select(*[F.col(c).alias(f"{side}_{c}") for c in nodes.columns]) for side in "ab"]
        if pairs is None:
            pairs = nodes.select(F.col("node").alias("a"), F.col("node").alias("b"))
            continue
        gaps = [F.greatest(F.lit(0.0), F.col(f"a_low{i}") - F.col(f"b_high{i}"), F.col(f"b_low{i}") - F.col(f"a_high{i}")) for i in range(dimensions)]
        near = (sum((g * g for g in gaps), F.lit(0.0)) <= eps * eps + 1e-9) & (F.col("a_first") <= F.col("b_last")) & (F.col("b_first") <= F.col("a_last"))
        split = pairs.join(a, F.col("a") == F.shiftright("a_node", SPLIT_BITS)).join(b, F.col("b") == F.shiftright("b_node", SPLIT_BITS))
        pairs = saved(split.where(near & (F.col("a_node") <= F.col("b_node"))).select(F.col("a_node").alias("a"), F.col("b_node").alias("b")), "near-intervals")
    return pairs


def _compared(threshold: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        row, same = rows.iloc[0], key[0] == key[1]
        ids, other = np.asarray(row.ids), np.asarray(row.ids_b)
        left, right = (np.frombuffer(v).reshape(n, -1) for v, n in ((row.vectors, len(ids)), (row.vectors_b, len(other))))
        linked = left @ right.T >= threshold
        if same:
            np.fill_diagonal(linked, False)
        counts = [(ids, linked @ np.asarray(row.copies_b))] + ([] if same else [(other, np.asarray(row.copies) @ linked)])
        edges = spanning_edges(linked if same else square(linked), ids if same else np.concatenate([ids, other]))
        found = [pd.DataFrame({"a": i, "b": None, "links": n})[n > 0] for i, n in counts] + [pd.DataFrame(edges, columns=["a", "b"]).assign(links=0)]
        return pd.concat([f.astype({"a": "Int64", "b": "Int64", "links": "Int64"}) for f in found])

    return run


def near_duplicate_vectors(
    df: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    threshold: float = 0.98, dimensions: int = 6, block: int = 1024, fit_rows: int = 5000,
) -> DataFrame:
    """(id, n_links, component_id, kept) for each row.

    Rows link when their labels are equal and the cosine, in double precision,
    reaches ``threshold``.  Null labels, and vectors that are null, zero or not
    finite, link with nothing.  Shorter vectors count as filled up with zeros.
    A component is named by its smallest id, whose row is ``kept``.  Rows that
    share an id are rows of their own.  A null id is never the smallest; a
    component of null ids only has a null ``component_id`` and is kept.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(id).alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    takes_part = F.col("label").isNotNull() & is_usable("vector")
    good = rows.where(takes_part)
    good = filled(good, "vector", longest(good, "vector"))
    fitted = sample(good, "id", "vector", fit_rows)
    if not len(fitted):
        return df.select(id, F.lit(0).cast("long").alias("n_links"), F.col(id).alias("component_id"), F.lit(True).alias("kept"))
    # Each distinct vector of a label is one vertex; its number is saved because Spark may number anew otherwise.
    counted = good.groupBy("label", "vector").agg(F.count("*").alias("copies"))
    distinct = saved(counted.withColumn("v", F.monotonically_increasing_id()), "distinct-vectors")
    members = saved(good.join(distinct, ["label", "vector"]).select("id", "v", "copies"), "equal-vectors")
    eps = float(np.sqrt(2 - 2 * threshold))
    blocks = grid_blocks(distinct.withColumnRenamed("v", "id"), principal(fitted, dimensions), eps, block)
    packed = blocks.select("block", "ids", "copies", "vectors")
    second = packed.select(F.col("block").alias("b"), *[F.col(c).alias(f"{c}_b") for c in ("ids", "copies", "vectors")])
    pairs = near_blocks(blocks, eps).join(packed.withColumnRenamed("block", "a"), "a").join(second, "b")
    found = saved(pairs.groupBy("a", "b").applyInPandas(_compared(threshold), "a long, b long, links long"), "vector-links")

    edges = found.where("b is not null").select("a", "b")
    classes = connected_components(edges.select(F.col("a").alias("v")).union(edges.select("b")), edges)
    counts = found.groupBy(F.col("a").alias("v")).agg(F.sum("links").alias("links"))
    joined = members.join(counts, "v", "left").join(classes, "v", "left")
    placed = joined.select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "v").alias("class"))
    smallest = placed.groupBy("class").agg(F.min("id").alias("component_id"))
    linked = placed.join(smallest, "class").select("id", "n_links", "component_id")
    alone = rows.where(~takes_part).select("id", F.lit(0).cast("long"), "id")
    return linked.union(alone).select(F.col("id").alias(id), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
