"""Exact n-gram Jaccard join by PartEnum signatures.

Two texts link when the Jaccard similarity of their word-shingle sets reaches
the threshold.  Texts are put into bands of similar set size, and each band
has its own partition of the feature domain into parts.  A set's signatures
are its projections on the parts that it touches.  Two linked sets differ in
few elements, so fewer parts than they touch can tell them apart, and on at
least one part both have the same elements: they share that signature.

Work that a passage or a crowd of copies would blow up is avoided without
losing a link:

* Equal sets are one vertex (a 64-bit hash of the set), whatever their number.
* A signature of more than ``crowd`` sets makes no pairs by itself.  A set
  that touches enough other parts has every link found on those.  Sets for
  which this is not so, such as thousands of edited copies of one text, are
  gathered by the crowds they share, cut into blocks of bounded size, and
  counted against each other block by block; a pair of blocks returns a
  spanning forest of its links, never the pairs.
* Linked sets share not one signature but all those that their differences
  cannot reach, so pairs that merely quote the same passage drop out by count.
* Every candidate pair left is checked on its full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.forest import spanning_edges, square
from newsflow.llm.shingles import mix, shingle_sets
from newsflow.operators.graph import connected_components
from newsflow.session import saved, ship_package

# Sets up to this size are in one band, where each feature is a part of its own.
SMALL_SET = 64


def set_id(features: np.ndarray) -> int:
    """One hash for a whole set."""
    total = mix(features ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64) + np.uint64(len(features))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def band_signatures(features: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """The signatures of one set (its sorted features) in each band where it
    can meet a linked set, with how many of them it can spare.

    A set of n elements differs from a linked set by at most n (1-t)/t
    elements, or 2n (1-t)/(1+t) if the other is no larger.  ``spare`` is the
    number of touched parts beyond one more than that.
    """
    n, t = len(features), threshold
    band = max(0, ceil(log2(n / SMALL_SET)))
    yield _projections(features, band, t, int(n * (1 - t) / t + 1e-9))
    if band and n * t <= SMALL_SET << (band - 1):
        yield _projections(features, band - 1, t, int(2 * n * (1 - t) / (1 + t) + 1e-9))


def _projections(features: np.ndarray, band: int, threshold: float, differ: int) -> tuple[int, np.ndarray]:
    if band:
        # More parts than a set can differ in, by a margin that leaves enough of them touched.
        parts = int((SMALL_SET << band) * 1.4 * (1 - threshold) / threshold)
        part = (features >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        first = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))
        content = np.add.reduceat(mix(features), first)
    else:
        content = features
    signatures = mix(content ^ mix(np.array([band], np.uint64)))
    return len(signatures) - differ - 1, signatures


def _ids_of(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(set_id(s) if len(s) else None, len(s)) for s in shingle_sets(batch.column(1), width)]
            set_ids = pa.array([i for i, _ in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), set_ids, pa.array([n for _, n in sets], pa.int64())], ["id", "v", "n"])

    return run


def _signatures_of(width: int, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, spares, signatures = [], [], []
            for features in shingle_sets(batch.column(0), width):
                for spare, found in band_signatures(features, threshold) if len(features) else ():
                    ids.append(set_id(features))
                    spares.append(spare)
                    signatures.append(found.view(np.int64))
            yield _lists([pa.array(ids, pa.int64()), pa.array(spares, pa.int32())], signatures, ["v", "spare", "signatures"])

    return run


def _sets_of(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), width)]
            yield _lists([batch.column(0)], sets, ["v", "features"])

    return run


def _lists(columns: list[pa.Array], values: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    ends = pa.array(np.cumsum([0, *map(len, values)]), pa.int32())
    flat = pa.array(np.concatenate(values) if values else np.empty(0, np.int64), pa.int64())
    return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(ends, flat)], names)


def _crowds(docs: DataFrame, text: str, width: int, threshold: float, crowd: int) -> DataFrame:
    """(sig, size, members): the sets of each signature that two sets or more
    have, in one row up to ``crowd``, else in a row each."""
    rows = (
        docs.select(text).mapInArrow(_signatures_of(width, threshold), "v long, spare int, signatures array<long>")
        .select("v", "spare", F.explode("signatures").alias("sig"))
        .repartition("sig")
    )
    once = rows.selectExpr("*", "lag(v) over (partition by sig order by v) as before").where("before is null or before <> v")
    sized = once.selectExpr("sig", "v", "spare", "count(*) over (partition by sig) as size").where("size > 1")
    alone = F.when(F.col("size") > crowd, F.col("v")).alias("alone")
    return sized.groupBy("sig", "size", alone).agg(F.sort_array(F.collect_list(F.struct("v", "spare"))).alias("members")).drop("alone")


def _near(crowds: DataFrame, lost: DataFrame) -> DataFrame:
    """Pairs that share as many signatures as linked sets must.

    ``lost`` counts the signatures of a set that are in crowds of their own
    and so are missing from the count."""
    groups = crowds.groupBy("members").agg(F.count("*").alias("shared"))
    first = groups.select("members", "shared", F.posexplode("members").alias("i", "x"))
    pairs = first.select("x", "shared", F.explode(F.expr("slice(members, i + 2, size(members))")).alias("y"))
    counted = pairs.groupBy(F.col("x.v").alias("a"), F.col("y.v").alias("b")).agg(
        F.sum("shared").alias("shared"), F.min("x.spare").alias("spare_a"), F.min("y.spare").alias("spare_b")
    )
    for side in "ab":
        missing = lost.select(F.col("v").alias(side), F.col("lost").alias(f"lost_{side}"))
        counted = counted.join(missing, side, "left")
    return counted.where("shared + coalesce(lost_a, 0) > spare_a and shared + coalesce(lost_b, 0) > spare_b").select("a", "b")


def _features(wanted: DataFrame, docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """(v, features) of the wanted set ids, from one text each."""
    holders = sets.join(wanted.distinct(), "v", "left_semi").groupBy("v").agg(F.min("id").alias("id"))
    texts = docs.join(holders, "id").select("v", "text")
    return texts.mapInArrow(_sets_of(width), "v long, features array<long>").dropDuplicates(["v"])


def _linked(pairs: DataFrame, features: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of set ids whose full sets reach the threshold."""
    a = features.select(F.col("v").alias("a"), F.col("features").alias("fa"))
    b = features.select(F.col("v").alias("b"), F.col("features").alias("fb"))
    common = F.size(F.array_intersect("fa", "fb")).alias("common")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", F.size("fa").alias("na"), F.size("fb").alias("nb"), common)
    return both.where(F.col("common") >= F.lit(threshold) * (F.col("na") + F.col("nb") - F.col("common"))).select("a", "b")


def _linked_in_blocks(members: DataFrame, features: DataFrame, threshold: float, block: int) -> DataFrame:
    """A spanning forest of the links among sets that share crowds."""
    first = members.groupBy("sig").agg(F.min("v").alias("a"))
    # A set joins the smallest first member of its crowds, and so do their other
    # first members, of which there are few.
    led = members.join(first, "sig").groupBy("v").agg(F.min("a").alias("a"), F.collect_set("a").alias("others"))
    edges = led.select("a", F.explode(F.array_union(F.array("v"), "others")).alias("b")).where("a <> b").distinct()
    gathered = connected_components(members.select("v"), edges)
    blocks = gathered.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = gathered.join(blocks, "component").withColumn("own", F.expr("cast(pmod(xxhash64(v), blocks) as int)"))
    met = placed.select("*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    met = met.select("v", "own", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def forest(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, i, j = key
        return links_between(rows[rows.own == i], rows[rows.own == j], i == j, threshold)

    return met.join(features, "v").groupBy("component", "i", "j").applyInPandas(forest, "a long, b long")


def links_between(left: pd.DataFrame, right: pd.DataFrame, same: bool, threshold: float) -> pd.DataFrame:
    """Edges (a, b) that connect what the links between two blocks of sets do."""
    common = np.zeros((len(left), len(right)), np.int32)
    sides = []
    for side in (left, right):
        sizes = side.features.map(len).to_numpy(np.int64)
        owner = np.repeat(np.arange(len(side)), sizes)
        values = np.concatenate([*side.features, np.empty(0, np.int64)]).astype(np.int64)
        order = np.argsort(values, kind="stable")
        found, first, count = np.unique(values[order], return_index=True, return_counts=True)
        sides.append((sizes, owner[order], found, first, first + count))
    (na, owner_a, fa, from_a, to_a), (nb, owner_b, fb, from_b, to_b) = sides
    _, at_a, at_b = np.intersect1d(fa, fb, assume_unique=True, return_indices=True)
    for p, q in zip(at_a.tolist(), at_b.tolist()):
        common[np.ix_(owner_a[from_a[p] : to_a[p]], owner_b[from_b[q] : to_b[q]])] += 1
    linked = common >= threshold * (na[:, None] + nb[None, :] - common)
    linked = linked if same else square(linked)
    ids = (left if same else pd.concat([left, right])).v.to_numpy(np.int64)
    return pd.DataFrame(spanning_edges(linked, ids), columns=["a", "b"], dtype="int64")


def near_duplicate_classes(
    docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5, threshold: float = 0.75, crowd: int = 24, block: int = 1024
) -> DataFrame:
    """Classes of texts connected by links of at least ``threshold`` Jaccard
    similarity: (id, n_shingles, component_id), one row per row of ``docs``.

    ``component_id`` is the smallest id that links reach, the row's own
    included.  Null texts and texts without words have no shingles and stay
    alone.  Rows that repeat an id or a text are links of each other as any
    other copies.  A null id is never the smallest; a class of null ids only
    has a null ``component_id``.  Other columns are not read.
    """
    if not 0.7 <= threshold <= 1:
        raise ValueError("threshold must be from 0.7 to 1")
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    sets = saved(docs.mapInArrow(_ids_of(width), _schema_of(docs)), "set-ids")
    crowds = saved(_crowds(docs, "text", width, threshold, crowd), "crowds")

    many = crowds.where(F.col("size") > crowd).select("sig", F.inline("members"))
    lost = saved(many.groupBy("v").agg(F.count("*").alias("lost")), "crowd-counts")
    near = _near(crowds.where(F.col("size") <= crowd), lost)
    short = many.groupBy("v", "spare").count().where("count > spare").select("v", "spare")
    crowded = saved(many.join(short, ["v", "spare"], "left_semi").select("sig", "v"), "crowd-members")
    pairs = saved(near, "candidate-pairs")
    wanted = pairs.select(F.col("a").alias("v")).union(pairs.select("b")).union(crowded.select("v"))
    features = saved(_features(wanted, docs, sets, width), "candidate-sets")
    links = _linked(pairs, features, threshold)
    if not crowded.isEmpty():
        links = links.union(_linked_in_blocks(crowded, features, threshold, block))
    links = saved(links, "links")
    vertices = links.select(F.col("a").alias("v")).union(links.select("b"))
    classes = connected_components(vertices, links).withColumnRenamed("component", "class")

    # A text without shingles has no set; its row stays alone.
    joined = sets.join(classes, "v", "left").select("id", "n", F.coalesce("class", "v").alias("class"))
    smallest = joined.where("class is not null").groupBy("class").agg(F.min("id").alias("smallest"))
    return joined.join(smallest, "class", "left").select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id")
    )


def _schema_of(docs: DataFrame) -> str:
    return f"id {docs.schema['id'].dataType.simpleString()}, v long, n long"

