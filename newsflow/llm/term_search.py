"""Ranked lexical search by pipelined term partitioning.

Documents are cut into blocks, and each block gets an inverted list for every
term that some item asks for.  Terms are dealt to owners by how common they
are, rarest first.  A bundle of items visits one owner after the other: each
stage cogroups the bundles' sparse accumulators, kept per block, with the lists
that this owner holds for the same block, and adds whole-number contributions.

After each stage a document is dropped if even the greatest contributions that
the item's later terms could make would leave it behind the ``k`` best of its
own block.  These documents cannot be among the ``k`` best of all, so nothing is lost,
and common terms, which come last, touch few accumulators.

Work does not depend on how items or documents are spread: a block never holds
more rows than an Arrow batch, and a bundle has a bounded number of items.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.session import saved, ship_package

# Terms are runs of letters, digits and bytes beyond ASCII, with only A-Z lower-cased.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
# A filter of fixed size keeps other terms out of the index; exact joins follow.
FILTER_BITS = 1 << 23
BITMAP_BITS = 1 << 15  # of one value of bitmap_construct_agg
# Owners after the first begin at these shares of documents that hold a term.
OWNER_SHARES = (1 / 256, 1 / 16)
BUNDLE_ITEMS = 200
SCALE = 1000  # of weights and saturations
MAX_SHARE = SCALE * SCALE  # no term gives more than this times its weight


def term_counts(text: str | None) -> Counter[bytes]:
    """Occurrences of each term in a whole text."""
    return Counter((text or "").encode().translate(FOLD).split())


def saturated(counts: np.ndarray, sizes: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What occurrences in documents of these sizes count, in whole numbers."""
    length = 10 + 90 * sizes * n_docs // n_terms
    return 10**9 * counts // (SCALE * counts + 8 * length)


def _item_terms(items: DataFrame, item: str, text: str) -> DataFrame:
    """Distinct (item, term); rows that share an item are one item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [(i, t) for i, words in enumerate(rows["text"].to_pylist()) for t in term_counts(words)]
            owners = rows["item"].take(pa.array([i for i, _ in found], pa.int32()))
            yield pa.RecordBatch.from_arrays([owners, pa.array([t for _, t in found], pa.binary())], ["item", "term"])

    kind = items.schema[item].dataType.simpleString()
    return items.select(F.col(item).alias("item"), F.col(text).alias("text")).mapInArrow(split, f"item {kind}, term binary").distinct()


def _term_filter(terms: DataFrame) -> np.ndarray:
    """One flag for each hash value: whether a term asked for has it."""
    bit = F.crc32("term") % FILTER_BITS
    parts = terms.select(F.floor(bit / BITMAP_BITS).alias("part"), (bit % BITMAP_BITS).alias("bit"))
    flags = np.zeros(FILTER_BITS, bool)
    for part, bits in parts.groupBy("part").agg(F.bitmap_construct_agg("bit")).collect():
        flags[part * BITMAP_BITS : (part + 1) * BITMAP_BITS] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return flags


def _index(docs: DataFrame, id: str, text: str, flags: np.ndarray) -> DataFrame:
    """Inverted lists by block and term: places in the block, occurrences and
    document sizes.  Each block's row without a term lists its documents."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(np.packbits(flags))

    def inverted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.unpackbits(shared.value).tobytes()
        task = TaskContext.get().partitionId()
        for number, rows in enumerate(batches):
            lists, sizes = defaultdict(lambda: ([], [], [])), []
            # Places follow the ids, so equal scores can be cut by place.
            for place, row in enumerate(order := pc.sort_indices(rows["id"]).to_pylist()):
                counts = term_counts(rows["text"][row].as_py())
                sizes.append(size := counts.total())
                for term, count in counts.items():
                    if asked[zlib.crc32(term) % FILTER_BITS]:
                        for values, value in zip(lists[term], (place, count, size)):
                            values.append(value)
            ids = pa.ListArray.from_arrays([0] * (len(lists) + 1) + [len(order)], rows["id"].take(pa.array(order, pa.int32())))
            columns = [[places for places, _, _ in lists.values()], [c for _, c, _ in lists.values()], [s for _, _, s in lists.values()]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([(task << 32) + number] * (len(lists) + 1), pa.int64()),
                    pa.array([*lists, None], pa.binary()),
                    *[pa.array([*values, last], pa.list_(pa.int32())) for values, last in zip(columns, ([], [], sizes))],
                    ids,
                ],
                ["block", "term", "places", "counts", "sizes", "ids"],
            )

    kind = docs.schema[id].dataType.simpleString()
    schema = f"block bigint, term binary, places array<int>, counts array<int>, sizes array<int>, ids array<{kind}>"
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(inverted, schema)


def _asked(terms: DataFrame, lists: DataFrame, n_docs: int) -> DataFrame:
    """By bundle of items, owner and term: the items that ask for the term, its
    weight, and the most that each item's later terms can add to a score."""
    bundles = -(-terms.select("item").distinct().count() // BUNDLE_ITEMS)
    common = lists.groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(SCALE * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).cast("long")
    owner = sum((F.col("df") > share * n_docs).cast("int") for share in OWNER_SHARES)
    later = Window.partitionBy("item").orderBy(F.col("owner").desc()).rangeBetween(Window.unboundedPreceding, -1)
    weighed = terms.join(common, "term").select("item", "term", weight.alias("weight"), owner.alias("owner"))
    weighed = weighed.withColumn("rest", F.coalesce(F.sum("weight").over(later), F.lit(0)) * MAX_SHARE)
    bundle = F.pmod(F.xxhash64("item"), F.lit(max(1, bundles))).alias("bundle")
    return weighed.groupBy(bundle, "owner", "term", "weight").agg(F.collect_list(F.struct("item", "rest")).alias("items"))


def ranked(docs: DataFrame, items: DataFrame, k: int = 10, id: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores for each item: (``item``,
    rank, ``id``, score), best first, equal scores by id, null ids last.

    Each document row is a document of its own, also if ids repeat; rows of
    ``items`` with the same ``item`` are one item.  Null and empty texts have no
    terms and are never found.  Only scores above 0 count, so an item can have
    fewer than ``k`` rows or none.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    terms = saved(_item_terms(items, item, text), "item-terms")
    index = saved(_index(docs, id, text, _term_filter(terms)), "term-lists")
    blocks, lists = index.where("term IS NULL"), index.where("term IS NOT NULL").drop("ids")
    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)
    filled = F.size(F.filter("sizes", lambda n: n > 0))
    n_docs, n_terms = blocks.agg(F.coalesce(F.sum(filled), F.lit(0)), F.coalesce(F.sum(total), F.lit(0))).first()
    asked = saved(_asked(terms, lists, n_docs), "asked-terms")

    kind, item_type = items.schema[item].dataType.simpleString(), items.select(item).limit(0).toArrow().schema[0].type
    schema = f"bundle bigint, block bigint, item {kind}, places array<int>, scores array<bigint>"

    def add(carried: pa.Table, held: pa.Table) -> pa.Table:
        """One bundle in one block at one owner."""
        scores, rest = {}, {}
        size = 1 + max((int(np.max(p.values)) for table in (carried, held) for p in table["places"]), default=0)
        for name, places, values in zip(*(carried[c] for c in ("item", "places", "scores"))):
            scores[name.as_py()] = dense = np.zeros(size, np.int64)
            dense[places.values.to_numpy()] = values.values.to_numpy()
        for weight, wanted, *found in zip(*(held[c] for c in ("weight", "items", "places", "counts", "sizes"))):
            places, counts, sizes = (x.values.to_numpy().astype(np.int64) for x in found)
            share = weight.as_py() * saturated(counts, sizes, n_docs, n_terms)
            for one in wanted.as_py():
                name, rest[name] = one["item"], one["rest"]
                if name not in scores:
                    scores[name] = np.zeros(size, np.int64)
                scores[name][places] += share
        rows = [(name, *_promising(dense, rest.get(name), k)) for name, dense in scores.items()]
        rows = [row for row in rows if len(row[1])]
        key = carried if carried.num_rows else held
        columns = {c: pa.array([key[c][0].as_py()] * len(rows), pa.int64()) for c in ("bundle", "block")}
        for number, (column, kind) in enumerate([("item", item_type), ("places", pa.list_(pa.int32())), ("scores", pa.list_(pa.int64()))]):
            columns[column] = pa.array([row[number] for row in rows], kind)
        return pa.table(columns)

    bundles = spark.createDataFrame([], schema)
    for owner in range(len(OWNER_SHARES) + 1):
        held = lists.join(asked.where(F.col("owner") == owner), "term").select("bundle", "block", "weight", "items", "places", "counts", "sizes")
        bundles = bundles.groupBy("bundle", "block").cogroup(held.groupBy("bundle", "block")).applyInArrow(add, schema)

    best = bundles.select("item", "block", F.inline(F.arrays_zip(F.col("places").alias("place"), F.col("scores").alias("score"))))
    places = blocks.select("block", F.posexplode("ids").alias("place", "id"))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    found = best.join(places, ["block", "place"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select(F.col("item").alias(item), "rank", F.col("id").alias(id), "score")


def _promising(scores: np.ndarray, rest: int | None, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores that can still be among the ``k`` best, if later terms
    add at most ``rest`` (None: not known here, so all stay)."""
    places = np.flatnonzero(scores)
    if rest is not None and len(places) > k:
        least = np.partition(scores[places], -k)[-k]
        places = places[scores[places] + rest >= least]
        if not rest:
            places = np.sort(places[np.argsort(-scores[places], kind="stable")[:k]])
    return places.astype(np.int32), scores[places]
