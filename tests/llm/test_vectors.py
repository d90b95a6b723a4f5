"""Vector operators against brute force."""

import numpy as np
import pytest

from newsflow.llm.grid_join import near_duplicate_vectors
from newsflow.llm.multi_index import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def rows_of(rng, n, dims=16):
    """Random vectors, crowds of near and exact copies, and unusable rows."""
    centres = rng.normal(size=(n // 8, dims))
    found = [(centres[i % len(centres)] + rng.normal(size=dims) * (0.05 if i % 2 else 1)).astype("f4").tolist() for i in range(n)]
    found += [found[1]] * 6 + [None, [0.0] * dims, [float("nan")] * dims, [None] * dims, [float("inf")] * dims]
    return [(i, v, None if i % 17 == 0 else i % 2, "clash") for i, v in enumerate(found)]


def usable(v):
    return v is not None and None not in v and np.isfinite(v).all() and any(v)


@pytest.mark.parametrize("block", [8, 1024])
def test_links_equal_brute_force(spark, block):
    rows = rows_of(np.random.default_rng(2), 240)
    names, links = {r[0]: r[0] for r in rows}, dict.fromkeys((r[0] for r in rows), 0)
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, *_ in rows if usable(v)}
    label = {r[0]: r[2] for r in rows}
    for i in unit:
        for j in unit:
            if i < j and label[i] is not None and label[i] == label[j] and unit[i] @ unit[j] >= 0.98:
                links[i] += 1
                links[j] += 1
                old, new = max(names[i], names[j]), min(names[i], names[j])
                names = {k: new if n == old else n for k, n in names.items()}
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), block=block).collect()
    assert sorted(map(tuple, found)) == [(i, links[i], names[i], names[i] == i) for i in sorted(names)]


def test_neighbours_are_found(spark):
    rows = rows_of(np.random.default_rng(4), 900)
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), piece=100, block=16).collect()
    good = {i: np.array(v, float) for i, v, *_ in rows if usable(v)}
    hits = total = 0
    for query in (i for i in good if i % 20 == 0):
        best = sorted((-(good[query] @ v), i) for i, v in good.items() if i != query)[:20]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, *_ in own] == list(range(1, 21))
        assert all(s == pytest.approx(good[query] @ good[i], rel=1e-12) for _, i, s in own)
        hits += len({i for _, i in best} & {i for _, i, _ in own})
        total += len(best)
    assert hits >= 0.9 * total


def test_few_and_no_rows(spark):
    table = spark.createDataFrame(rows_of(np.random.default_rng(4), 8)[:5], SCHEMA)
    assert nearest_neighbours(table, table).count() == 20
    for rows in (table.limit(0), table.withColumn("embedding", table.embedding.cast("array<float>")).where("vec_id < 0")):
        assert nearest_neighbours(rows, rows).count() == near_duplicate_vectors(rows).count() == 0


def test_links_of_repeated_and_missing_ids_and_short_vectors(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (1, None), (1, [0.0, 1.0, 0.0]), (None, [1.0]), (3, [0.0, 1.0]), (None, [0.0, 0.0, 2.0]), (None, None), (0, [0.0, 1.0, 1.0])]
    found = near_duplicate_vectors(spark.createDataFrame([(*r, 5, "") for r in rows], SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, 1, 1, True), (1, 0, 1, True), (1, 1, 1, True), (None, 1, 1, False), (3, 1, 1, False), (None, 0, None, True), (None, 0, None, True), (0, 0, 0, True),
    ], key=str)


def test_neighbours_among_short_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0], 0, ""), (2, [2.0], 0, ""), (3, [1.0, 1.0], 0, "")], SCHEMA)
    found = nearest_neighbours(table, table.where("vec_id = 1")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 3, 3.0), (1, 2, 2, 2.0)]
