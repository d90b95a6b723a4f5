"""Graph, near-duplicate and sketch operators against brute-force answers
on inputs the tests build."""

import random

import numpy as np
import regex

from pyspark.sql import functions as F

from newsflow.operators import graph, similarity, sketches


def _union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for v in vertices:
        comp.setdefault(find(v), []).append(v)
    return {v: min(members) for members in comp.values() for v in members}


def _random_graph(seed=3, n=120, m=150):
    rng = random.Random(seed)
    names = [f"author {i:03d}" for i in range(n)]
    edges = set()
    for _ in range(m):
        a, b = rng.sample(names[: n - 15], 2)  # the last 15 stay isolated
        edges.add((min(a, b), max(a, b)))
    hub = names[0]
    for other in names[1:40]:  # a hub, like a newsroom account
        edges.add((min(hub, other), max(hub, other)))
    chain = [f"chain {i:02d}" for i in range(30)]  # a long path
    edges |= {(chain[i], chain[i + 1]) for i in range(29)}
    return names + chain, sorted(edges), rng


def test_connected_components_match_union_find(spark):
    vertices, edges, _ = _random_graph()
    v = spark.createDataFrame([(x,) for x in vertices], "v string")
    e = spark.createDataFrame(edges, "a string, b string")
    got = {r.v: r.component for r in graph.connected_components(v, e).collect()}
    assert got == _union_find(vertices, edges)


def test_pagerank_matches_power_iteration(spark):
    vertices, edges, rng = _random_graph(seed=5)
    weights = {e: rng.randint(1, 4) for e in edges}
    v = spark.createDataFrame([(x,) for x in vertices], "v string")
    e = spark.createDataFrame([(a, b, w) for (a, b), w in weights.items()], "a string, b string, w long")
    got = {r.v: r.rank for r in graph.pagerank(v, e).collect()}

    idx = {x: i for i, x in enumerate(vertices)}
    n = len(vertices)
    w = np.zeros((n, n))
    for (a, b), x in weights.items():
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = rank[out == 0].sum()
        flow = np.zeros(n)
        nz = out > 0
        flow += (rank[nz] / out[nz]) @ w[nz]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - rank).sum() < 1e-15:
            rank = new
            break
        rank = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for x in vertices:
        assert abs(got[x] - rank[idx[x]]) <= 1e-6 * rank[idx[x]]


def _docs():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    docs = []
    for i in range(40):
        base = rng.choices(words, k=rng.randint(20, 60))
        docs.append((i * 10, " ".join(base)))
        edited = list(base)
        for _ in range(rng.randint(0, 4)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        docs.append((i * 10 + 1, " ".join(edited).upper()))
        docs.append((i * 10 + 2, " ".join(base)))  # exact copy
    docs += [(5000, "too short"), (5001, None), (5002, ""), (5003, "a b c d e f g")]
    return docs


def _shingles(text):
    toks = [t.lower() for t in regex.findall(r"[\p{L}\p{N}]+", text or "")]
    return {" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)}


def test_near_duplicate_pairs_against_brute_force(spark):
    docs = _docs()
    df = spark.createDataFrame(docs, "id bigint, summary string")
    got = {(r.id_a, r.id_b): r.similarity for r in similarity.near_duplicate_pairs(df).collect()}
    sets = {i: _shingles(t) for i, t in docs if len(_shingles(t)) >= 5}
    ids = sorted(sets)
    truth = {}
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.8:
                truth[(a, b)] = j
    strong = [p for p, j in truth.items() if j >= 0.9]
    assert sum(p in got for p in strong) >= 0.95 * len(strong)
    for p, j in got.items():
        assert p in truth and abs(j - truth[p]) < 1e-12


def test_near_duplicate_edges_cover_copies(spark):
    docs = _docs()
    df = spark.createDataFrame(docs, "id bigint, summary string")
    verts, edges = similarity.near_duplicate_edges(df)
    comp = {r.v: r.component for r in graph.connected_components(verts, edges).collect()}
    for i in range(40):
        assert comp[i * 10 + 2] == comp[i * 10]
    assert 5000 not in comp and 5001 not in comp


def test_approx_distinct_exact_when_small_and_close_when_large(spark):
    rows = [("small", f"name {i % 700}") for i in range(3000)]
    rows += [("large", f"name {i}") for i in range(20000)]
    rows += [(None, "x"), (None, "y")]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: r.n for r in sketches.approx_distinct(df, "g", "v", "n").collect()}
    assert got["small"] == 700 and got[None] == 2
    assert abs(got["large"] - 20000) <= 0.05 * 20000


def test_quantiles_within_rank_error(spark):
    rng = random.Random(2)
    values = [rng.randint(0, 5000) for _ in range(4000)]
    df = spark.createDataFrame([("s", v) for v in values], "g string, v int")
    row = sketches.length_quantiles(df, "g", "v").first()
    ordered = sorted(values)
    n = len(ordered)
    for p, got in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)]:
        lo = sum(x < got for x in ordered)
        hi = sum(x <= got for x in ordered)
        target = p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_stratified_sample_is_reproducible_and_partition_free(spark):
    df = spark.createDataFrame([(i, f"site {i % 7}") for i in range(20000)], "id bigint, site string")
    a = {r.id for r in sketches.stratified_sample(df, "site", "id", 0.2).collect()}
    b = {r.id for r in sketches.stratified_sample(df.repartition(13), "site", "id", 0.2).collect()}
    assert a == b
    per_site = {}
    for i in a:
        per_site[i % 7] = per_site.get(i % 7, 0) + 1
    for k in range(7):
        total = len([i for i in range(20000) if i % 7 == k])
        assert abs(per_site[k] / total - 0.2) < 0.03


def test_every_stratum_gives_its_share(spark):
    df = spark.createDataFrame([(i, f"site {i // 5}" if i < 500 else None) for i in range(9500)], "id bigint, site string")
    taken = {r.stratum: r.n for r in sketches.stratified_sample(df, "site", "id", 0.2).groupBy("stratum").agg(F.count("*").alias("n")).collect()}
    assert taken.pop(None) == 1800
    assert len(taken) == 100 and set(taken.values()) == {1}


def test_top_counts_are_exact(spark):
    df = spark.createDataFrame([(w,) for w in ["a"] * 5 + ["b"] * 3 + ["c"] * 3 + ["d"]], "k string")
    got = [(r.k, r.n) for r in sketches.top_counts(df, "k", 3).collect()]
    assert got == [("a", 5), ("b", 3), ("c", 3)]


def test_lower_median_is_exact(spark):
    from newsflow.operators.quality import lower_median

    rng = random.Random(9)
    rows = [("big", float(rng.randint(0, 300))) for _ in range(30001)]
    rows += [("two", 5.0), ("two", 1.0), (None, 7.0), ("even", 1.0), ("even", 2.0), ("even", 3.0), ("even", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["_g"]: r.median_lag for r in lower_median(df, "g", "v").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        assert got[g] == vals[(len(vals) + 1) // 2 - 1]


def test_signatures_are_computed_in_place(spark):
    """The smallest value of each hash function, without a shuffle."""
    sets = {1: [5, -7, 1 << 40], 2: [9], 3: []}
    signed = similarity.signatures(spark.createDataFrame(list(sets.items()), "rep long, sh array<long>"), 2, 3)
    hashes = list(zip(*similarity._coefficients(6, 7)))
    want = {rep: [min((a * (x % similarity.PRIME) + b) % similarity.PRIME for x in xs) for a, b in hashes] for rep, xs in sets.items() if xs}
    assert {r.rep: r.sig for r in signed.collect()} == want
    assert "Exchange" not in signed._jdf.queryExecution().toString()
