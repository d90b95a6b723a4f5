"""Property tests on generated deliveries (few examples: each runs Spark)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from newsflow.operators import current
from newsflow.operators.curate import enrich, explode_authors

from .test_semantics import article, frame, gazetteer, lexicon, taxonomy

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

delivery = st.tuples(
    st.integers(1, 4),                      # id
    st.integers(1, 3),                      # run
    st.sampled_from([0, 50, 100]),          # page offset
    st.integers(0, 3),                      # position
    st.integers(0, 5),                      # minutes after the run start
    st.sampled_from(["crew launch", "star", "", None, "Kestrel Dynamics at Vela"]),
)


def rows_from(draws):
    seen, rows = {}, []
    for i, run, off, pos, minutes, text in draws:
        key = (run, off, pos)
        if key in seen:  # a stored row identity always carries the same row
            rows.append(seen[key])
            continue
        row = article(i, text, run=run, offset=off, pos=pos, minutes=run * 10 + minutes, authors=("A", "B"))
        seen[key] = row
        rows.append(row)
    return rows


def brute_latest(rows):
    out = {}
    for i in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == i]
        last = max(mine, key=lambda r: (r[12], r[9]))[9]
        out[i] = min((r for r in mine if r[9] == last), key=lambda r: (r[10], r[11]))
    return out


@SETTINGS
@given(st.lists(delivery, min_size=1, max_size=25))
def test_latest_matches_brute_force_and_ignores_partitioning(spark, draws):
    rows = rows_from(draws)
    want = {i: (r[9], r[10], r[11]) for i, r in brute_latest(rows).items()}
    for df in (frame(spark, rows), frame(spark, rows).repartition(3)):
        got = {r.id: (r.run_id, r.page_offset, r.position) for r in current.latest_versions(df).collect()}
        assert got == want


@SETTINGS
@given(st.lists(delivery, min_size=1, max_size=25))
def test_first_delivery_is_idempotent(spark, draws):
    df = frame(spark, rows_from(draws))
    once = sorted(map(tuple, current.first_deliveries(df).collect()), key=repr)
    twice = sorted(map(tuple, current.first_deliveries(current.first_deliveries(df)).collect()), key=repr)
    assert once == twice
    assert len({r[0] for r in once}) == len(once)


@SETTINGS
@given(st.lists(delivery, min_size=1, max_size=15))
def test_enriching_before_or_after_fan_out_agrees(spark, draws):
    df = current.latest_versions(frame(spark, rows_from(draws)))
    tax, gaz, lex = taxonomy(spark), gazetteer(spark), lexicon(spark)
    cols = ["id", "author_name", "entity_company", "entity_place", "key_words", "category"]
    before = explode_authors(enrich(df, tax, gaz, lex)).select(*cols)
    after = enrich(explode_authors(df), tax, gaz, lex).select(*cols)
    assert sorted(map(tuple, before.collect()), key=repr) == sorted(map(tuple, after.collect()), key=repr)
