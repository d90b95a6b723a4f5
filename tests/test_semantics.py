"""Small hand-built inputs with known answers, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from newsflow.functions.times import parse_instant
from newsflow.operators import current, entities, topics
from newsflow.operators.curate import curated_articles, explode_authors
from newsflow.operators.star import dense_keys, fact_news, key_violations

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)

ARTICLE_SCHEMA = (
    "id bigint, title string, authors array<struct<name:string,socials:struct<x:string,linkedin:string>>>, "
    "news_site string, summary string, published_at string, updated_at string, featured boolean, type string, "
    "run_id bigint, page_offset bigint, position int, fetched_at timestamp"
)


def article(id, summary="text", run=1, offset=0, pos=0, minutes=0, authors=("Ana",), site="A",
            published="2024-01-15T10:00:00Z", title="t"):
    auth = None if authors is None else [(a, None) for a in authors]
    return (id, title, auth, site, summary, published, published, False, "article",
            run, offset, pos, T0 + dt.timedelta(minutes=minutes))


def frame(spark, rows):
    return spark.createDataFrame(rows, ARTICLE_SCHEMA)


TAXONOMY = [
    ("science", 1, "research"), ("science", 1, "telescope"), ("science", 1, "space laboratory"),
    ("missions", 2, "launch"), ("missions", 2, "crew"), ("missions", 2, "mars"),
    ("astronomy", 7, "star"), ("astronomy", 7, "telescope"), ("astronomy", 7, "radio telescope"),
    ("climate", 8, "sea ice"), ("climate", 8, "ozone layer"),
    ("planetary", 9, "Mars"), ("planetary", 9, "rover"), ("planetary", 9, "rover"),
]


def taxonomy(spark):
    return spark.createDataFrame(TAXONOMY, "category string, priority int, keyword string")


def gazetteer(spark):
    rows = [("Kestrel", "ORG"), ("Kestrel Dynamics", "ORG"), ("Vela", "GPE"), ("Vela Sound", "LOC"),
            ("Zoë Marchetti", "PERSON"), ("Pad 9 Complex", "FAC"), ("Jun Okada-Brandt", "PERSON")]
    return spark.createDataFrame(rows, "phrase string, label string")


def lexicon(spark):
    rows = [("launch", "NOUN"), ("launch", "VERB"), ("new", "ADJ"), ("plans", "VERB"), ("mars", "PROPN"),
            ("crew", "NOUN")]
    return spark.createDataFrame(rows, "word string, tag string")


def test_latest_versions_pick_last_run_then_first_in_run(spark):
    rows = [
        article(1, "old", run=1, offset=0, pos=3, minutes=0),
        article(1, "late page", run=2, offset=50, pos=1, minutes=30),
        article(1, "first page", run=2, offset=0, pos=7, minutes=20),
        article(1, "first page", run=2, offset=0, pos=7, minutes=20),  # exact copy
        article(2, "tie a", run=3, offset=0, pos=0, minutes=40),
        article(2, "tie b", run=4, offset=0, pos=0, minutes=40),       # same time, greater run wins
    ]
    got = {r.id: r.summary for r in current.latest_versions(frame(spark, rows)).collect()}
    assert got == {1: "first page", 2: "tie b"}


def test_first_deliveries_use_feed_order_not_update_time(spark):
    rows = [
        article(1, "second", run=2, minutes=10),
        article(1, "first", run=1, offset=100, minutes=5),
        article(1, "first", run=1, offset=100, minutes=5),
    ]
    got = current.first_deliveries(frame(spark, rows)).collect()
    assert [(r.id, r.summary) for r in got] == [(1, "first")]


def test_topic_scores_token_mode(spark):
    rows = [article(1, "Startup research: telescopes launch, relaunch! Launch")]
    scores = {r.category: r.score for r in topics.topic_scores(frame(spark, rows), taxonomy(spark)).collect()}
    # research 1 + telescope inside "telescopes" 1; launch inside launch/relaunch/Launch = 3;
    # star inside "Startup" = 1 plus telescope 1; multi-word keywords never hit.
    assert scores == {"science": 2, "missions": 3, "astronomy": 2, "climate": 0, "planetary": 0}


def test_topic_label_ties_blank_and_none(spark):
    rows = [
        article(1, "star crew"),          # astronomy 1, missions 1 -> missions (priority 2 < 7)
        article(2, "   "),                # no hits -> priority-1 category
        article(3, "None"),               # the text 'None' has no hits either
        article(4, ""),                   # empty -> ''
        article(5, None),                 # null -> ''
        article(6, "Mars rover"),         # missions 1, planetary 2 -> planetary
    ]
    got = {r.id: r.category for r in topics.topic_labels(frame(spark, rows), taxonomy(spark)).collect()}
    assert got == {1: "missions", 2: "science", 3: "science", 4: "", 5: "", 6: "planetary"}


def test_phrase_mode_counts_whole_words_and_phrases(spark):
    rows = [article(1, "Sea-ice and sea ice; radio telescope telescopes. sea sea ice")]
    scores = {r.category: r.score for r in topics.topic_scores(frame(spark, rows), taxonomy(spark), mode="phrase").collect()}
    assert scores["climate"] == 3
    assert scores["astronomy"] == 2  # "radio telescope" and "telescope"; not "telescopes"
    assert scores["science"] == 1
    labels = {r.id: r.category for r in topics.topic_labels(frame(spark, rows), taxonomy(spark), mode="phrase").collect()}
    assert labels == {1: "climate"}


def test_entity_spans_leftmost_longest(spark):
    decomposed = "Zoë Marchetti"  # made-up name in decomposed Unicode form
    rows = [article(1, f"Kestrel  Dynamics met Kestrel at Vela Sound, near Vela. {decomposed} and Zoë Marchetti; "
                       "Pad 9 Complex. kestrel dynamics. Jun Okada Brandt")]
    spans = [(r.start, r.text, r.label) for r in
             entities.entity_spans(frame(spark, rows), gazetteer(spark)).orderBy("start").collect()]
    assert spans == [
        (0, "Kestrel Dynamics", "ORG"), (3, "Kestrel", "ORG"), (5, "Vela Sound", "LOC"), (8, "Vela", "GPE"),
        (12, "Zoë Marchetti", "PERSON"), (14, "Pad 9 Complex", "FAC"), (19, "Jun Okada-Brandt", "PERSON"),
    ]


def test_curated_columns_and_sentinels(spark):
    rows = [
        article(1, "Kestrel plans a new launch. Launch crew at Vela Sound", authors=("Ana", "Ben")),
        article(2, "", authors=("Cy",)),
        article(3, None, authors=None),
        article(4, "nothing here", authors=()),
        article(5, "launch", authors=(None,)),
    ]
    cur = curated_articles(frame(spark, rows), taxonomy(spark), gazetteer(spark), lexicon(spark))
    got = {(r.id, r.author_name): r for r in cur.collect()}
    assert set(got) == {(1, "Ana"), (1, "Ben"), (2, "Cy"), (5, None)}
    r = got[(1, "Ana")]
    assert (r.entity_company, r.entity_people, r.entity_place) == ("Kestrel", "None", "Vela Sound")
    assert r.key_words == "Launch, crew, launch, new"
    assert r.category == "missions"
    e = got[(2, "Cy")]
    assert (e.entity_company, e.key_words, e.category) == ("None", "None", "")


def test_keep_authorless_fanout(spark):
    rows = [article(1, authors=None), article(2, authors=()), article(3, authors=("A", "A"))]
    out = explode_authors(frame(spark, rows), keep_authorless=True).select("id", "author_name").collect()
    assert sorted((r.id, r.author_name) for r in out) == [(1, None), (2, None), (3, "A"), (3, "A")]


def test_parse_instant_rule(spark):
    values = ["2024-01-31T23:30:00-05:00", "2022-12-25T15:30:37.432795Z", "2023-10-30T10:31:41+00:00",
              "2024-13-45T00:00:00Z", "2024-02-30T00:00:00Z", "not a date", "", None, "31/12/2023 10:00",
              "2022-12-25T15:30:37.1234567Z", "2022-12-25 15:30:37Z"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.t for r in df.select(parse_instant("s").alias("t")).collect()]
    assert got[:3] == [dt.datetime(2024, 2, 1, 4, 30), dt.datetime(2022, 12, 25, 15, 30, 37, 432795),
                       dt.datetime(2023, 10, 30, 10, 31, 41)]
    assert got[3:] == [None] * 8


def test_dense_keys_match_across_partitioning(spark):
    names = [(f"n{i % 97:03d}",) for i in range(500)] + [(None,), ("",), ("é",), ("Z",)]
    df = spark.createDataFrame(names, "name string")
    one = dense_keys(df, "name", "k").orderBy("k").collect()
    many = dense_keys(df, "name", "k", partitions=7).orderBy("k").collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in many]
    assert [r.k for r in one] == list(range(1, len(one) + 1))
    assert one[0].name is None and one[1].name == ""
    assert [r.name for r in one[1:]] == sorted(r.name for r in one[1:])


def test_fact_totals_and_key_checks(spark):
    cur = spark.createDataFrame(
        [("Ana", "A", "x"), ("Ana", "A", "x"), ("Ben", "A", "y"), ("Ben", "B", "y"), (None, "A", "x"), ("Cy", None, "x")],
        "author_name string, news_site string, category string",
    )
    da, ds, dc = (dense_keys(cur, c, k) for c, k in
                  [("author_name", "id_author"), ("news_site", "id_site"), ("category", "id_category")])
    cells = {tuple(r[:3]): tuple(r[3:]) for r in fact_news(cur, da, ds, dc).collect()}
    # keys: authors null=1 Ana=2 Ben=3 Cy=4; sites null=1 A=2 B=3; categories x=1 y=2
    assert cells == {(2, 2, 1): (2, 1, 2), (3, 2, 2): (1, 2, 2), (3, 3, 2): (1, 2, 1)}
    rows = {tuple(r[:3]): tuple(r[3:]) for r in fact_news(cur, da, ds, dc, totals="rows").collect()}
    assert rows[(2, 2, 1)] == (2, 2, 3)
    fact = fact_news(cur, da, ds, dc)
    broken = spark.createDataFrame([(7, "Ana"), (7, "Bo"), (8, "Ana")], "id_author int, author_name string")
    v = key_violations({"authors": (broken, "id_author", "author_name")}, fact)
    got = sorted(tuple(r) for r in v.collect())
    assert got == [("dimension_key", "authors", 7, 2), ("dimension_name", "authors", 7, 2),
                   ("orphan", "fact.id_author", 2, 1), ("orphan", "fact.id_author", 3, 2)]
