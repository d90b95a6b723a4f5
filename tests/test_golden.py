"""Ten hand-written feed records with answers derived by hand."""

import pytest
from pyspark.sql import functions as F

from newsflow.operators import reports, star
from newsflow.operators.current import first_deliveries
from newsflow.operators.curate import curated_articles

from .test_semantics import article, frame

# Category, priority, keywords.
TAXONOMY = [("skies", 1, ["telescope", "comet"]), ("flights", 2, ["launch", "crew"]), ("business", 3, ["investors", "insurance premium"])]


@pytest.fixture(scope="module")
def curated(spark):
    tax = spark.createDataFrame(
        [(c, p, k) for c, p, ks in TAXONOMY for k in ks], "category string, priority int, keyword string"
    )
    gaz = spark.createDataFrame([], "phrase string, label string")
    lex = spark.createDataFrame([], "word string, tag string")
    # Made-up records: (id, summary, site, published_at, authors), in feed order.
    records = [
        (1, "A telescope follows a comet.", "A", "2023-01-15T10:00:00Z", ("Ana", "Ben")),
        (2, "The launch carries a crew.", "A", "2024-01-20T08:00:00Z", ("Ana",)),
        (2, "Redelivered copy.", "B", "2024-01-19T08:00:00Z", ("Cy",)),
        (3, "Comet dust, seen twice.", "B", "2024-02-01T00:00:00Z", ("Ben",)),
        (4, "Crew returns.", "B", "2024-02-10T09:00:00Z", ("Cy",)),
        (5, "", "B", "2024-03-05T09:00:00Z", ("Cy",)),
        (6, "Nothing new.", "A", "2024-03-06T09:00:00Z", ()),
        (7, None, None, "2024-03-07T09:00:00Z", ("Ana",)),
        (8, "Investors wait.", "A", "2024-01-31T23:30:00-05:00", (None,)),
        (9, "Launch after launch.", "A", "2024-01-25T09:00:00Z", ("Ana",)),
    ]
    rows = [article(i, s, run=1, offset=0, pos=n, minutes=n, authors=a, site=site, published=pub)
            for n, (i, s, site, pub, a) in enumerate(records)]
    landed = first_deliveries(frame(spark, rows))
    return curated_articles(landed, tax, gaz, lex).persist()


def test_row_counts_and_labels(curated):
    assert curated.count() == 9
    labels = {r.id: r.category for r in curated.select("id", "category").distinct().collect()}
    assert labels == {1: "skies", 2: "flights", 3: "skies", 4: "flights", 5: "", 7: "",
                      8: "business", 9: "flights"}


def test_trends(curated):
    moy = {tuple(r) for r in reports.topic_trend_month_of_year(curated).collect()}
    assert moy == {(1, "flights", 2), (1, "skies", 2), (2, "business", 1), (2, "flights", 1),
                   (2, "skies", 1), (3, "", 2)}
    monthly = {(r.month.strftime("%Y-%m"), r.category, r.n) for r in reports.topic_trend_monthly(curated).collect()}
    assert monthly == {("2023-01", "skies", 2), ("2024-01", "flights", 2), ("2024-02", "business", 1),
                       ("2024-02", "flights", 1), ("2024-02", "skies", 1), ("2024-03", "", 2)}


def test_sources_and_star(curated):
    assert {tuple(r) for r in reports.active_sources(curated).collect()} == {("A", 5), ("B", 3), (None, 1)}
    da, ds, dc = star.dim_author(curated), star.dim_site(curated), star.dim_category(curated)
    assert sorted(map(tuple, da.collect()), key=lambda r: r[0]) == [(1, None), (2, "Ana"), (3, "Ben"), (4, "Cy")]
    assert sorted(map(tuple, ds.collect()), key=lambda r: r[0]) == [(1, None), (2, "A"), (3, "B")]
    assert sorted(map(tuple, dc.collect())) == [(1, ""), (2, "business"), (3, "flights"), (4, "skies")]
    fact = {tuple(r) for r in star.fact_news(curated, da, ds, dc).collect()}
    assert fact == {(2, 2, 3, 2, 2, 3), (2, 2, 4, 1, 3, 3), (3, 2, 4, 1, 3, 3), (3, 3, 4, 1, 3, 3),
                    (4, 3, 1, 1, 1, 3), (4, 3, 3, 1, 2, 3)}
    rows = {tuple(r) for r in star.fact_news(curated, da, ds, dc, totals="rows").collect()}
    assert {r[:3] + r[4:] for r in rows} == {(2, 2, 3, 3, 4), (2, 2, 4, 3, 4), (3, 2, 4, 3, 4), (3, 3, 4, 3, 3),
                                             (4, 3, 1, 1, 3), (4, 3, 3, 3, 3)}
    by_article = curated.groupBy("news_site").agg(F.countDistinct("id").alias("n"))
    assert dict(map(tuple, by_article.collect()))["A"] == 4
