"""Conformed names, suggested entities and small rules of the feed and archive."""

import os
import unicodedata
from collections import Counter, defaultdict

import regex

from newsflow.operators.suggestions import entity_suggestions
from newsflow.plans import loads, warehouse
from newsflow.sources.tables import Tables


def normal(name):
    return regex.sub(r"\p{White_Space}+", " ", unicodedata.normalize("NFC", name).lower()).strip() if name else ""


def test_conformed_star_counts_spellings_as_one(spark, data_root):
    base = os.path.join(data_root, "odd")
    t = Tables(spark, base)
    rows = [tuple(r) for r in warehouse.star_tables(t.articles, t)["curated"].collect()]
    names = []
    for place in (0, 1):
        used, groups = Counter(r[place] for r in rows if normal(r[place])), defaultdict(list)
        for name, n in used.items():
            groups[normal(name)].append((-n, name))
        names.append({key: min(found)[1] for key, found in groups.items()})
    want = Counter((names[0][normal(a)], names[1][normal(s)], c) for a, s, c in rows if normal(a) and normal(s))
    found = loads.conformed_star(spark, base).collect()
    assert {tuple(r)[:3]: r.n_news for r in found} == dict(want) and len(found) == len(want)


def test_suggested_entities(spark):
    gazetteer = spark.createDataFrame([("Vela", "ORG"), ("Vela Sound", "LOC")], "phrase string, label string")
    texts = [
        "New Horizon met Ada  Lovelace Byron today. Big News for Ada Lovelace, Mission Control",
        "we saw Ada Lovelace near Vela Sound Bay Area! Old Town stays. X Ada-Lovelace", "Ada Lovelace", None, "", "the Éa Ýb",
    ]
    articles = spark.createDataFrame([(i, None if i == 1 else "A", text) for i, text in enumerate(texts)], "id long, news_site string, summary string")
    found = {r.phrase: (r.n_articles, r.n_sites) for r in entity_suggestions(articles, gazetteer).collect()}
    assert found == {
        "Ada Lovelace Byron": (1, 1), "Ada Lovelace": (2, 1), "Mission Control": (1, 1), "Bay Area": (1, 0), "Éa Ýb": (1, 1),
    }


def test_archive_without_publication_years_has_no_latest_one(spark, data_root, tmp_path):
    for name in ("articles", "taxonomy", "gazetteer", "lexicon"):
        table = spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet"))
        rows = table.selectExpr("* EXCEPT (published_at)", "'not a date' AS published_at").limit(20) if name == "articles" else table
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert warehouse.archive_year_slice(spark, str(tmp_path)).count() == 0
