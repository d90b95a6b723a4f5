"""The ``newsfeed`` data source over recorded responses (no network)."""

import json
import os
import tempfile

import pytest

from newsflow.operators.ingest import LANDED_COLUMNS
from newsflow.sources import rest_feed
from newsflow.sources.rest_feed import FeedReader, PageGroup


def add_records(folder, first, last):
    for resource in ("articles", "blogs", "reports"):
        with open(os.path.join(folder, f"{resource}.jsonl"), "a", encoding="utf-8") as fh:
            for i in range(first, last + 1):
                # made-up records for the test
                fh.write(json.dumps({"id": i, "title": f"t{i}", "news_site": "A", "summary": "s"}) + "\n")


def recorded(n=250, statuses=None):
    folder = tempfile.mkdtemp(prefix="feed-replay-")
    add_records(folder, 1, n)
    for (resource, offset), codes in (statuses or {}).items():
        with open(os.path.join(folder, f"{resource}-{offset}.status"), "w", encoding="utf-8") as fh:
            fh.write(" ".join(map(str, codes)))
    return folder


def read_feed(spark, folder, resource="articles", fetch="tests.replay_feed:fetch", **options):
    return rest_feed.read_feed(spark, folder, resource, fetch=fetch, **options)


def test_always_throttled_or_failing_page_fails_the_read(spark):
    for codes in ([429], [500], [404]):
        url = recorded(statuses={("articles", 100): codes})
        with pytest.raises(Exception) as err:
            read_feed(spark, url, page_size=100, max_retries=2, wait_seconds=0).collect()
        assert "offset 100" in str(err.value)


def test_pages_land_like_stored_responses(spark):
    from newsflow.operators.ingest import land_records

    pages = read_feed(spark, recorded(n=30), page_size=7, wait_seconds=0)
    landed = land_records(pages)
    assert landed.columns == LANDED_COLUMNS
    assert landed.count() == 30


def test_pages_cut_short_by_the_server_are_asked_for_to_their_end(monkeypatch):
    def at_most_four(self, offset, limit):
        records = [{"id": i} for i in range(offset, min(offset + min(limit, 4), 23))]
        return None, 200, json.dumps({"results": records}), 0

    monkeypatch.setattr(FeedReader, "_get", at_most_four)
    rows = FeedReader({"url": "http://feed.example"}).read(PageGroup(0, [(0, 10), (10, 10), (20, 10)]))
    assert [r["id"] for row in rows for r in json.loads(row[-1])["results"]] == list(range(23))
