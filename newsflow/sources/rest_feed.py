"""A Spark data source that pages a REST news feed on the executors.

``spark.read.format("newsfeed")`` plans one input partition per group of
pages, so pages are fetched in parallel by the cluster rather than by one
machine, and yields one row per HTTP response with the same columns as the
stored ``feed_pages`` table; :mod:`newsflow.sources.feed` turns those into
records.

Options:

* ``url``: base URL; a page is requested as
  ``{url}/{resource}/?limit={limit}&offset={offset}``.
* ``fetch``: ``module:function`` to ask for pages instead of :func:`http_fetch`,
  with the same arguments and result, for services that need a login or
  another protocol.  The module must be importable on driver and executors.
* ``resource`` (``articles``, ``blogs`` or ``reports``), ``page_size``
  (default 10), ``offset`` (default 0) and ``limit`` (records; default: up to
  the envelope's ``count`` field, read from the first page on the driver, or
  without that field until a page comes back empty).
* ``max_parallel``: cap on concurrent page fetches (partitions), to respect
  the service's rate limits (default 8).
* ``max_retries`` (default 5) and ``wait_seconds`` (default 60): a throttled
  request (HTTP 429) is retried after the wait; other HTTP errors fail the
  read with the run, resource and offset in the message, so nothing is
  written by the failed job.
* ``run_id``: tag for the rows (default 0).

``spark.readStream.format("newsfeed")`` reads what is added to the end of a feed
that lists its oldest records first.  Its progress is the number of records read,
so a restarted query goes on where the last finished batch ended.
"""

from __future__ import annotations

import datetime as dt
import importlib
import itertools
import json
import time
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

FEED_SCHEMA = (
    "page_id bigint, run_id bigint, resource string, page_offset bigint, page_limit int, "
    "requested_at timestamp, status int, body string"
)


class FeedError(RuntimeError):
    pass


def http_fetch(url: str, resource: str, offset: int, limit: int, attempt: int, timeout: float = 30.0):
    """GET one page; returns (status, body)."""
    full = f"{url.rstrip('/')}/{resource}/?limit={limit}&offset={offset}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def fetcher(name: str | None):
    """The function that asks for a page: ``module:function`` or the default."""
    if not name:
        return http_fetch
    module, _, function = name.partition(":")
    return getattr(importlib.import_module(module), function)


def record_count(body: str) -> int:
    """Records in a response body; 0 when it is no envelope with results."""
    try:
        results = json.loads(body).get("results")
    except (ValueError, AttributeError):
        return 0
    return len(results) if isinstance(results, list) else 0


class PageGroup(InputPartition):
    """Pages that one task asks for: (offset, limit) each, or without an end
    every ``step`` records from ``start`` until a page is empty."""

    def __init__(self, index: int, pages: list[tuple[int, int]] | None, start: int = 0, step: int = 0):
        super().__init__(index)
        self.pages, self.start, self.step = pages, start, step


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.resource = options.get("resource", "articles")
        self.page_size = int(options.get("page_size", 10))
        self.offset = int(options.get("offset", 0))
        self.limit = int(options["limit"]) if "limit" in options else None
        self.max_parallel = int(options.get("max_parallel", 8))
        self.max_retries = int(options.get("max_retries", 5))
        self.wait = float(options.get("wait_seconds", 60))
        self.run_id = int(options.get("run_id", 0))
        self.fetch = options.get("fetch")

    def _get(self, offset: int, limit: int):
        fetch = fetcher(self.fetch)
        for attempt in range(self.max_retries + 1):
            requested = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            status, body = fetch(self.url, self.resource, offset, limit, attempt)
            if status != 429:
                return requested, status, body, attempt
            if attempt < self.max_retries:
                time.sleep(self.wait)
        raise FeedError(
            f"feed {self.resource} run {self.run_id} offset {offset}: still throttled after {self.max_retries} retries"
        )

    def page(self, offset: int, limit: int):
        """(request time, body) of a page that must succeed."""
        requested, status, body, _ = self._get(offset, limit)
        if status != 200:
            raise FeedError(f"feed {self.resource} run {self.run_id} offset {offset}: HTTP {status}")
        return requested, body

    def total(self) -> int | None:
        """Records in the feed, if its envelope tells."""
        envelope = json.loads(self.page(self.offset, self.page_size)[1])
        return None if envelope.get("count") is None else int(envelope["count"])

    def partitions(self):
        return self.groups(self.offset, self.total() if self.limit is None else self.offset + self.limit)

    def groups(self, start: int, end: int | None) -> list[PageGroup]:
        """The pages from ``start`` up to ``end``, dealt to at most ``max_parallel`` tasks."""
        if end is None:
            return [PageGroup(i, None, start + i * self.page_size, self.max_parallel * self.page_size) for i in range(self.max_parallel)]
        pages = [(o, min(self.page_size, end - o)) for o in range(start, end, self.page_size)]
        groups = min(self.max_parallel, len(pages))
        return [PageGroup(i, pages[i::groups]) for i in range(groups)]

    def read(self, partition: PageGroup):
        endless = partition.pages is None
        pages = ((o, self.page_size) for o in itertools.count(partition.start, partition.step)) if endless else partition.pages
        for first, limit in pages:
            offset, stop = first, first + limit
            while offset < stop:
                requested, body = self.page(offset, stop - offset)
                page_id = self.run_id * 1_000_000_000 + offset
                yield (page_id, self.run_id, self.resource, offset, stop - offset, requested, 200, body)
                # A server may give fewer records than asked for; the rest of the page is asked for next.
                given = record_count(body)
                if not given:
                    break
                offset += given
            if endless and offset == first:
                return


class FeedStreamReader(DataSourceStreamReader):
    """Records added to the end of a feed since the last batch."""

    def __init__(self, options: dict):
        self.pages = FeedReader(options)
        self.known = self.pages.offset

    def initialOffset(self) -> dict:
        return {"records": self.pages.offset}

    def latestOffset(self) -> dict:
        total = self.pages.total()
        if total is None:  # go on from the last known end until a page is empty
            total = self.known
            while given := record_count(self.pages.page(total, self.pages.page_size)[1]):
                total += given
        self.known = max(self.known, total)
        return {"records": self.known}

    def partitions(self, start: dict, end: dict) -> list[PageGroup]:
        return self.pages.groups(start["records"], end["records"])

    def read(self, partition: PageGroup):
        return self.pages.read(partition)


class FeedSource(DataSource):
    """``format("newsfeed")``: pages of one feed resource, one row per response."""

    @classmethod
    def name(cls):
        return "newsfeed"

    def schema(self):
        return FEED_SCHEMA

    def reader(self, schema):
        return FeedReader(self.options)

    def streamReader(self, schema):
        return FeedStreamReader(self.options)


def register(spark) -> None:
    """Register the ``newsfeed`` format with the session."""
    from newsflow.session import ship_package

    ship_package(spark)
    spark.dataSource.register(FeedSource)


def _options(reader, url: str, resource: str, options: dict):
    return reader.format("newsfeed").options(url=url, resource=resource, **{key: str(value) for key, value in options.items()})


def read_feed(spark, url: str, resource: str = "articles", **options):
    """Pages of ``resource`` as a DataFrame in the ``feed_pages`` shape."""
    register(spark)
    return _options(spark.read, url, resource, options).load()


def stream_feed(spark, url: str, resource: str = "articles", **options):
    """Pages with the records added to ``resource``, as a streaming DataFrame."""
    register(spark)
    return _options(spark.readStream, url, resource, options).load()
