"""Fields and value types of feed records, and how they change between runs."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.session import saved, ship_package
from newsflow.sources.feed import parse_pages

NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
# float() of a long integer would lose its kind, and int() of many digits is slow.
READER = json.JSONDecoder(parse_int=lambda digits: 0, parse_float=lambda digits: 0.0, parse_constant=lambda name: 0.0)


def typed_paths(value, path: str = "") -> Iterator[tuple[str, str]]:
    """Path and type of a JSON value and of all values inside it."""
    yield path, NAMES[type(value)]
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from typed_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for inner in value:
            yield from typed_paths(inner, path + "[]")


def page_types(body: str) -> Counter:
    """How often each path and type occurs in the records of one response."""
    envelope, _ = READER.raw_decode(body.lstrip(" \t\r\n"))
    return Counter(typed for record in envelope["results"] for typed in typed_paths(record))


def record_types(pages: DataFrame) -> DataFrame:
    """(resource, run_id, path, type, n) over the records of all usable
    responses.  Each task counts its own pages first."""
    ship_package(pages.sparkSession)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = Counter()
            for resource, run, body in zip(rows["resource"], rows["run_id"], rows["body"]):
                found.update({(resource, run, *typed): n for typed, n in page_types(body).items()})
            yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["resource", "run_id", "path", "type", "n"])

    bodies = parse_pages(pages).where("ok").select("resource", "run_id", "body")
    types = bodies.mapInPandas(counted, "resource string, run_id long, path string, type string, n long")
    return types.groupBy("resource", "run_id", "path", "type").agg(F.sum("n").alias("n"))


def schema_drift(pages: DataFrame) -> DataFrame:
    """Value types per run next to those of the run before: (resource, run_id,
    path, type, n, prev_n).  A new type has prev_n 0, a vanished one n 0;
    prev_n is null in a resource's first run."""
    types = saved(record_types(pages), "record-types")
    begun = parse_pages(pages).where("ok").groupBy("resource", "run_id").agg(F.min("requested_at").alias("begun"))
    runs = begun.join(types.select("resource", "run_id").distinct(), ["resource", "run_id"], "left_semi")
    in_order = Window.partitionBy("resource").orderBy("begun", "run_id")
    runs = saved(runs.select("resource", "run_id", F.lag("run_id").over(in_order).alias("before"), F.lead("run_id").over(in_order).alias("after")), "feed-runs")
    # Each count is the present one of its run and the earlier one of the next.
    now = types.join(runs, ["resource", "run_id"])
    present = now.select("resource", "run_id", "path", "type", "n", F.lit(None).cast("long").alias("prev_n"))
    earlier = now.where("after IS NOT NULL").select("resource", F.col("after").alias("run_id"), "path", "type", F.lit(None).cast("long").alias("n"), F.col("n").alias("prev_n"))
    both = present.unionByName(earlier).groupBy("resource", "run_id", "path", "type").agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), F.max("prev_n").alias("prev_n"))
    return both.join(runs, ["resource", "run_id"]).select(
        "resource", "run_id", "path", "type", "n", F.when(F.col("before").isNotNull(), F.coalesce("prev_n", F.lit(0))).alias("prev_n")
    )
