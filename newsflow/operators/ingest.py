"""Ingestion: raw feed responses to landed article records."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.sources.feed import RESOURCE_TYPES, parse_pages, unnest
from newsflow.sources.landing import INGESTED_SCHEMA, write_landing

LANDED_COLUMNS = [f.name for f in INGESTED_SCHEMA.fields]


def land_records(pages: DataFrame, resource: str = "articles") -> DataFrame:
    """One row per distinct record id of ``resource``: its first occurrence
    in feed order (requested_at, page_id, position), fields as delivered and
    ``type`` set from the resource.  Records without an id are dropped."""
    kind = RESOURCE_TYPES.get(resource, resource)
    scoped = pages.where(F.col("resource") == resource)
    recs = unnest(parse_pages(scoped), ["page_id", "requested_at"]).where(F.col("id").isNotNull())
    w = Window.partitionBy("id").orderBy("requested_at", "page_id", "position")
    first = recs.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return first.withColumn("type", F.lit(kind)).select(*LANDED_COLUMNS)


def skip_reasons(pages: DataFrame, resource: str = "articles") -> DataFrame:
    """Responses of ``resource`` that add no record, counted by reason:
    'status' (not 200), 'unparsable' (no JSON envelope with results) and
    'empty' (an empty results array)."""
    parsed = parse_pages(pages.where(F.col("resource") == resource))
    reason = (
        F.when(F.col("status") != 200, "status")
        .when(~F.col("ok"), "unparsable")
        .when(F.size("env.results") == 0, "empty")
    )
    return parsed.select(reason.alias("reason")).where(F.col("reason").isNotNull()).groupBy("reason").count()


@dataclass
class IngestReport:
    resource: str
    n_unique: int
    written: bool
    skipped: dict = field(default_factory=dict)


def ingest(pages: DataFrame, landing_path: str, resource: str = "articles") -> IngestReport:
    """Land the first delivery of every record of ``resource`` as JSON Lines.

    The landing is replaced as a whole, so a rerun after a stop writes the
    same files.  When no record qualifies nothing is written and the earlier
    landing stays.  The landed rows are persisted between the emptiness check
    and the write so the feed is parsed once.
    """
    landed = land_records(pages, resource).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        skipped = {r["reason"]: r["count"] for r in skip_reasons(pages, resource).collect()}
        if landed.isEmpty():
            return IngestReport(resource, 0, False, skipped)
        write_landing(landed, landing_path)
        n = landed.count()
        return IngestReport(resource, n, True, skipped)
    finally:
        landed.unpersist()
