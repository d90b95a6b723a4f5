"""Resolving delivered rows to one row per article.

The landed ``articles`` table holds every delivery: exact copies of stored
rows, the same id on two pages of one run, and later re-deliveries.  A stored
row is identified by (run_id, page_offset, position); rows equal in those are
copies.

All pickers below follow one plan shape that stays cheap when one id or one
group of copies is huge:

1. decide which delivery wins using only the narrow key columns, with
   aggregations that combine map-side before they shuffle;
2. fetch the winning full rows with a semi join on the row identity, which
   is unique, so the wide rows are shuffled once and never grouped by a hot
   key;
3. collapse the copies of the winner with a de-duplication on the same key
   the semi join already partitioned by (no further exchange).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_KEY = ["run_id", "page_offset", "position"]
FEED_ORDER = ["fetched_at", "run_id", "page_offset", "position"]


def _fetch_rows(articles: DataFrame, winners: DataFrame) -> DataFrame:
    """Full stored rows for the winning row identities, copies collapsed."""
    picked = articles.join(winners.select(*ROW_KEY), ROW_KEY, "left_semi")
    return picked.dropDuplicates(ROW_KEY)


def _packed(high: str, low: str, low_digits: int) -> F.Column:
    """(high, low) as one DECIMAL(38,0) ordered like the pair, so max/min
    run as hash aggregates (a struct key forces sort-based aggregation).
    ``low`` must be a non-negative integer below 10**low_digits."""
    scale = F.lit(10 ** low_digits).cast("decimal(38,0)")
    return F.col(high).cast("decimal(38,0)") * scale + F.col(low).cast("decimal(38,0)")


def _low_part(packed: str, low_digits: int) -> F.Column:
    return F.pmod(F.col(packed), F.lit(10 ** low_digits).cast("decimal(38,0)")).cast("long")


def _place(packed: str) -> list[F.Column | str]:
    """The row identity of a run's row from its packed page offset and position."""
    offset = F.floor(F.col(packed) / F.lit(10 ** 10).cast("decimal(38,0)")).cast("long")
    return ["run_id", offset.alias("page_offset"), _low_part(packed, 10).cast("int").alias("position")]


def latest_versions(articles: DataFrame) -> DataFrame:
    """Current state of each article.

    For each id the winning run is the run of its latest delivery (greatest
    fetched_at, ties to the greater run_id); within that run the first row in
    feed order (smallest page_offset, then position) wins.  One row per id
    with the stored columns unchanged.

    Ordering keys are packed into decimals (fetched_at micros with run_id;
    page_offset with position), so both decisions are hash aggregates with a
    map-side combine over three narrow columns.
    """
    keys = articles.select("id", *ROW_KEY, F.unix_micros("fetched_at").alias("t"))
    last_run = keys.groupBy("id").agg(F.max(_packed("t", "run_id", 18)).alias("k")).select(
        "id", _low_part("k", 18).alias("run_id")
    )
    first_in_run = (
        keys.join(last_run, ["id", "run_id"], "left_semi")
        .groupBy("id", "run_id")
        .agg(F.min(_packed("page_offset", "position", 10)).alias("k"))
        .select("id", *_place("k"))
    )
    return _fetch_rows(articles, first_in_run)


def first_deliveries(articles: DataFrame) -> DataFrame:
    """The first delivered row of each id in feed order
    (fetched_at, run_id, page_offset, position), columns as stored.

    ``row_number() = 1`` is planned as a window group limit that also runs
    before the shuffle, so each map task forwards at most one row per id and
    a hot id or a pile of copies is cut down before it moves.
    """
    w = Window.partitionBy("id").orderBy(*FEED_ORDER)
    return articles.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def version_history(articles: DataFrame) -> DataFrame:
    """Every state an article was in, with the span in which it was current.

    A run delivers the first row that it holds of an id, at the id's latest
    arrival in that run.  A delivery is a new ``version`` if anything but the
    fetch columns differs from the delivery before it; it ends (``valid_to``)
    when the next version arrives.  The last version, whose ``valid_to`` is
    null, is the row that :func:`latest_versions` picks.
    """
    deliveries = articles.groupBy("id", "run_id").agg(
        F.min(_packed("page_offset", "position", 10)).alias("k"), F.max("fetched_at").alias("valid_from")
    ).select("id", *_place("k"), "valid_from")
    rows = articles.join(deliveries, ["id", *ROW_KEY]).dropDuplicates(ROW_KEY)
    content = F.struct(*[c for c in articles.columns if c not in FEED_ORDER])
    in_order = Window.partitionBy("id").orderBy("valid_from", "run_id")
    changed = rows.withColumn("_new", ~content.eqNullSafe(F.lag(content).over(in_order))).where("_new").drop("_new")
    return changed.withColumns({
        "version": F.row_number().over(in_order),
        "valid_to": F.lead("valid_from").over(in_order),
    })
