"""Reports as they stood at the start of past months.

An article's current version changes only when rows of it arrive.  So each
article gives a few dated changes: one more in the new version's month and
category, one less in the old one's.  Their running sums are the report at
every date; no article is counted again for dates at which it did not change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.times import month_start, parse_instant
from newsflow.operators.current import ROW_KEY
from newsflow.operators.topics import with_topic
from newsflow.session import saved

DATED = "timestamp"


def _next_month(time: Column | str) -> Column:
    return F.add_months(F.date_trunc("month", time), 1).cast(DATED)


def versions_as_of(articles: DataFrame) -> DataFrame:
    """(id, as_of, run_id, page_offset, position): the row that is current at
    the start of a month, for months at whose start it may have changed.

    A row counts from the first month that begins after its arrival.  As in
    ``latest_versions`` the run that delivered last decides, and its first row
    in feed order, but only among the rows that had arrived by then.
    """
    place = F.struct("page_offset", "position")
    arrived = articles.groupBy("id", "run_id", _next_month("fetched_at").alias("as_of")).agg(F.max("fetched_at").alias("last"), F.min(place).alias("place"))
    so_far = Window.partitionBy("id", "run_id").orderBy("as_of")
    arrived = arrived.withColumn("place", F.min("place").over(so_far))
    until = Window.partitionBy("id").orderBy("as_of").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    current = F.max(F.struct("last", "run_id", "place")).over(until)
    dated = arrived.select("id", "as_of", current.alias("row")).distinct()
    return dated.select("id", "as_of", "row.run_id", "row.place.page_offset", "row.place.position")


def topic_trend_as_of(articles: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Articles per month and topic as counted at the start of each month:
    (as_of, month, category, n), for every month after the first arrival."""
    versions = saved(versions_as_of(articles), "dated-versions")
    rows = articles.join(versions.select(*ROW_KEY).distinct(), ROW_KEY, "left_semi").dropDuplicates(ROW_KEY)
    cells = with_topic(rows, taxonomy).select(*ROW_KEY, F.struct(month_start(parse_instant("published_at")).alias("month"), "category").alias("cell"))
    in_order = Window.partitionBy("id").orderBy("as_of")
    dated = versions.join(cells, ROW_KEY).select("as_of", "cell", F.lag("cell").over(in_order).alias("old"))
    moves = dated.where("NOT cell <=> old").select(
        "as_of", F.explode(F.array(F.struct("cell", F.lit(1).alias("n")), F.struct(F.col("old").alias("cell"), F.lit(-1).alias("n")))).alias("m")
    )
    changes = moves.where("m.cell IS NOT NULL").groupBy("as_of", "m.cell").agg(F.sum("m.n").alias("n"))

    # A count holds until the next change of its cell, or up to the last date.
    last = versions.agg(F.max("as_of")).first()[0]
    by_cell = Window.partitionBy("cell").orderBy("as_of")
    counts = changes.select(
        "as_of", "cell", F.sum("n").over(by_cell).alias("n"),
        F.coalesce(F.add_months(F.lead("as_of").over(by_cell), -1), F.lit(last).cast(DATED)).cast(DATED).alias("until"),
    )
    dates = F.sequence("as_of", "until", F.expr("INTERVAL 1 MONTH"))
    return counts.where("n > 0").select(F.explode(dates).alias("as_of"), "cell.month", "cell.category", "n")
