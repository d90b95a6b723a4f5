"""Parsing of the feed's ISO 8601 time strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted form: YYYY-MM-DDTHH:MM:SS, an optional fraction of 1 to 6 digits,
# then Z or a +HH:MM / -HH:MM offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_instant(col: Column | str) -> Column:
    """The UTC instant of an ISO 8601 string, or null when it does not parse.

    Null, empty and malformed text and impossible dates all give null; the
    session time zone must be UTC for the calendar functions downstream.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_INSTANT), F.try_to_timestamp(c, F.lit(ISO_FORMAT)))


def strict_instant(col: Column | str) -> Column:
    """Like :func:`parse_instant` but fails the job on a value that is not
    null and does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = parse_instant(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparsable timestamp: "), c)),
    ).otherwise(parsed)


def month_start(ts: Column) -> Column:
    """First instant (UTC midnight of day 1) of the calendar month."""
    return F.date_trunc("month", ts)
