"""Tokens and text normal forms as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# White space as Unicode has it, no-break spaces included.
WHITE_SPACE = r"(?U)\s"


def tokens(text: Column | str) -> Column:
    """Tokens of ``text`` as written (array<string>; empty for null text)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def lower_tokens(text: Column | str) -> Column:
    """Tokens of ``text`` lower-cased one by one."""
    return F.transform(tokens(text), lambda t: F.lower(t))


def is_blank_text(text: Column | str) -> Column:
    """True for null or empty text: the inputs analysis skips."""
    col = F.col(text) if isinstance(text, str) else text
    return col.isNull() | (col == F.lit(""))


def is_white_space(col: Column) -> Column:
    """True for text of white space only, the empty text included."""
    return col.rlike(f"^{WHITE_SPACE}*$")


def collapse_spaces(col: Column) -> Column:
    """Lower-case, collapse white space runs to one space and trim."""
    return F.trim(F.regexp_replace(F.lower(col), WHITE_SPACE + "+", " "))


def sorted_join(values: Column, empty: str = "None") -> Column:
    """Distinct values sorted by code point and joined with ', '.

    ``empty`` stands in for an empty set, so the string form keeps the
    difference between "nothing found" and "nothing analysed".
    """
    joined = F.array_join(F.array_sort(F.array_distinct(values)), ", ")
    return F.when(F.size(values) == 0, F.lit(empty)).otherwise(joined)


def sql_string(value: str) -> str:
    """Quote a Python string as a Spark SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda
    variable.  Inside higher-order functions the optimizer may otherwise
    inline a shared sub-expression (such as a token array) into every lambda
    call, and a filter pushed below a projection would inline it again."""
    return F.element_at(F.transform(F.array(value), body), 1)
