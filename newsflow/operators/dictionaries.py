"""Small configuration tables compiled into column expressions.

The taxonomy, gazetteer and lexicon are configuration: a few dozen to a few
thousand rows that do not grow with the article data.  They are read with
Spark, checked for size, brought to the driver once and compiled into
literal expressions, so the per-article work runs as generated JVM code with
no Python and no join.  A table over the limit raises ``TooLarge``; callers then
join it to the texts instead (see ``dictionary_joins``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import TOKEN_PATTERN

MAX_DICTIONARY_ROWS = 20_000


class TooLarge(ValueError):
    """The table has too many rows to be compiled into an expression."""


def collect_small(df: DataFrame, what: str, limit: int = MAX_DICTIONARY_ROWS) -> list:
    """Collect a configuration table after proving it is small."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLarge(f"{what} has more than {limit} rows; it is not a small dictionary")
    return rows


def split_tokens(text: str) -> list[str]:
    """Tokenise a dictionary entry the same way the text is tokenised."""
    import regex

    return regex.findall(TOKEN_PATTERN, text)


@dataclass(frozen=True)
class Category:
    name: str
    priority: int
    keywords: tuple[str, ...]


def compile_taxonomy(taxonomy: DataFrame) -> list[Category]:
    """Categories in priority order with their distinct lower-cased keywords.

    A category's priority is the smallest listed for it; a repeated
    (category, keyword) row counts once.
    """
    rows = collect_small(
        taxonomy.select("category", "priority", F.lower("keyword").alias("keyword")).distinct(),
        "taxonomy",
    )
    by_cat: dict[str, list] = {}
    prio: dict[str, int] = {}
    for r in rows:
        if r["category"] is None or r["keyword"] is None:
            continue
        by_cat.setdefault(r["category"], [])
        if r["keyword"] not in by_cat[r["category"]]:
            by_cat[r["category"]].append(r["keyword"])
        p = r["priority"] if r["priority"] is not None else 1 << 30
        prio[r["category"]] = min(prio.get(r["category"], p), p)
    cats = [Category(c, prio[c], tuple(sorted(k))) for c, k in by_cat.items()]
    return sorted(cats, key=lambda c: (c.priority, c.name))


@dataclass(frozen=True)
class Phrase:
    text: str
    label: str
    tokens: tuple[str, ...]


def compile_gazetteer(gazetteer: DataFrame) -> list[Phrase]:
    """Phrases with their tokens, longest first (ties by text) so the first
    match at a position is the longest one."""
    rows = collect_small(gazetteer.select("phrase", "label"), "gazetteer")
    phrases = []
    for r in rows:
        if r["phrase"] is None or r["label"] is None:
            continue
        toks = tuple(split_tokens(r["phrase"]))
        if toks:
            phrases.append(Phrase(r["phrase"], r["label"], toks))
    return sorted(phrases, key=lambda p: (-len(p.tokens), p.text))


def compile_lexicon(lexicon: DataFrame, tags: tuple[str, ...]) -> list[str]:
    """Lower-cased lexicon words carrying any of ``tags``."""
    rows = collect_small(
        lexicon.where(F.col("tag").isin(list(tags))).select(F.lower("word").alias("w")).distinct(),
        "lexicon",
    )
    return sorted(r["w"] for r in rows if r["w"] is not None)
