"""Topic scoring and labelling against a keyword taxonomy.

Two matching modes:

* ``token``: a keyword hits every token that contains it as a substring
  ("star" hits "startup"); keywords with white space never hit.  A token
  counts once per keyword, and a keyword listed in two categories scores for
  both.
* ``phrase``: a keyword hits wherever its own token sequence occurs
  consecutively among the text's tokens, so multi-word keywords count and
  "telescope" does not hit "telescopes".

Both are compiled to higher-order SQL functions over the token array, one
pass per category, with no Python at run time and no shuffle: scoring is a
narrow transformation that scales with the number of executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import is_blank_text, let, lower_tokens
from newsflow.operators.dictionaries import Category, TooLarge, compile_taxonomy, split_tokens
from newsflow.operators.dictionary_joins import best_categories, keyword_scores

TOKEN = "token"
PHRASE = "phrase"


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols) if cols else F.lit(0)


def _token_mode_score(toks: Column, keywords: tuple[str, ...]) -> Column:
    usable = [k for k in keywords if k and not any(ch.isspace() for ch in k)]
    if not usable:
        return F.lit(0).cast("long")
    return F.aggregate(
        toks,
        F.lit(0).cast("long"),
        lambda acc, t: acc + _sum([F.when(t.contains(k), 1).otherwise(0) for k in usable]),
    )


def _phrase_hits(toks: Column, parts: list[str]) -> Column:
    m = len(parts)
    if m == 1:
        return F.size(F.filter(toks, lambda t: t == F.lit(parts[0])))
    n = F.size(toks)

    def at(i: Column) -> Column:
        return reduce(lambda a, b: a & b, [toks[i + j] == F.lit(p) for j, p in enumerate(parts)])

    return F.when(n >= m, F.size(F.filter(F.sequence(F.lit(0), n - m), at))).otherwise(0)


def _phrase_mode_score(toks: Column, keywords: tuple[str, ...]) -> Column:
    hits = []
    for k in keywords:
        parts = [p.lower() for p in split_tokens(k)]
        if parts:
            hits.append(_phrase_hits(toks, parts))
    return _sum(hits).cast("long")


def score_column(toks: Column, categories: list[Category], mode: str = TOKEN) -> Column:
    """array<struct<category, priority, score>> for every category, in
    priority order.  ``toks`` (lower-cased tokens) is evaluated once per row."""
    scorer = _token_mode_score if mode == TOKEN else _phrase_mode_score
    if mode not in (TOKEN, PHRASE):
        raise ValueError(f"unknown match mode {mode!r}")
    return let(
        toks,
        lambda t: F.array(
            *[
                F.struct(
                    F.lit(c.name).alias("category"),
                    F.lit(c.priority).alias("priority"),
                    scorer(t, c.keywords).alias("score"),
                )
                for c in categories
            ]
        ),
    )


def label_from_scores(scores: Column, text: Column, default_label: str | None = None) -> Column:
    """Best category: highest score, ties to the smallest priority.

    Null or empty text gives ''.  With ``default_label``, text without any
    hit gets that label instead of the priority-1 category.
    """
    ranked = F.transform(
        scores, lambda s: F.struct(s["score"].alias("s"), (-s["priority"]).alias("p"), s["category"].alias("c"))
    )
    best = F.array_max(ranked)
    label = best["c"]
    if default_label is not None:
        label = F.when(best["s"] > 0, label).otherwise(F.lit(default_label))
    return F.when(is_blank_text(text), F.lit("")).otherwise(label)


def topic_scores(articles: DataFrame, taxonomy: DataFrame, text: str = "summary", mode: str = TOKEN) -> DataFrame:
    """One row per (id, category) with the keyword hit score, for articles
    whose text is neither null nor empty.  With a taxonomy too large to
    compile, only categories with a hit have rows."""
    try:
        cats = compile_taxonomy(taxonomy)
    except TooLarge:
        return keyword_scores(articles, taxonomy, text, phrases=mode == PHRASE)
    return (
        articles.where(~is_blank_text(F.col(text)))
        .select("id", lower_tokens(text).alias("_ltoks"))
        .select("id", F.inline(score_column(F.col("_ltoks"), cats, mode)))
        .select("id", "category", "score")
    )


def with_topic(
    df: DataFrame,
    taxonomy: DataFrame | list[Category],
    text: str = "summary",
    mode: str = TOKEN,
    out: str = "category",
    default_label: str | None = None,
) -> DataFrame:
    """Add the topic label of ``text`` as column ``out``.  A taxonomy too large
    to compile is joined, which needs a unique ``id``."""
    try:
        cats = taxonomy if isinstance(taxonomy, list) else compile_taxonomy(taxonomy)
    except TooLarge:
        best, first = best_categories(keyword_scores(df, taxonomy, text, phrases=mode == PHRASE), taxonomy)
        label = F.coalesce(out, F.lit(first if default_label is None else default_label))
        found = df.join(best.withColumnRenamed("category", out), "id", "left")
        return found.withColumn(out, F.when(is_blank_text(F.col(text)), F.lit("")).otherwise(label))
    tmp = "_ltoks_" + out
    withtoks = df.withColumn(tmp, lower_tokens(text))
    scores = score_column(F.col(tmp), cats, mode)
    return withtoks.withColumn(out, label_from_scores(scores, F.col(text), default_label)).drop(tmp)


def topic_labels(articles: DataFrame, taxonomy: DataFrame, text: str = "summary", mode: str = TOKEN) -> DataFrame:
    """One row per article: id and its topic label."""
    return with_topic(articles.select("id", text), taxonomy, text, mode).select("id", "category")
