"""Names that the entity dictionary lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import TOKEN_PATTERN, WHITE_SPACE, tokens
from newsflow.operators.entities import with_spans


def capitalised_phrases(text: str, spans: str) -> Column:
    """Distinct runs of two or more capitalised words of a text, outside the
    given entity spans, with only white space between them.  Words that begin a
    sentence count as others, since they are capitalised anyway."""
    toks, gaps = tokens(text), F.split(text, TOKEN_PATTERN, -1)  # a gap stands before each token
    taken = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["start"] + F.size(tokens(s["text"])) - 1)))

    def written(token: Column, i: Column, gap: Column) -> Column:
        """A token that goes on with a phrase, begins one, or ends one."""
        is_name = token.rlike(r"^\p{Lu}") & (i > 0) & ~gap.rlike("[.!?]") & ~F.array_contains(taken, i)
        return F.when(~is_name, "\n").when(gap.rlike(f"^{WHITE_SPACE}+$"), F.concat(F.lit(" "), token)).otherwise(F.concat(F.lit("\n"), token))

    rows = F.transform(F.arrays_zip(toks.alias("token"), F.slice(gaps, F.lit(1), F.size(toks)).alias("gap")), lambda t, i: written(t["token"], i, t["gap"]))
    phrases = F.transform(F.split(F.array_join(rows, ""), "\n"), lambda p: F.trim(p))
    return F.array_distinct(F.filter(phrases, lambda p: p.contains(" ")))


def entity_suggestions(current: DataFrame, gazetteer: DataFrame, text: str = "summary") -> DataFrame:
    """(phrase, n_articles, n_sites): capitalised phrases in current articles."""
    rows = with_spans(current.select("id", "news_site", text).where(F.col(text).isNotNull()), gazetteer, text, "spans")
    found = rows.select("news_site", F.explode(capitalised_phrases(text, "spans")).alias("phrase"))
    per_site = found.groupBy("phrase", "news_site").agg(F.count(F.lit(1)).alias("n"))
    return per_site.groupBy("phrase").agg(F.sum("n").alias("n_articles"), F.count("news_site").alias("n_sites"))
