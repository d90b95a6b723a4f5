"""Dictionary entity tagging and keyword extraction.

Entities: a gazetteer phrase matches a consecutive run of tokens equal to its
own tokens, case-sensitively and in the same Unicode form; the characters
between tokens do not matter.  Scanning left to right, the longest phrase
starting at a token wins and the scan resumes after it, so spans never
overlap ("Vela Sound" beats "Vela").  The scan is a fold over token indices
(``aggregate``) whose state is the next free index and the spans found; it is
compiled from the gazetteer once and runs as JVM code per text, with no
shuffle.

Keywords: the distinct tokens (as written) whose lower-case form is a lexicon
word with one of the wanted tags.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import is_blank_text, let, sorted_join, tokens
from newsflow.operators.dictionaries import Phrase, TooLarge, compile_gazetteer, compile_lexicon
from newsflow.operators.dictionary_joins import lexicon_words, phrase_spans

SPAN_TYPE = "array<struct<start:int,text:string,label:string>>"
ENTITY_COLUMNS = {"entity_company": "ORG", "entity_people": "PERSON", "entity_place": "LOC"}
KEYWORD_TAGS = ("NOUN", "ADJ")


def spans_column(toks: Column, phrases: list[Phrase]) -> Column:
    """array<struct<start, text, label>> of the non-overlapping
    leftmost-longest matches; ``toks`` is evaluated once per row."""
    empty = F.array().cast(SPAN_TYPE)
    if not phrases:
        return empty
    return let(toks, lambda t: _scan(t, phrases, empty))


def _scan(toks: Column, phrases: list[Phrase], empty: Column) -> Column:
    n = F.size(toks)
    firsts = sorted({p.tokens[0] for p in phrases})

    def tok(i: Column, j: int) -> Column:
        return F.try_element_at(toks, i + F.lit(j + 1))

    def matches(p: Phrase, i: Column) -> Column:
        return reduce(lambda a, b: a & b, [tok(i, j) == F.lit(t) for j, t in enumerate(p.tokens)])

    def step(acc: Column, i: Column) -> Column:
        branch = F.when((i < acc["nxt"]) | ~tok(i, 0).isin(firsts), acc)
        for p in phrases:  # longest first, so the first hit is the longest
            span = F.struct(i.alias("start"), F.lit(p.text).alias("text"), F.lit(p.label).alias("label"))
            branch = branch.when(
                matches(p, i),
                F.struct(
                    (i + F.lit(len(p.tokens))).alias("nxt"),
                    F.array_append(acc["spans"], span).alias("spans"),
                ),
            )
        return branch.otherwise(acc)

    init = F.struct(F.lit(0).alias("nxt"), empty.alias("spans"))
    scan = F.aggregate(F.sequence(F.lit(0), n - 1), init, step, lambda acc: acc["spans"])
    return F.when(n > 0, scan).otherwise(empty)


def with_spans(df: DataFrame, gazetteer: DataFrame | list[Phrase], text: str = "summary", out: str = "spans") -> DataFrame:
    """Add the spans of ``text``.  A gazetteer too large to compile is joined,
    which needs a unique ``id``."""
    try:
        phrases = gazetteer if isinstance(gazetteer, list) else compile_gazetteer(gazetteer)
    except TooLarge:
        found = phrase_spans(df, gazetteer, text).withColumnRenamed("spans", out)
        return df.join(found, "id", "left").withColumn(out, F.coalesce(out, F.array().cast(SPAN_TYPE)))
    tmp = "_toks_" + out
    return (
        df.withColumn(tmp, tokens(text))
        .withColumn(out, spans_column(F.col(tmp), phrases))
        .drop(tmp)
    )


def entity_spans(articles: DataFrame, gazetteer: DataFrame, text: str = "summary") -> DataFrame:
    """One row per matched span: id, start token index, phrase, label."""
    return with_spans(articles.select("id", text), gazetteer, text).select("id", F.inline("spans"))


def span_texts(spans: Column, label: str) -> Column:
    return F.transform(F.filter(spans, lambda s: s["label"] == F.lit(label)), lambda s: s["text"])


def entity_string(spans: Column, label: str, text: Column) -> Column:
    """Distinct span texts of ``label`` sorted and joined with ', ';
    '' for null or empty text, 'None' when nothing matched."""
    return F.when(is_blank_text(text), F.lit("")).otherwise(sorted_join(span_texts(spans, label)))


def keyword_tokens(toks: Column, words: list[str]) -> Column:
    """Tokens (as written) whose lower-case form is in ``words``."""
    if not words:
        return F.array().cast("array<string>")
    return F.filter(toks, lambda t: F.lower(t).isin(words))


def with_keyword_tokens(df: DataFrame, lexicon: DataFrame | list[str], text: str, out: str, tags: tuple[str, ...]) -> DataFrame:
    """Add the lexicon words of ``text`` as an array.  A lexicon too large to
    compile is joined, which needs a unique ``id``."""
    try:
        words = lexicon if isinstance(lexicon, list) else compile_lexicon(lexicon, tags)
    except TooLarge:
        found = lexicon_words(df, lexicon, tags, text).withColumnRenamed("words", out)
        return df.join(found, "id", "left").withColumn(out, F.coalesce(out, F.array().cast("array<string>")))
    return df.withColumn(out, keyword_tokens(tokens(text), words))


def with_keywords(df: DataFrame, lexicon: DataFrame | list[str], text: str = "summary", out: str = "key_words",
                  tags: tuple[str, ...] = KEYWORD_TAGS) -> DataFrame:
    """Add the sorted, comma-joined distinct keywords of ``text``."""
    df = with_keyword_tokens(df, lexicon, text, "_kw_" + out, tags)
    kw = F.col("_kw_" + out)
    return df.withColumn(out, F.when(is_blank_text(F.col(text)), F.lit("")).otherwise(sorted_join(kw))).drop("_kw_" + out)


def article_keywords(articles: DataFrame, lexicon: DataFrame, text: str = "summary") -> DataFrame:
    return with_keywords(articles.select("id", text), lexicon, text).select("id", "key_words")
