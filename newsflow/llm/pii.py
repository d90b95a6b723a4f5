"""Personal data in texts: fixed forms first, then contexts learnt from them.

E-mail addresses, IP addresses, payment cards and phone numbers in their fixed
forms are the seeds.  The words before a seed are a lexical pattern.  Patterns
and the identifiers they introduce form a graph: a pattern is as good as the
share of its identifiers that are known, and an identifier without a fixed
form becomes known once a good pattern introduces it, which in turn makes
other patterns better.  The rounds end when no new identifier turns up.

Everything is DataFrame operations.  Patterns are possessive and start only
where a run of their characters starts, so that a text of any length takes
time in proportion to its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.session import saved


# Fixed forms in the order in which spans are reported.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMS)
# A character that every match has, tested first because it is rare in prose.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
IP_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"
# Anything that may identify: a run without white space that has a digit or an
# @, without the punctuation that ends it.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*(?<![,;.:!?])"
# Between the parts of one number, and between the entries of a list.
PART_GAP = r"^[\x20\t\xA0]+$"
LIST_GAP = r"^\s*[,;/&]?\s*(?:and|or|und|oder|et|ou|y|o)?\s+$"
# Digits and punctuation; a part that follows another has two digits or more.
NUMBER = r"^[^\p{L}@]+$"
NEXT_PART = r"^[^\p{L}@0-9]*[0-9][^\p{L}@0-9]*[0-9][^\p{L}@]*$"
# What a list's later entries need, so that a count after a number is not one.
LIST_ENTRY = r"@|(?:[0-9][^0-9]*){4}"
CONTEXT_CHARS = 60


def _luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))
    values = F.transform(places, lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (2 - i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == "ip", value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))
        .when(kind == "card", n.between(16, 19) & F.when(n.between(16, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(8, 15))
        .otherwise(True)
    )


def _key(text: Column) -> Column:
    """What tells texts apart; equal texts have equal spans."""
    return F.unhex(F.sha2(text, 256))


def _mentions(texts: DataFrame, forms: dict[str, str]) -> DataFrame:
    """Every match in each different text, in code points: (row, kind, start,
    end, value, before, gap, copies).  ``gap`` is the text since the match before
    if that makes both one list, else null; a list shares the text before it.

    The pieces between matches and the matches themselves add up to the
    text, so running sums over their lengths are the positions.  Each copy of
    a text has its own sums; then copies become one row with their number."""
    found = []
    for kind, form in forms.items():
        pieces, values = F.split("text", form, -1), F.regexp_extract_all("text", F.lit(form), F.lit(0))
        found.append(F.struct(F.lit(kind).alias("kind"), F.when(F.contains("text", F.lit(SIGNS.get(kind, ""))), F.struct(pieces.alias("pieces"), values.alias("values"))).alias("m")))
    each = texts.select("row", F.explode(F.array(*found)).alias("f")).select("row", "f.kind", "f.m").where(F.size("m.values") > 0)
    each = each.withColumn("scan", F.monotonically_increasing_id())

    def part(value: Column, i: Column) -> Column:
        piece, tail = F.get("m.pieces", i), lambda c: F.substring(c, -CONTEXT_CHARS, CONTEXT_CHARS)
        # Two matches back are at least two words, unless they touch.
        back = [tail(F.get(f"m.{name}", i - n)) for n in (2, 1) for name in ("pieces", "values")]
        before = F.when(F.length(piece) < CONTEXT_CHARS, tail(F.concat_ws("", *back, piece))).otherwise(tail(piece))
        listed = (i > 0) & (F.length(piece) < 10) & piece.rlike(LIST_GAP)
        return F.struct(value.alias("value"), F.length(piece).alias("skipped"), F.when(~listed, before).alias("before"), F.when(listed, piece).alias("gap"))

    one = each.select("row", "kind", "scan", F.posexplode(F.transform("m.values", part)).alias("i", "p")).select("row", "kind", "scan", "i", "p.*")
    so_far = "over (partition by scan order by i)"
    ends = f"sum(skipped + length(value)) {so_far}"
    placed = one.selectExpr("row", "kind", f"{ends} - length(value) as start", f"{ends} as end", "value", f"last(before, true) {so_far} as before", "gap")
    return placed.groupBy(*placed.columns).agg(F.count("*").alias("copies"))


def _joined(runs: DataFrame) -> DataFrame:
    """Runs of digits and punctuation that follow each other as one identifier."""
    by_place = "over (partition by row order by start)"
    follows = f"gap rlike r'{PART_GAP}' and value rlike r'{NEXT_PART}' and lag(value) {by_place} rlike r'{NUMBER}' and lag(end) {by_place} = start - length(gap)"
    marked = runs.selectExpr("*", f"if({follows}, 0, 1) as first").selectExpr("*", f"sum(first) {by_place} as number")
    parts = F.sort_array(F.collect_list(F.struct("start", "value")))
    whole = marked.groupBy("row", "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.array_join(F.transform(parts, lambda p: p["value"]), " ").alias("value"),
        F.min_by("before", "start").alias("before"), F.min_by(F.col("gap").isNotNull(), "start").alias("later"), F.max("copies").alias("copies"),
    )
    return whole.where(~F.col("later") | F.col("value").rlike(LIST_ENTRY)).drop("number", "later")


def _pattern(before: Column) -> Column:
    """The two words before an identifier, lower-cased (null: fewer words)."""
    words = F.regexp_extract(F.lower(before), r"(\S+\s+\S+)\s*$", 1)
    return F.when(words != "", F.regexp_replace(words, r"\s+", " "))


def _discovered(seeds: DataFrame, others: DataFrame, support: int, confidence: float) -> DataFrame:
    """Mentions among ``others`` that high-confidence patterns introduce."""
    others = others.withColumn("pattern", _pattern(F.col("before"))).where("pattern is not null")
    seeds = seeds.select("kind", "value", _pattern(F.col("before")).alias("pattern"), "copies").where("pattern is not null")
    # Only patterns that introduce enough different seeds can ever start a chain.
    edges = saved(seeds.union(others.select(F.lit(None).cast("string"), "value", "pattern", "copies")).groupBy("kind", "value", "pattern").agg(F.sum("copies").alias("count")), "pattern-graph")
    known = edges.where("kind is not null").select("kind", "value").distinct()
    size = -1
    while True:
        typed = edges.drop("kind").join(known, "value").groupBy("pattern", "kind").agg(F.sum("count").alias("hits"), F.count_distinct("value").alias("values"))
        totals = edges.groupBy("pattern").agg(F.sum("count").alias("total"))
        good = typed.where(F.col("values") >= support).join(totals, "pattern").where(F.col("hits") >= confidence * F.col("total"))
        found = edges.where("kind is null").join(good.select("pattern", F.col("kind").alias("as")), "pattern").select(F.col("as").alias("kind"), "value")
        known = saved(known.union(found).distinct(), "known-identifiers")
        if (now := known.count()) == size:
            patterns = saved(good.select("pattern", "kind"), "patterns")
            return others.drop("kind").join(patterns, "pattern").select("row", "kind", "start", "end")
        size = now


def spans(texts: DataFrame, support: int = 3, confidence: float = 0.8) -> DataFrame:
    """All spans of the column ``text``: (row, kind, start, end, base), once for
    each different text, whose ``_key`` is ``row``.

    ``base`` marks the fixed forms.  A pattern needs ``support`` different
    known identifiers and a ``confidence`` share of all it introduces.
    Spans are in code points, ends exclusive.
    """
    texts = texts.where("text is not null and text <> ''").select(_key(F.col("text")).alias("row"), "text")
    base = saved(_mentions(texts, FORMS).where(_valid(F.col("kind"), F.col("value"))), "fixed-forms")
    any_form = _mentions(texts, {"identifier": IDENTIFIER})
    # Identifiers that touch no fixed form: sweep both in order of position.
    both = base.select("row", "start", "end", F.lit(True).alias("base"), "value", "before", "gap", "copies").union(any_form.select("row", "start", "end", F.lit(False), "value", "before", "gap", "copies"))
    swept = both.selectExpr(
        "*",
        "max(if(base, end, null)) over (partition by row order by start, base desc rows unbounded preceding) as reached",
        "min(if(base, start, null)) over (partition by row order by start, base desc rows between current row and unbounded following) as next",
    )
    apart = swept.where("not base and coalesce(reached <= start, true) and coalesce(next >= end, true)").drop("base", "reached", "next")
    others = saved(_joined(apart), "other-identifiers")
    new = _discovered(base, others, support, confidence).distinct()
    return base.select("row", "kind", "start", "end", F.lit(True).alias("base")).union(new.select("row", "kind", "start", "end", F.lit(False)))


def listed(only_base: bool) -> Column:
    """Spans as kind:start:end, by kind in the order of FORMS, then start."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    entry = F.struct(order.alias("order"), "start", "end", "kind")
    entries = F.sort_array(F.collect_list(F.when(F.col("base"), entry) if only_base else entry))
    return F.array_join(F.transform(entries, lambda e: F.concat_ws(":", e["kind"], e["start"], e["end"])), ",")


def report(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Per row of ``docs``: counts of the fixed forms, their digest, and all spans.

    Null and empty texts have none.  Ids may repeat or be null.
    """
    found = spans(docs.select(F.col(text).alias("text")), **options)
    counts = [F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS]
    per_row = found.groupBy("row").agg(*counts, listed(True).alias("base"), listed(False).alias("spans"))
    joined = docs.select(id, _key(F.col(text)).alias("row")).join(per_row, "row", "left")
    return joined.select(
        id, *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
    )


def masked(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents with each span replaced by its kind in angle brackets;
    of spans that overlap, the first, and the longest of those, is named."""
    found = spans(docs.select(F.col(text).alias("text")), **options)
    apart = found.selectExpr("*", "max(end) over (partition by row order by start, end desc, kind rows between unbounded preceding and 1 preceding) as reached")
    cuts = apart.where("reached is null or end > reached").withColumn("start", F.greatest("start", F.coalesce("reached", F.lit(0))))
    cuts = cuts.selectExpr("row", "start", "end", "kind", "lead(start) over (partition by row order by start) as next")
    lists = cuts.groupBy(F.col("row").alias("_key")).agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind", "next"))).alias("_cuts"))
    rest = F.transform("_cuts", lambda c: F.concat(F.lit("<"), F.upper(c["kind"]), F.lit(">"), F.substring(F.col(text), (c["end"] + 1).cast("int"), (F.coalesce(c["next"], F.length(text)) - c["end"]).cast("int"))))
    new = F.concat(F.substring(F.col(text), F.lit(1), F.get("_cuts", F.lit(0))["start"].cast("int")), F.array_join(rest, ""))
    joined = docs.withColumn("_key", _key(F.col(text))).join(lists, "_key", "left")
    return joined.withColumn(text, F.when(F.col("_cuts").isNotNull(), new).otherwise(F.col(text))).select(*docs.columns)
