"""URL filtering by explicit rules and by rules mined from labelled URLs.

An explicit rule names a host and a path prefix.  For URLs that none fits,
FP-growth finds combinations of URL tokens that go with a verdict; those of
enough support and confidence become rules.  An inverted index from token to
rule finds the rules whose tokens a URL all has.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.session import saved


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK, ALLOW = "verdict=block", "verdict=allow"


def host(url: str) -> Column:
    """What follows the first ``://`` up to /, ? or # (else empty), A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(url: str) -> Column:
    """Host, top-level domain, path segments and query parameter names, distinct."""
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    names = F.transform(F.split(query, "&"), lambda p: F.concat(F.lit("query="), F.substring_index(p, "=", 1)))
    segments = F.transform(F.split("path", "/"), lambda p: F.concat(F.lit("path="), p))
    top = F.concat(F.lit("top="), F.substring_index("host", ".", -1))
    every = F.concat(F.array(F.concat(F.lit("host="), F.col("host")), top), segments, F.coalesce(names, F.array().cast("array<string>")))
    return F.array_distinct(F.filter(every, lambda t: ~t.endswith("=")))


def explicit_rule(rules: list[tuple[str, str, str]], field: int) -> Column:
    """Field of the longest rule (verdict, host, path) that fits ``host`` and ``path``."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        own = (F.col("host") == rule[1]) | F.col("host").endswith("." + rule[1])
        value = rule[1] + rule[2] if field else rule[0]
        fitting = F.when(own & F.col("path").startswith(rule[2]), F.lit(value)).otherwise(fitting)
    return fitting


def mined_rules(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """(rule, items, blocks, confidence, support) from (tokens, verdict) rows."""
    baskets = saved(labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict="), F.col("verdict")))).alias("items")), "url-baskets")
    if baskets.isEmpty():
        empty = "items array<string>, consequent array<string>, confidence double, support double"
        rules = baskets.sparkSession.createDataFrame([], empty)
    else:
        mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
        rules = mined.withColumnRenamed("antecedent", "items")
    kept = rules.where(F.get("consequent", F.lit(0)).isin(BLOCK, ALLOW)).select(F.array_sort("items").alias("items"), (F.get("consequent", F.lit(0)) == BLOCK).alias("blocks"), "confidence", "support")
    return saved(kept.withColumn("rule", F.xxhash64("items")), "url-rules")


def matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(known, blocks) for each distinct set of indexed tokens: the verdict of
    the most confident rule, then of the best supported, then the longest."""
    index = rules.select("rule", "blocks", "confidence", "support", F.size("items").alias("needed"), F.explode("items").alias("token"))
    found = urls.select("known").distinct().select("known", F.explode("known").alias("token")).join(index, "token")
    whole = found.groupBy("known", "rule", "blocks", "confidence", "support", "needed").count().where("count = needed")
    return whole.groupBy("known").agg(F.max_by("blocks", F.struct("confidence", "support", "needed", "rule")).alias("blocks"))


def judged(
    pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame | None = None,
    url: str = "url", support: float = 0.01, confidence: float = 0.8, default: str = "allow",
) -> DataFrame:
    """Add host, path, ``rule`` (the explicit rule or null) and ``verdict``.

    ``labelled`` (url, verdict) teaches the mined rules; without it the URLs
    that explicit rules decide do.  At most 1/support times the tokens of a
    URL are frequent, which bounds the index vocabulary.  URLs that no rule
    fits, null ones included, get ``default``.  Other columns pass through.
    """
    parts = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host(url), "path": path(url)})
    parts = parts.withColumns({"rule": explicit_rule(rules, 1), "_explicit": explicit_rule(rules, 0), "_tokens": F.coalesce(tokens(url), F.array().cast("array<string>"))})
    if labelled is None:
        lessons = parts.where("_explicit is not null").select(F.col("_tokens").alias("tokens"), F.col("_explicit").alias("verdict"))
    else:
        lessons = labelled.select(F.col("url"), "verdict").withColumns({"host": host("url"), "path": path("url")}).select(F.coalesce(tokens("url"), F.array().cast("array<string>")).alias("tokens"), "verdict")
    found = mined_rules(lessons.where("verdict is not null"), support, confidence)
    vocabulary = [r[0] for r in found.select(F.explode("items")).distinct().collect()]
    known = F.array_sort(F.filter("_tokens", lambda t: t.isin(vocabulary))) if vocabulary else F.array().cast("array<string>")
    parts = parts.withColumn("_known", known)
    verdicts = saved(matched(parts.select(F.col("_known").alias("known")), found), "url-verdicts").select(F.col("known").alias("_known"), F.col("blocks").alias("_blocks"))
    learnt = F.when(F.col("_blocks"), "block").when(~F.col("_blocks"), "allow").otherwise(default)
    return parts.join(verdicts, "_known", "left").withColumn("verdict", F.coalesce("_explicit", learnt)).drop("_known", "_blocks", "_explicit", "_tokens")
