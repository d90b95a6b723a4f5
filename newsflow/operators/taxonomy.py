"""Maintaining the taxonomy: which keywords work, and which are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.text import let, lower_tokens
from newsflow.operators.dictionaries import collect_small, split_tokens
from newsflow.operators.quality import with_label
from newsflow.session import saved


def _keywords(taxonomy: DataFrame) -> DataFrame:
    rows = taxonomy.select("category", F.lower("keyword").alias("keyword"))
    return rows.where("category is not null and keyword is not null").distinct()


def labelled_categories(editor_labels: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(id, categories) of each article with an editor label: the categories
    that its labels name, sorted; none if the taxonomy knows no label of it."""
    plain = lambda c: F.lower(F.trim(c)).alias("name")
    names = taxonomy.where("category is not null").select("category", plain("category")).distinct()
    labels = with_label(editor_labels).select(F.col("article_id").alias("id"), plain("label")).distinct()
    return labels.join(names, "name", "left").groupBy("id").agg(F.sort_array(F.collect_set("category")).alias("categories"))


def keyword_audit(current: DataFrame, taxonomy: DataFrame, editor_labels: DataFrame, text: str = "summary") -> DataFrame:
    """Per category and keyword: articles hit as part of a token, articles hit
    as a phrase, those of either that editors labelled, and those labelled
    with the category; keywords without a hit are included.

    With the tokens joined by spaces both rules are plain searches: a keyword
    without white space is in the joined text exactly if it is in a token, and a
    phrase between two spaces is a sequence of whole tokens.
    """
    keywords = _keywords(taxonomy)
    entries = []
    for (keyword,) in collect_small(keywords.select("keyword").distinct(), "taxonomy"):
        part = keyword if keyword and not any(map(str.isspace, keyword)) else None
        phrase = " ".join(split_tokens(keyword)).lower()
        entries.append(F.struct(F.lit(keyword).alias("keyword"), F.lit(part).cast("string").alias("part"), F.lit(f" {phrase} " if phrase else None).cast("string").alias("phrase")))
    searched = F.array(*entries) if entries else F.array().cast("array<struct<keyword:string,part:string,phrase:string>>")

    def found(joined):
        tried = F.transform(searched, lambda k: F.struct(
            k["keyword"].alias("keyword"),
            F.coalesce(F.contains(joined, k["part"]), F.lit(False)).alias("token"),
            F.coalesce(F.contains(joined, k["phrase"]), F.lit(False)).alias("phrase"),
        ))
        return F.filter(tried, lambda k: k["token"] | k["phrase"])

    joined = F.concat(F.lit(" "), F.array_join(lower_tokens(text), " "), F.lit(" "))
    hits = current.select("id", let(joined, found).alias("hits")).where(F.size("hits") > 0)
    hits = hits.join(labelled_categories(editor_labels, taxonomy), "id", "left").select("categories", F.inline("hits"))
    # Few distinct rows are left once the articles are counted.
    counts = hits.groupBy("keyword", "categories").agg(
        F.count_if("token").alias("n_token"), F.count_if("phrase").alias("n_phrase"), F.count("*").alias("n")
    )
    n = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).alias(name)
    per_keyword = keywords.join(counts, "keyword", "left").groupBy("category", "keyword").agg(
        n("n_token", "n_token"), n("n_phrase", "n_phrase"),
        n(F.when(F.col("categories").isNotNull(), F.col("n")), "n_labelled"),
        n(F.when(F.array_contains("categories", F.col("category")), F.col("n")), "n_agree"),
    )
    return per_keyword.withColumn("precision", F.when(F.col("n_labelled") > 0, F.col("n_agree") / F.col("n_labelled")))


def keyword_suggestions(current: DataFrame, taxonomy: DataFrame, editor_labels: DataFrame, text: str = "summary", k: int = 10) -> DataFrame:
    """The ``k`` words per category whose share among its labelled articles
    exceeds their share among the other labelled articles the most.

    Words that hold a keyword of the category are left out, since they hit
    already.  Equal scores go by word.
    """
    words = current.select("id", F.array_distinct(lower_tokens(text)).alias("words")).where(F.size("words") > 0)
    labelled = words.join(labelled_categories(editor_labels, taxonomy), "id")
    # An article's words, and one null that counts the article itself.
    each = labelled.select("categories", F.explode(F.concat("words", F.array(F.lit(None).cast("string")))).alias("word"))
    counts = saved(each.groupBy("categories", "word").agg(F.count("*").alias("n")), "word-counts")

    inside = counts.select(F.explode("categories").alias("category"), "word", "n").groupBy("category", "word").agg(F.sum("n").alias("n_in"))
    total = counts.groupBy("word").agg(F.sum("n").alias("n_all"))
    sizes = inside.where("word is null").select("category", F.col("n_in").alias("size"))
    everything = total.where("word is null").select(F.col("n_all").alias("labelled")).first()
    others = F.lit(everything[0] if everything else 0) - F.col("size")

    known = _keywords(taxonomy).groupBy("category").agg(F.collect_set("keyword").alias("known"))
    scored = inside.join(total, "word").join(sizes, "category").join(known, "category", "left")
    scored = scored.where(~F.exists(F.coalesce("known", F.array().cast("array<string>")), lambda w: F.contains("word", w)))
    scored = scored.withColumns({"n_out": F.col("n_all") - F.col("n_in"), "others": others})
    # The score times size and others, a whole number: exact to compare.
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    scored = scored.withColumn("gain", whole("n_in") * F.greatest(whole("others"), F.lit(1)) - whole("n_out") * whole("size")).where("gain > 0")
    best = Window.partitionBy("category").orderBy(F.desc("gain"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    score = F.col("n_in") / F.col("size") - F.when(F.col("others") > 0, F.col("n_out") / F.col("others")).otherwise(0.0)
    return ranked.select("category", "rank", "word", "n_in", "n_out", score.alias("score"))
