"""Data-quality checks and clean-up reports over stored and current rows."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.functions.text import collapse_spaces, is_white_space
from newsflow.functions.times import month_start, parse_instant
from newsflow.operators.current import ROW_KEY
from newsflow.session import ship_package

VALID_TYPES = ("article", "blog", "report")


@F.pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form (Spark SQL has no normalisation function)."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def validation_reasons(articles: DataFrame) -> DataFrame:
    """One row per (stored row, failed rule), copies reported once."""
    rows = articles.dropDuplicates(ROW_KEY)
    s = F.col("summary")
    checks = [
        ("no_summary", s.isNull() | is_white_space(s) | (s == "None")),
        ("bad_published_at", parse_instant("published_at").isNull()),
        ("no_site", F.col("news_site").isNull() | is_white_space(F.col("news_site"))),
        ("no_authors", F.col("authors").isNull() | (F.size("authors") == 0)),
        (
            "blank_author",
            F.coalesce(
                F.exists("authors", lambda a: a["name"].isNull() | is_white_space(a["name"])), F.lit(False)
            ),
        ),
        ("bad_type", F.col("type").isNull() | ~F.col("type").isin(*VALID_TYPES)),
    ]
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return rows.select(*ROW_KEY, "id", F.explode(failed).alias("reason"))


def quarantine(articles: DataFrame, quarantine_path: str) -> tuple[DataFrame, dict]:
    """Write failing stored rows, with their reasons, to ``quarantine_path``
    (Parquet, replaced) and return (passing rows unchanged, counts per
    reason).  The failures are computed once and persisted for both uses."""
    reasons = validation_reasons(articles).persist()
    try:
        per_row = reasons.groupBy(*ROW_KEY).agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
        failing = articles.dropDuplicates(ROW_KEY).join(per_row, ROW_KEY, "inner")
        failing.write.mode("overwrite").parquet(quarantine_path)
        counts = {r["reason"]: r["n"] for r in reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    finally:
        reasons.unpersist()
    passing = articles.join(per_row.select(*ROW_KEY), ROW_KEY, "left_anti")
    return passing, counts


def blank_fields(current: DataFrame, fields=("title", "summary", "news_site", "published_at", "updated_at")) -> DataFrame:
    """How often each field is missing, per spelling: 'null', 'empty',
    'blank' (white space only) and 'none_text' (the text 'None')."""
    def spelling(c):
        col = F.col(c)
        return (
            F.when(col.isNull(), "null")
            .when(col == "", "empty")
            .when(is_white_space(col), "blank")
            .when(col == "None", "none_text")
        )

    pairs = F.array(*[F.struct(F.lit(c).alias("field"), spelling(c).alias("spelling")) for c in fields])
    return (
        current.select("id", F.inline(pairs))
        .where(F.col("spelling").isNotNull())
        .groupBy("field", "spelling")
        .agg(F.countDistinct("id").alias("n"))
    )


def name_variants(names: DataFrame, name: str, normal, out: str = "normal_name") -> DataFrame:
    """Stored names whose normal form is shared with another distinct stored
    name, with how often each exact name occurs.

    Names are counted first (partial aggregation), so normalisation and the
    variant grouping run over distinct names only.
    """
    counts = names.where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("n"))
    normed = counts.withColumn(out, normal(F.col(name))).where(F.col(out) != "")
    shared = normed.groupBy(out).agg(F.count(F.lit(1)).alias("_k")).where("_k > 1")
    return normed.join(shared, out).select(out, name, "n")


def author_name_variants(articles: DataFrame) -> DataFrame:
    ship_package(articles.sparkSession)
    names = articles.select(F.explode("authors").alias("a")).select(F.col("a.name").alias("author_name"))
    return name_variants(names, "author_name", lambda c: collapse_spaces(nfc(c)))


def site_name_variants(articles: DataFrame) -> DataFrame:
    return name_variants(articles.select("news_site"), "news_site", collapse_spaces)


def exact_duplicate_rows(articles: DataFrame) -> DataFrame:
    """Stored rows occurring more than once, identical in every column.

    Grouping is on all columns (null equal to null, arrays element-wise),
    with partial aggregation so large groups of copies collapse map-side.
    """
    return (
        articles.groupBy(*articles.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select(*ROW_KEY, "id", "copies")
    )


def parsed_published(current: DataFrame) -> DataFrame:
    ts = parse_instant("published_at")
    return current.select("id", "published_at", ts.alias("published_ts")).withColumn(
        "ok", F.col("published_ts").isNotNull()
    )


def publication_lag(current: DataFrame) -> DataFrame:
    """Per site: lag from publication to update in hours (n, mean, lower
    median, max) over articles where both times parse."""
    pub = parse_instant("published_at")
    upd = parse_instant("updated_at")
    lag = (F.unix_micros(upd) - F.unix_micros(pub)) / F.lit(3_600_000_000.0)
    rows = current.select("news_site", lag.alias("lag")).where(F.col("lag").isNotNull())
    stats = rows.groupBy("news_site").agg(
        F.count(F.lit(1)).alias("n"), F.avg("lag").alias("mean_lag"), F.max("lag").alias("max_lag")
    )
    med = lower_median(rows, "news_site", "lag")
    return stats.join(med, stats["news_site"].eqNullSafe(med["_g"]), "left").select(
        stats["news_site"], "n", "mean_lag", "median_lag", "max_lag"
    )


def lower_median(rows: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest value) per group,
    without gathering a group's values in one task.

    Pass 1 sketches each group (Greenwald-Khanna, rank error at most
    n/accuracy) at ranks 0.5 -/+ 2/accuracy: the true median lies between
    those two values.  Pass 2 counts the values below the lower bound and
    keeps only the values inside the bracket (about 4/accuracy of each
    group).  Those are counted per distinct value, so a value that most rows
    of a group share is one row, and a running sum finds the median's rank.
    """
    eps = 2.0 / accuracy
    bounds = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"),
    ).select(F.col(group).alias("_g"), "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    tagged = rows.join(bounds, rows[group].eqNullSafe(bounds["_g"])).select("_g", "_n", "_lo", "_hi", F.col(value).alias("_v"))
    below = tagged.groupBy(F.col("_g").alias("_g2")).agg(F.count(F.when(F.col("_v") < F.col("_lo"), 1)).alias("_below"))
    inside = tagged.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    counted = inside.groupBy("_g", "_n", "_v").agg(F.count(F.lit(1)).alias("_c"))
    joined = counted.join(below, counted["_g"].eqNullSafe(below["_g2"])).select("_g", "_n", "_below", "_v", "_c")
    w = Window.partitionBy("_g").orderBy("_v")
    last = F.col("_below") + F.sum("_c").over(w)
    ranked = joined.select("_g", "_v", "_c", last.alias("_last"), F.ceil(F.col("_n") / 2).alias("_k"))
    return ranked.where("_k > _last - _c and _k <= _last").select("_g", F.col("_v").alias("median_lag"))


def ingestion_lateness(first_rows: DataFrame, late_days: float = 30.0) -> DataFrame:
    """Per run: first deliveries with a parsable publication time, how many
    arrived more than ``late_days`` after publication, and the worst case."""
    pub = parse_instant("published_at")
    lateness = (F.unix_micros("fetched_at") - F.unix_micros(pub)) / F.lit(86_400_000_000.0)
    rows = first_rows.select("run_id", lateness.alias("d")).where(F.col("d").isNotNull())
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("d") > late_days, 1)).alias("n_late"),
        F.max("d").alias("max_lateness"),
    )


def featured_share(current: DataFrame) -> DataFrame:
    ts = parse_instant("published_at")
    rows = current.select("news_site", F.year(ts).alias("year"), "featured").where(F.col("year").isNotNull())
    return rows.groupBy("news_site", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("featured"), 1)).alias("n_featured"),
    ).withColumn("share", F.col("n_featured") / F.col("n"))


def launch_coverage(current: DataFrame) -> DataFrame:
    ts = parse_instant("published_at")
    rows = current.select("id", "news_site", ts.alias("ts"), F.explode("launches").alias("l")).where(
        F.col("l.launch_id").isNotNull()
    )
    return rows.groupBy(F.col("l.launch_id").alias("launch_id")).agg(
        F.countDistinct("id").alias("n_articles"),
        F.countDistinct("news_site").alias("n_sites"),
        F.min("ts").alias("first_published"),
    )


def event_coverage(current: DataFrame) -> DataFrame:
    rows = current.select("id", F.explode("events").alias("e")).where(F.col("e.event_id").isNotNull())
    return rows.groupBy(F.col("e.event_id").alias("event_id")).agg(
        F.min("e.provider").alias("provider"),
        F.countDistinct("id").alias("n_articles"),
    )


def latest_editor_labels(editor_labels: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Per article, the label of its latest editor row (ties: smallest
    editor), trimmed and lower-cased.  An article whose latest row has no
    label, or with ``categories`` one that is not a category, has none."""
    rows = editor_labels.select("article_id", "editor", "labeled_at", F.lower(F.trim("label")).alias("label"))
    w = Window.partitionBy("article_id").orderBy(F.desc("labeled_at"), F.asc("editor"))
    picked = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1 and label is not null").drop("_rn")
    if categories is not None:
        cats = categories.select(F.lower(F.trim("category")).alias("label")).distinct()
        picked = picked.join(F.broadcast(cats), "label", "left_semi")
    return picked.select("article_id", "label")


def with_label(editor_labels: DataFrame) -> DataFrame:
    """Editor rows whose label is more than white space."""
    return editor_labels.where(F.col("label").isNotNull() & ~is_white_space(F.col("label")))


def editor_label_coverage(current: DataFrame, editor_labels: DataFrame) -> DataFrame:
    """Per site and publication month: articles, those with an editor label
    that is more than white space, and their share."""
    labelled = with_label(editor_labels).select(F.col("article_id").alias("id"), F.lit(1).alias("labelled")).distinct()
    rows = current.select("id", "news_site", month_start(parse_instant("published_at")).alias("month"))
    counts = rows.join(labelled, "id", "left").groupBy("news_site", "month")
    return counts.agg(F.count(F.lit(1)).alias("n"), F.count("labelled").alias("n_labelled")).withColumn(
        "share", F.col("n_labelled") / F.col("n")
    )


def editor_disagreement(editor_labels: DataFrame) -> DataFrame:
    rows = editor_labels.where(F.col("label").isNotNull()).select(
        "article_id", "editor", "labeled_at", F.lower(F.trim("label")).alias("label")
    )
    w = Window.partitionBy("article_id").orderBy(F.desc("labeled_at"), F.asc("editor"))
    latest = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        "article_id", F.col("label").alias("latest_label")
    )
    stats = rows.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("n_labels"), F.countDistinct("label").alias("n_distinct")
    ).where("n_distinct >= 2")
    return stats.join(latest, "article_id")
