"""Approximate aggregates: distinct counts, quantiles, heavy hitters, samples.

Distinct counts use a HyperLogLog++ sketch per group (one pass, partial
aggregation, a few KB of state per group).  Groups the sketch reports as
small are then counted exactly in a second pass restricted to those groups,
so small groups are exact while large ones keep the sketch's bounded error
and never ship their distinct values through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXACT_BELOW = 1000
# Sketch estimates at or under this are recounted exactly; at 1% relative
# standard error a true count of 1000 is estimated above it with
# negligible probability.
RECOUNT_BELOW = 1200


def approx_distinct(rows: DataFrame, group: str, value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value`` per ``group`` (null group included):
    exact for small groups, HyperLogLog++ otherwise."""
    est = rows.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = est.where(F.col("_est") <= RECOUNT_BELOW).select(F.col(group).alias("_g"))
    exact = (
        rows.join(small, rows[group].eqNullSafe(small["_g"]), "left_semi")
        .groupBy(group)
        .agg(F.countDistinct(value).alias("_exact"))
    )
    joined = est.join(exact, est[group].eqNullSafe(exact[group]), "left").select(
        est[group].alias(group), F.coalesce("_exact", "_est").cast("long").alias(out)
    )
    return joined


def length_quantiles(rows: DataFrame, group: str, value: str, probs=(0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count and approximate quantiles (Greenwald-Khanna
    summaries merged across partitions; rank error about 1/accuracy)."""
    q = F.percentile_approx(value, list(probs), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probs]
    agg = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(group, "n", *[F.col("_q")[i].cast("int").alias(nm) for i, nm in enumerate(names)])


def top_counts(values: DataFrame, value: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent values with their counts.

    Counting is a partially aggregated group-by (one shuffle of at most one
    row per value per map task); the top-k is a take-ordered on the counts.
    The counts are exact, which is within any approximation bound.
    """
    counts = values.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc(value)).limit(k)


def stratified_sample(rows: DataFrame, stratum: str, key: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """``fraction`` of every stratum's rows, rounded up, the same on every run.

    Each stratum gives its rows with the smallest hashes of (seed, key).  Hash
    ranges are counted first; that tells how many rows each range gives, so
    rows are ranked within a range and no task holds a whole stratum.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    hashed = rows.withColumn("_h", F.xxhash64(F.lit(seed), key)).withColumn("_range", F.shiftright("_h", 48))
    counts = hashed.groupBy(F.col(stratum).alias("_s"), F.col("_range").alias("_r")).agg(F.count(F.lit(1)).alias("_n"))
    each = Window.partitionBy("_s")
    before = F.sum("_n").over(each.orderBy("_r")) - F.col("_n")
    wanted = F.ceil(F.sum("_n").over(each) * F.lit(fraction))
    quota = counts.select("_s", "_r", (wanted - before).alias("_quota")).where("_quota > 0")
    given = hashed.join(quota, hashed[stratum].eqNullSafe(quota["_s"]) & (hashed["_range"] == quota["_r"]))
    rank = F.row_number().over(Window.partitionBy("_s", "_r").orderBy("_h", key))
    return given.withColumn("_rank", rank).where("_rank <= _quota").select(*rows.columns, F.col(stratum).alias("stratum"))
