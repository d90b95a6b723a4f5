"""Embedding vectors as clean rows and as blocks for matrix products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """Whether a vector is not null, not zero and finite in every component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable(df: DataFrame, vector: str) -> DataFrame:
    return df.where(is_usable(vector))


def longest(df: DataFrame, vector: str) -> int:
    return df.agg(F.max(F.size(vector))).first()[0] or 0


def filled(df: DataFrame, vector: str, length: int) -> DataFrame:
    """Fill up shorter vectors with zeros."""
    missing = F.array_repeat(F.lit(0.0), F.lit(length) - F.size(vector))
    return df.withColumn(vector, F.when(F.size(vector) < length, F.concat(vector, missing)).otherwise(F.col(vector)))


def matrix(column) -> np.ndarray:
    """A column of equally long arrays as one matrix in double precision."""
    return np.stack([np.asarray(v, float) for v in column])


def sample(df: DataFrame, key: str, vector: str, rows: int) -> np.ndarray:
    """At most ``rows`` vectors, chosen by a hash of their key; for fitting only."""
    found = df.orderBy(F.xxhash64(key), key).select(vector).limit(rows).toPandas()
    return matrix(found[vector]) if len(found) else np.empty((0, 0))
