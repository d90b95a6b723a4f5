"""One member for all spellings of a name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import collapse_spaces
from newsflow.operators.quality import nfc
from newsflow.session import ship_package


def spellings(cells: DataFrame, name: str) -> DataFrame:
    """(``name``, member): the spelling that each stored spelling goes by.

    Spellings that differ only in case, white space or Unicode form are one
    member, named by the one that most rows carry (``cells`` has their numbers
    in ``n``), ties to the first by code point.  Null and blank names have none.
    """
    ship_package(cells.sparkSession)
    used = cells.where(F.col(name).isNotNull()).groupBy(name).agg(F.sum("n").alias("n"))
    used = used.withColumn("normal", collapse_spaces(nfc(name))).where("normal <> ''")
    chosen = used.groupBy("normal").agg(F.min(F.struct(-F.col("n"), name))[name].alias("member"))
    return used.join(chosen, "normal").select(name, "member")


def with_members(cells: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with each name replaced by its member; rows without one drop out."""
    for name, spelled in members.items():
        cells = cells.join(spelled, name).drop(name).withColumnRenamed("member", name)
    return cells.groupBy("author_name", "news_site", "category").agg(F.sum("n").alias("n_news"))
