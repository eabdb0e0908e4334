"""Newest row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (give descending columns for newest).

    ``order`` should end in a deterministic tie-break such as the row hash.
    Spark plans the rank filter as a window group limit, so each key keeps
    only its top row before the full sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
