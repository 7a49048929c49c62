"""Deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of identical rows; nulls compare equal.

    Spark plans a partial aggregate before the shuffle, so a row repeated many
    times is collapsed on the map side and never piles up in one task.
    """
    return df.distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    The rank filter is planned as a partial per-partition limit before the
    shuffle, so even a key holding a large share of the rows sends at most one
    row per input partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1).drop("_rank"))
