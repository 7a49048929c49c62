"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to its smallest one."""
    both = links.union(links.select("v", "u")).toDF("u", "v")
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them; links run from large to small."""
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    return (links.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(lowest.select("u", "m")).where("u != v").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``u`` and ``v``: every linked node except its component's smallest, and that smallest node.

    ``links`` has two columns of node ids in any order; repeated links and loops are harmless.
    Both steps shuffle links by node after partial aggregation, so a node with very many neighbours
    is no bottleneck, and the number of passes grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    links = materialize(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    while True:
        # Finished when every node has one link and none leads to a node that has one itself.
        more = links.groupBy("u").count().where("count > 1").select("u").union(links.select("v").join(
            links.select(F.col("u").alias("v")), "v", "left_semi"))
        if more.isEmpty():
            return links
        links = materialize(_small_star(_large_star(links)))
