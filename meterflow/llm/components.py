"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to the smallest neighbour instead. Every
    component ends as a star around its smallest node. The number of rounds
    grows with the logarithm of the longest chain. Only minima per node are
    gathered, so a node may have any number of links. Links with a null end
    and links of a node to itself are left out.
    """
    checkpoint_root(links.sparkSession)

    def toward_smaller(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()

    stars = toward_smaller(links).checkpoint()
    mark = None
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = toward_smaller(both.join(least, "a").where("b > a").select("b", "m").toDF("a", "b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        stars = toward_smaller(
            larger.join(least, "a").select("b", "m").union(least.select("a", "m")).toDF("a", "b")
        ).checkpoint()
        now = tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == mark:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        mark = now
