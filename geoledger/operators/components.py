"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.session import stored


def components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id that it can reach.

    ``links`` has columns ``a`` and ``b``; order, repeats and loops do not matter.  Each
    round ties the neighbours of an id to the smallest of them, first the larger
    and then the smaller ones, until every component is a star around
    its smallest id.  The number of
    rounds grows with the logarithm of a component's size.  Rounds are written to
    the shared folder.  Returns ``id`` and ``component_id``, without ids that are their own label.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))

    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        shared = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("a")
        inner = edges.join(edges.select(F.col("b").alias("a")), "a", "left_semi").select("a")
        if shared.union(inner).isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        both = edges.union(edges.select("b", "a"))
        large = (both.join(smallest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smallest(both).filter("m < a").select("a", F.col("m").alias("b"))).distinct())
        small = (large.join(smallest(large), "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smallest(large).select("a", F.col("m").alias("b"))).distinct())
        edges = stored(small, "links")
