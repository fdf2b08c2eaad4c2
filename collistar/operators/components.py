"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collistar.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has columns ``a`` and ``b``; repeated links, links of a node to
    itself and links in either direction are fine, those with a null end are
    left out. Returns ``node`` and ``component``; nodes without a link to
    another node are not listed.

    Each round links every node's larger neighbours to its smallest one, then
    every node's smaller neighbours likewise, until all hang on the smallest
    node of their component. The number of rounds grows with the logarithm of
    the component's size, and no step gathers a node's neighbours in one place.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, known = materialize(links, "links"), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("root"))
        near = wide.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("x")
        )
        links = materialize(near.select("x.*").where("a != b").distinct(), "links")
        sums = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == known:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b"), F.col("b")).distinct()
            )
        known = sums
