"""Connected components of a large graph, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import written


def _lowest(pairs: DataFrame) -> DataFrame:
    return written(pairs.groupBy("node").agg(F.min("root").alias("low")), "components-low")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots themselves, where
    ``root`` is the smallest node that it reaches.

    ``links`` has two columns of one type. In turn, every node hangs its larger
    neighbours and then its smaller ones onto the smallest that it knows, until
    each component is a star. The number of turns grows with the logarithm of
    the graph's size. Links to null and to itself are ignored."""
    a, b = (F.col(c) for c in links.columns)
    stars = written(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "components")
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if mark == seen or not mark[0]:
            return stars
        seen = mark
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = _lowest(both).withColumn("low", F.least("node", "low"))
        large = written(both.where("root > node").join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct(), "components")
        low = _lowest(large)
        small = large.join(low, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = written(small.unionByName(low.withColumnRenamed("low", "root")).distinct(), "components")
