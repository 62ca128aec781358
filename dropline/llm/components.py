"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropline.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges(a, b)``; a component is named by its smallest id.

    Alternates two contractions until the edges form stars around the smallest ids: every node
    links its larger neighbours, then its smaller ones, to the smallest node it sees.  The rounds
    grow with the logarithm of the longest path.  A null end, a loop or a repeated edge adds
    nothing.  Each round's edges are written to the shared folder.
    """
    pairs = (edges.where("a is not null and b is not null and a <> b")
             .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    pairs, before = written(pairs, "edges"), None
    while True:
        seen = pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return (pairs.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
                    .union(pairs.select("lo", "lo").distinct()))
        before = seen
        both = pairs.select(F.col("hi").alias("v"), F.col("lo").alias("u")).union(pairs.select("lo", "hi"))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("m"))
        large = both.where("u > v").join(least, "v").select(F.col("u").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(lowest, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .union(lowest.select("hi", "m")).distinct())
        pairs = written(small, "edges")
