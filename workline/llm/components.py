"""Connected components of a link table, by alternating star contractions.

Each round points every node at the smallest node it can see, first through its
larger neighbours, then through its smaller ones.  Links stay in Spark tables;
a round costs two aggregations and two joins on what is left of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workline.llm.storage import stored


def _stars(links: DataFrame) -> DataFrame:
    """One round: links (a, b) with a > b in, links towards smaller nodes out."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
             .unionAll(least.where("m < a").select("a", F.col("m").alias("b"))).distinct())
    lower = large.groupBy("a").agg(F.min("b").alias("m"))
    return (large.join(lower, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionAll(lower.select("a", F.col("m").alias("b"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every node of ``links (a, b)``: the smallest node it reaches.

    Links may repeat and point either way; nulls and loops are ignored.  An empty
    table gives an empty result.
    """
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    mark = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark or not seen[0]:
            break
        mark, now = seen, stored(_stars(now), "links")
    return (now.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .unionAll(now.select(F.col("b").alias("id"), F.col("b").alias("component_id"))).distinct())
