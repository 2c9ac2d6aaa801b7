"""Counting points by two conditions at once, without forming pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Binary digits of the first coordinate; days since the year 1 need 22.
DIGITS = 22


def sum_dominating(points: DataFrame, queries: DataFrame) -> DataFrame:
    """``key, x, y, total`` for each distinct query: the sum of ``n`` over points of its key with ``x`` up to and ``y`` from the query's.

    ``points`` has ``key, x, y, n``, ``queries`` has ``key, x, y``; ``x`` lies in
    ``[0, 2**DIGITS)``.  The values up to ``x`` are a handful of blocks whose lengths are powers
    of two, one for each binary digit that is set.  A point is counted once in every block that
    may need it, and a running sum along ``y`` answers all queries of a block.  Equal points
    are added up first, so a block never holds more rows than there are different dates.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(DIGITS))).alias("level")
    block = F.expr("shiftright(x, level)")
    summed = (points.groupBy("key", "x", "y").agg(F.sum("n").alias("n")).select("key", "x", "y", "n", levels)
              .where(block % 2 == 0).groupBy("key", "level", block.alias("block"), "y").agg(F.sum("n").alias("n")))
    asked = queries.distinct()
    wanted = (asked.select("key", F.col("x").alias("asked"), (F.col("x") + 1).alias("x"), "y", levels).where(block % 2 == 1)
              .select("key", "level", (block - 1).alias("block"), "y", F.lit(0).cast("long").alias("n"), "asked"))
    along = Window.partitionBy("key", "level", "block").orderBy(F.desc("y")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (summed.withColumn("asked", F.lit(None).cast("int")).unionByName(wanted).withColumn("total", F.sum("n").over(along))
             .where("asked is not null").groupBy("key", F.col("asked").alias("x"), "y").agg(F.sum("total").alias("total")))
    return asked.join(found, ["key", "x", "y"], "left").fillna(0, ["total"])
