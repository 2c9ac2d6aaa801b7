"""Mixing sources to target weights by hash thresholds.

Every document has a fixed random-looking hash.  Words are summed per source and hash
bucket; the bucket where a source's budget runs out is split again, and so on, until
the threshold is known to about one document.  A document is then taken if its hash
lies below its source's threshold: nothing is sorted, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workline.llm.storage import stored
from workline.llm.words import WORD

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of the words there are.
TOTAL = 1.5
#: Times a document is taken at most.
MOST = 2
#: Bits by which each pass splits a bucket, and number of passes.
BITS, PASSES = 10, 4


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, total: float = TOTAL, most: int = MOST) -> DataFrame:
    """``source, source_size, target`` from ``sizes (source, size)``.

    Sources share ``total`` times all words by weight.  A source whose share exceeds
    ``most`` times its words stops there, and the others share the excess by weight.
    Windows run over one row per source.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    cap = F.col("source_size") * F.lit(float(most))
    filled = Window.orderBy("level", F.asc_nulls_last("source"))
    before, every = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rest = F.lit(total) * F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # Sources fill up in order of cap / weight; one is full if its level is reached with the words left.
    return (each.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(order - 1, F.lit(len(weights))) + 1))
            .withColumn("level", cap / F.col("weight"))
            .withColumn("share", rest / weight_left)
            .withColumn("full", F.col("share") >= F.col("level"))
            .withColumn("common", F.min(F.when(~F.col("full"), F.struct(F.row_number().over(filled), "share"))).over(every)["share"])
            .select("source", "source_size", F.when(F.col("full"), cap).otherwise(F.col("weight") * F.col("common")).alias("target")))


def _sized(docs: DataFrame) -> DataFrame:
    """``docs`` with the source as text, the number of words and the fixed hash of each row."""
    return docs.withColumns({
        "source": F.col("source").cast("string"),
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "hash": F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(20_011)), 64 - BITS * PASSES)})


def source_budgets(sizes: DataFrame, weights: tuple = WEIGHTS, total: float = TOTAL, most: int = MOST) -> DataFrame:
    """What to take of each source, from ``sizes (source, size, hash)``.

    ``whole`` copies of every document, one more of those with a hash below ``at``, and
    of those at it the part ``rest / held`` of their words.
    """
    targets = source_targets(sizes, weights, total, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = stored(targets.withColumn("whole", whole.cast("long"))
                    .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
                    .withColumn("at", F.lit(0).cast("long")).withColumn("held", F.lit(0).cast("long")), "budget")
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    order = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # 2**BITS rows at most
    for k in range(PASSES):
        bucket = F.shiftright("hash", BITS * (PASSES - k - 1))
        inside = (sizes.withColumn("bucket", bucket).alias("s")
                  .join(budget.select("source", "at").alias("b"), same("s", "b") & (F.shiftright("s.bucket", BITS) == F.col("b.at")))
                  .groupBy("s.source", "bucket").agg(F.sum("size").alias("words")))
        reached = inside.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))
        edge = (reached.alias("r").join(budget.alias("b"), same("r", "b") & (F.col("before") <= F.col("rest")))
                .groupBy("r.source").agg(F.max(F.struct("bucket", "before", "words")).alias("edge")))
        budget = stored(budget.alias("b").join(edge.alias("e"), same("b", "e"))
                        .select("b.source", "source_size", "target", "whole", (F.col("rest") - F.col("edge.before")).alias("rest"),
                                F.col("edge.bucket").alias("at"), F.col("edge.words").alias("held")), "budget")
    return budget


def _taken(sized: DataFrame, budget: DataFrame) -> DataFrame:
    """``sized`` with the budget of its source and the number of words taken."""
    part = F.when(F.col("hash") < F.col("at"), F.col("size")).when((F.col("hash") == F.col("at")) & (F.col("held") > 0), F.floor(
        F.col("size") * F.least(F.lit(1.0), F.col("rest") / F.col("held")))).otherwise(0)
    return (sized.join(budget.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("taken", (F.col("whole") * F.col("size") + part).cast("long")))


def mixed_sources(docs: DataFrame, weights: tuple = WEIGHTS, total: float = TOTAL, most: int = MOST) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, source, size, source_size, target, taken``.

    ``size`` is the number of words (0 for a null text) and ``taken`` the number of words
    that the mix takes, repeats counted.  Each source is taken whole as often as its
    target allows; the rest comes from the documents below its threshold, and in part
    from those at it, so that the target is met to a word per document.  A null source
    is one of its own; rows that share a ``doc_id`` are taken alike.
    """
    sizes = stored(_sized(docs.select("doc_id", "source", "text")).drop("text"), "sizes")
    return _taken(sizes, source_budgets(sizes, weights, total, most)).select("doc_id", "source", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: tuple = WEIGHTS, total: float = TOTAL, most: int = MOST) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, whole, with all its columns.

    A document at the threshold is taken once more if at least half of it is due.
    Documents without words are left out.
    """
    budget = source_budgets(stored(_sized(docs.select("doc_id", "source", "text")).drop("text"), "sizes"), weights, total, most)
    row = F.struct(*(docs[c] for c in docs.columns)).alias("_row")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return (_taken(_sized(docs.select("doc_id", "source", "text", row)), budget).where("size > 0")
            .select(F.explode(F.array_repeat("_row", times)).alias("_row")).select("_row.*"))


def mixed_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixed_sources(spark.read.parquet(f"{folder}/documents.parquet"))
