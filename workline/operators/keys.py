"""Key generation and key constraints for loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workline.operators.sequence import running_sum_by_value


def assign_next_keys(existing: DataFrame, rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """Give ``rows`` consecutive keys after the largest stored one, in ``order_col`` order.

    ``order_col`` is an integer with distinct values (such as a request id).
    The numbering is a bucketed running count, so no single task sees all rows;
    an empty table starts at 1.
    """
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()
    ranks = running_sum_by_value(rows.select(order_col), [], order_col, {"_one": F.lit(1).cast("long")})
    numbered = rows.join(ranks.select(order_col, F.col("cum__one").alias("_rank")), order_col)
    return numbered.withColumn(key, top + F.col("_rank")).drop("_rank")


def too_long(cols: list[str], limit: int = 255) -> Column:
    """Any of the string columns holds more than ``limit`` characters."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | (F.char_length(F.col(c)) > limit)
    return cond


def any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def first_per_key(rows: DataFrame, key: list[str], order: list[str], stored: DataFrame | None = None) -> DataFrame:
    """Mark, among candidate rows, the one that sorts first within each key; others fail the key.

    Exact copies are told apart by expanding them from a per-row count, so the
    result is a bag with ``_first`` true on one copy of the winning row.  Keys
    already present in ``stored`` have no winner.  No window over a key is used,
    so a key with many rows is combined map-side.
    """
    cols = rows.columns
    grouped = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    best = rows.groupBy(*key).agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_best"))
    if stored is not None:
        best = best.join(stored.select(*key).distinct(), key, "left_anti")
    j = grouped.alias("g").join(best.alias("b"), key, "left")
    is_best = F.coalesce(F.struct(*[F.col(f"g.{c}") for c in order]).eqNullSafe(F.col("b._best")), F.lit(False))
    j = j.select(*[F.col(c) if c in key else F.col(f"g.{c}").alias(c) for c in cols], "_copies",
                 is_best.alias("_won"))
    exploded = j.select(*cols, "_won", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    return exploded.select(*cols, (F.col("_won") & (F.col("_copy") == 1)).alias("_first"))
