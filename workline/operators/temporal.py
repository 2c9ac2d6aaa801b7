"""Operators over effective-dated history tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workline.functions.dates import OPEN_END


def current_rows(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows with ``to_date > as_of``; a NULL end is never current."""
    return history.where(F.col("to_date") > F.lit(as_of))


def rows_valid_on(history: DataFrame, day: dt.date) -> DataFrame:
    """Rows whose ``[from_date, to_date)`` contains ``day``."""
    d = F.lit(day)
    return history.where((F.col("from_date") <= d) & (d < F.col("to_date")))


def order_key(col: str, descending: bool = False, kind: str = "other") -> Column:
    """A column whose ascending order is the requested order of ``col``.

    Dates and integers are negated for a descending order; other types only
    support ascending order here.
    """
    c = F.col(col)
    if not descending:
        return c
    if kind == "date":
        return -F.datediff(c, F.lit(dt.date(1970, 1, 1)))
    return -c


def first_by_order(df: DataFrame, keys: list[str], order: list[Column], payload: list[str],
                   prefix: str = "") -> DataFrame:
    """One row per key: the payload of the row that sorts first by ``order``.

    Uses ``min`` over a struct, which aggregates partially before the shuffle,
    so a key holding a large share of the rows is combined map-side instead of
    being gathered into one task.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(f"_p_{c}") for c in payload]
    agg = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return agg.select(*keys, *[F.col(f"_best._p_{c}").alias(prefix + c) for c in payload])


def latest_current(history: DataFrame, as_of: dt.date, value_col: str,
                   keys: tuple[str, ...] = ("emp_no",)) -> DataFrame:
    """Per key, the current row that started last (ties: smallest value, then end)."""
    cur = current_rows(history, as_of)
    return first_by_order(
        cur, list(keys),
        [order_key("from_date", True, "date"), F.col(value_col), F.col("to_date")],
        ["from_date", value_col, "to_date"])


def close_latest_open(history: DataFrame, keys: DataFrame, as_of: dt.date, value_col: str) -> DataFrame:
    """Set ``to_date = as_of`` on each listed key's current row that started last.

    ``history`` must hold distinct rows.  Returns the whole table with a boolean
    ``closed`` column; every other row, including other current rows of the same
    key, is unchanged.
    """
    targets = latest_current(history.join(keys.select("emp_no").distinct(), "emp_no", "left_semi"),
                             as_of, value_col).withColumn("_hit", F.lit(True))
    cond = [history["emp_no"] == targets["emp_no"], history["from_date"] == targets["from_date"],
            history["to_date"] == targets["to_date"], history[value_col].eqNullSafe(targets[value_col])]
    joined = history.alias("h").join(targets.alias("t"), cond, "left")
    hit = F.coalesce(F.col("t._hit"), F.lit(False))
    return joined.select(
        F.col("h.emp_no").alias("emp_no"), F.col(f"h.{value_col}").alias(value_col),
        F.col("h.from_date").alias("from_date"),
        F.when(hit, F.lit(as_of)).otherwise(F.col("h.to_date")).alias("to_date"),
        hit.alias("closed"))


def close_rows(history: DataFrame, closed: DataFrame, as_of: dt.date, value_col: str) -> DataFrame:
    """``history`` with the end of every row that ``closed`` lists set to ``as_of``.

    ``closed`` has distinct rows with the columns of ``history``, all current on
    ``as_of``; each closes all of its copies.  Only current rows are looked up; the
    others, nearly all of a long history, are passed on without a shuffle.
    """
    current = F.coalesce(F.col("to_date") > F.lit(as_of), F.lit(False))
    same = [F.col(f"h.{c}").eqNullSafe(F.col(f"x.{c}")) for c in ("from_date", "to_date", value_col)]
    joined = current_rows(history, as_of).alias("h").join(closed.withColumn("_close", F.lit(True)).alias("x"),
                                                          [F.col("h.emp_no") == F.col("x.emp_no"), *same], "left")
    looked_up = joined.select("h.emp_no", f"h.{value_col}", "h.from_date",
                              F.when(F.col("x._close"), F.lit(as_of)).otherwise(F.col("h.to_date")).alias("to_date"))
    return history.where(~current).select(looked_up.columns).unionAll(looked_up)


def open_intervals(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Stamp new rows as valid from ``as_of`` until the open end."""
    return rows.withColumns({"from_date": F.lit(as_of), "to_date": F.lit(OPEN_END)})
