"""A stand-in salary history derived from the shared order tables.

Customers play employees and each customer's orders play salary changes:
one row per customer and order date (the highest order key of the day wins),
valid until that customer's next order date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workline.functions.dates import OPEN_END
from workline.operators.sequence import day_number, hot_keys, with_previous

# Customers whose key ends in 7 are leavers; their last row ends on this date.
LEAVER_END = dt.date(2001, 12, 1)


def derive_salaries_from_orders(orders: DataFrame, customer: DataFrame, hot_threshold: int = 100_000) -> DataFrame:
    """``emp_no, salary, from_date, to_date`` built from orders joined to customers."""
    o = orders.where(F.col("o_orderdate").isNotNull()).select(
        "o_orderkey", "o_custkey", "o_totalprice", F.to_date("o_orderdate").alias("from_date"))
    j = o.join(customer.select(F.col("c_custkey").alias("o_custkey")), "o_custkey")
    day = j.groupBy("o_custkey", "from_date").agg(F.max(F.struct("o_orderkey", "o_totalprice")).alias("_o"))
    rows = day.select((F.col("o_custkey") + 10001).cast("bigint").alias("emp_no"), "from_date",
                      (F.lit(30000) + F.lit(100) * F.floor(F.col("_o.o_totalprice") / 500)).cast("bigint").alias("salary"),
                      (F.col("o_custkey") % 10 == 7).alias("_leaver"))
    # The next start is the previous row in descending date order; customers with very many
    # order days are split by day instead of being windowed in one task.
    later_first = -day_number("from_date")
    nxt = with_previous(rows, "emp_no", [later_first], ["from_date"], hot_keys(rows, "emp_no", hot_threshold),
                        later_first)
    end = F.coalesce(F.col("prev_from_date"), F.when(F.col("_leaver"), F.lit(LEAVER_END)).otherwise(F.lit(OPEN_END)))
    return nxt.select("emp_no", "salary", "from_date", end.alias("to_date"))
