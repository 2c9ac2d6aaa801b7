"""Views of single employees and managers over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workline.functions.dates import as_of_date
from workline.operators.dominance import sum_dominating
from workline.operators.timeline import employee_timeline
from workline.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def _day(date: Column) -> Column:
    """Days since the year 1, never negative."""
    return F.unix_date(date) + dt.date(1970, 1, 1).toordinal()


def staff_led_by_manager(dept_manager: DataFrame, dept_emp: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each distinct assignment with ``staff``: the different people of its department over all its days before ``as_of``.

    Overlapping and adjoining stays of an employee are merged.  An assignment then meets one stay more
    of an employee than it holds gaps between their stays, so people are stays met less gaps held, and
    neither needs managers paired with employees.
    """
    # Of stays that start on one day the longest counts, so an employee has at most one row a day.
    stays = (dept_emp.where("dept_no is not null and from_date < to_date").groupBy("dept_no", "emp_no", _day("from_date").alias("start"))
             .agg(F.max(_day("to_date")).alias("end")))
    earlier = Window.partitionBy("dept_no", "emp_no").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # A gap lies where all earlier stays have ended; a stay is known by its start and the end before the next gap.
    marked = stays.withColumn("before", F.max("end").over(earlier)).withColumn("opens", F.col("before").isNull() | (F.col("start") > F.col("before")))
    whole = Window.partitionBy("dept_no", "emp_no").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = (marked.withColumn("stay", F.sum(F.col("opens").cast("int")).over(whole)).groupBy("dept_no", "emp_no", "stay")
              .agg(F.min("start").alias("x"), F.max("end").alias("y")))
    gaps = marked.where("opens and before is not null").select("dept_no", F.col("start").alias("x"), F.col("before").alias("y"), F.lit(-1).alias("n"))
    points = merged.select("dept_no", "x", "y", F.lit(1).alias("n")).unionAll(gaps).withColumnRenamed("dept_no", "key")

    led = dept_manager.select("dept_no", "emp_no", "from_date", "to_date").distinct().withColumns(
        {"x": _day(F.least("to_date", F.lit(as_of))) - 1, "y": _day("from_date") + 1})
    counted = sum_dominating(points, led.where("x + 1 >= y").select(F.col("dept_no").alias("key"), "x", "y"))
    return (led.join(counted.withColumnRenamed("key", "dept_no"), ["dept_no", "x", "y"], "left")
            .select("dept_no", "emp_no", "from_date", "to_date", F.coalesce("total", F.lit(0)).cast("long").alias("staff")))


def staff_led_by_manager_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return staff_led_by_manager(t.dept_manager, t.dept_emp, as_of_date(as_of))


def employee_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return employee_timeline(t.salaries, t.dept_emp, t.titles)
