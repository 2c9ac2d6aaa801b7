"""Report runs, versioned publishing, the SQL-callable lookup and the stand-in history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.functions.dates import as_of_date
from workline.functions.sql_functions import register_current_salary
from workline.plans import salary_reports as sr
from workline.session import scratch_root, stored
from workline.sources.derived import derive_salaries_from_orders
from workline.sources.publish import publish_tables, read_published
from workline.sources.schemas import HISTORY_TABLES
from workline.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def publish_hr_version(tables: dict[str, DataFrame], root: str, version: str) -> DataFrame:
    """Publish the workforce tables unchanged as one version and count rows read back from it."""
    publish_tables(tables, root, version)
    spark = next(iter(tables.values())).sparkSession
    parts = [read_published(spark, root, name, version).groupBy().count()
             .select(F.lit(name).alias("table_name"), F.col("count").alias("rows")) for name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def standard_reports(t: Tables, as_of: dt.date) -> dict[str, DataFrame]:
    """The seven standard workforce reports for one pinned reporting date."""
    groups = stored(sr.dept_year_groups(t.salaries, t.dept_emp), "dept-year-groups")  # two reports need them
    return {
        "avg_salary_by_year": sr.avg_salary_by_year(t.salaries),
        "current_avg_salary_by_dept": sr.current_avg_salary_by_dept(t.salaries, t.dept_emp, as_of),
        "avg_salary_by_dept_year": sr.avg_salary_by_dept_year(t.salaries, t.dept_emp, groups),
        "largest_dept_by_year": sr.largest_dept_by_year(t.salaries, t.dept_emp, groups),
        "longest_serving_manager": sr.longest_serving_manager(t.dept_manager, t.employees, as_of),
        "top_salary_deviation": sr.top_salary_deviation(t.salaries, t.dept_emp, as_of, 10),
        "payroll_within_budget": sr.payroll_within_budget(t.salaries, as_of, 500000),
    }


def workforce_reports(spark: SparkSession, root: str, out_dir: str, as_of: dt.date) -> DataFrame:
    """Run the seven reports for one pinned date, publish each to its own folder, and count their rows.

    The reports of one run are published together under ``<out_dir>/as_of=<date>``;
    a rerun for the same date publishes a newer version that replaces the
    earlier one for readers, without deleting it.  Counts come from what was written.
    """
    reports = standard_reports(Tables(spark, root), as_of)
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    paths = publish_tables(reports, f"{out_dir}/as_of={as_of.isoformat()}", version)
    parts = [spark.read.parquet(paths[name]).groupBy().count().select(F.lit(name).alias("report"),
                                                                      F.col("count").alias("rows"))
             for name in reports]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_salary_sql(spark: SparkSession, keys: DataFrame, salaries: DataFrame, as_of: dt.date) -> DataFrame:
    """Apply the registered SQL current-salary functions to every distinct requested employee."""
    register_current_salary(spark, salaries, as_of)
    keys.where(F.col("emp_no").isNotNull()).select("emp_no").distinct().createOrReplaceTempView("salary_lookup_keys")
    return spark.sql("SELECT emp_no, current_salary(emp_no) AS salary, current_salary_error(emp_no) AS error "
                     "FROM salary_lookup_keys")


# ---- jobs over a folder of tables -------------------------------------------------------------


def publish_hr_version_job(spark: SparkSession, root: str, out_root: str | None = None,
                           version: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    names = ("employees", *HISTORY_TABLES)
    return publish_hr_version({n: t.get(n) for n in names}, out_root or f"{scratch_root(spark)}/hr",
                              version or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f"))


def workforce_reports_entry_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                out_dir: str | None = None) -> DataFrame:
    """Run and publish the seven standard reports for one reporting date; rows per report."""
    return workforce_reports(spark, root, out_dir or f"{scratch_root(spark)}/reports", as_of_date(as_of))


def current_salary_sql_function_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current salary (or an ambiguity mark) of each employee named in retirement requests, via SQL functions."""
    t = Tables(spark, root)
    return current_salary_sql(spark, t.retire_requests, t.salaries, as_of_date(as_of))


def derive_salaries_from_orders_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return derive_salaries_from_orders(t.orders, t.customer)
