"""Salary reports that follow the published versions of the workforce tables.

Behind the reports lie sums and counts per department and year.  A refresh takes
the part of every employee whom a run touched out of them as it was before the
run, and puts it back in as it is after it.  Other employees are never summed up
again, and the histories are never shuffled.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.functions.dates import OPEN_END
from workline.functions.numeric import exact_ratio, round_whole
from workline.plans.maintenance import new_batch_id
from workline.plans.runs import WORKFORCE, apply_requests_by_month
from workline.plans.salary_reports import largest_groups
from workline.session import scratch_root, stored
from workline.sources.publish import all_versions, is_published, publish_tables, read_paths, read_published
from workline.sources.tables import Tables

# Sum of salaries, rows with a salary and all rows; then the same over current rows.
SUMS = ("total", "counted", "rows", "now_total", "now_counted", "now_rows")


def report_sums(salaries: DataFrame, dept_emp: DataFrame, as_of: dt.date) -> DataFrame:
    """``SUMS`` over distinct salary rows by start year: for each department of their employee, and once without one."""
    current = F.col("to_date") > F.lit(as_of)
    now = lambda value: F.sum(F.when(current, value).otherwise(0))
    paid, known, one = F.coalesce("salary", F.lit(0)), F.col("salary").isNotNull().cast("long"), F.lit(1)
    by_year = (salaries.distinct().groupBy("emp_no", F.year("from_date").alias("year"))
               .agg(*(total(value).alias(name) for name, total, value in zip(SUMS, (F.sum,) * 3 + (now,) * 3, (paid, known, one) * 2))))
    stays = dept_emp.where("dept_no is not null").distinct().groupBy("emp_no", "dept_no").agg(F.sum(one).alias("_m"), now(one).alias("_m_now"))
    stays = stays.groupBy("emp_no").agg(F.collect_list(F.struct("dept_no", "_m", "_m_now")).alias("_stays"))
    # Each salary row also counts once without a department, so both kinds of sums come from one pass.
    without = F.array(F.struct(F.lit(None).cast("string").alias("dept_no"), F.lit(1).cast("long").alias("_m"), F.lit(1).cast("long").alias("_m_now")))
    parts = by_year.join(stays, "emp_no", "left").select(
        "year", *SUMS, F.inline(F.when(F.col("_stays").isNull(), without).otherwise(F.concat("_stays", without))))
    times = lambda name: F.col(name) * F.col("_m_now" if name.startswith("now_") else "_m")
    return parts.groupBy("year", "dept_no").agg(*(F.sum(times(name)).alias(name) for name in SUMS))


def standard_reports(sums: DataFrame) -> DataFrame:
    """The four reports as ``report, year, dept_no, mean_salary``, from their sums alone."""
    def rows(name: str, df: DataFrame, mean: Column) -> DataFrame:
        pick = lambda c, kind: (F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c)
        return df.select(F.lit(name).alias("report"), pick("year", "int"), pick("dept_no", "string"), mean.cast("decimal(23,4)").alias("mean_salary"))

    groups = sums.where("dept_no is not null")
    by_year = groups.select("dept_no", "year", F.col("rows").alias("n"), exact_ratio("total", "counted").alias("avg_sal"))
    current = groups.groupBy("dept_no").agg(*(F.sum(name).alias(name) for name in SUMS[3:])).where("now_rows > 0")
    return reduce(DataFrame.unionByName, [
        rows("avg_salary_by_year", sums.where("dept_no is null").drop("dept_no"), round_whole(exact_ratio("total", "counted"))),
        rows("current_avg_salary_by_dept", current, round_whole(exact_ratio("now_total", "now_counted"))),
        rows("avg_salary_by_dept_year", by_year, F.col("avg_sal")),
        rows("largest_dept_by_year", largest_groups(by_year), F.col("avgsal"))])


def refresh_reports(tables: dict[str, DataFrame], store: str, reports: str) -> DataFrame:
    """Bring the reports in the folder ``reports`` up to date with every run published in ``store``.

    ``tables`` are those that the first run started from; runs are named after their
    dates.  Returns the reports of all runs with their ``run_date``.  Call it after each
    run or after several: finished reports are never made again.
    """
    spark = tables["salaries"].sparkSession
    before, last, done = tables, "start", []
    for run in all_versions(spark, store):
        version, day = run["version"], dt.date.fromisoformat(run["version"])
        after = {name: read_paths(spark, name, run["tables"][name]) for name in ("salaries", "dept_emp")}
        if last == "start":
            since = day
            if not is_published(spark, reports, last):
                # Employees whose rows end on a known later day drop out of the current means then, named in a request or not.
                # Runs only add rows that end on their own date or stay open, so this list never needs new ones.
                ends = reduce(DataFrame.unionAll, [tables[name].select("emp_no", "to_date") for name in after])
                ends = ends.where((F.col("to_date") > F.lit(day)) & (F.col("to_date") < F.lit(OPEN_END))).distinct()
                publish_tables({"sums": report_sums(before["salaries"], before["dept_emp"], day), "ends": ends.orderBy("to_date")}, reports, last)
        if not is_published(spark, reports, version):
            ended = read_published(spark, reports, "ends", "start").where((F.col("to_date") > F.lit(since)) & (F.col("to_date") <= F.lit(day)))
            named = read_paths(spark, "outcomes", run["tables"]["outcomes"]).where("error_code is null")
            touched = stored(named.select("emp_no").unionAll(ended.select("emp_no")).distinct(), "touched")
            part = lambda state, as_of: report_sums(*(state[name].join(touched, "emp_no", "left_semi") for name in after), as_of)
            taken_out = part(before, since).select("year", "dept_no", *((-F.col(name)).alias(name) for name in SUMS))
            sums = (read_published(spark, reports, "sums", last).unionByName(taken_out).unionByName(part(after, day))
                    .groupBy("year", "dept_no").agg(*(F.sum(name).alias(name) for name in SUMS)).where("rows > 0"))
            sums = stored(sums, "sums")
            publish_tables({"sums": sums, "reports": standard_reports(sums)}, reports, version)
        done.append(read_published(spark, reports, "reports", version).select(F.lit(day).alias("run_date"), "*"))
        before, last, since = after, version, day
    empty = spark.createDataFrame([], "run_date date, report string, year int, dept_no string, mean_salary decimal(23,4)")
    return reduce(DataFrame.unionByName, done, empty)


def refresh_reports_monthly_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Apply all requests month by month and keep four salary reports up to date; pass ``out_root`` to go on with runs there."""
    t = Tables(spark, root)
    tables = {name: t.get(name) for name in WORKFORCE}
    out_root = out_root or f"{scratch_root(spark)}/refresh_reports_monthly/{new_batch_id()}"
    apply_requests_by_month(tables, t.hire_requests, t.salary_requests, t.retire_requests, f"{out_root}/tables")
    return refresh_reports(tables, f"{out_root}/tables", f"{out_root}/reports")
