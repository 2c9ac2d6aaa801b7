"""Runs of change requests that build on each other, and what they changed.

A run applies a batch of requests to the newest tables and publishes the result
as a version of its own, so the next run, an audit or a following system can
start from it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.functions.dates import OPEN_END, as_of_date
from workline.operators.temporal import current_rows, first_by_order, order_key
from workline.plans.maintenance import (
    DEFAULT_AS_OF, MIN_SALARY, RefusedRequests, apply_batch, change_salaries, new_batch_id, replay_requests, retire_employees,
    validate_hires,
)
from workline.session import scratch_root
from workline.sources.publish import NewerVersion, latest_version, publish_tables, read_paths, read_published
from workline.sources.rewrite import shared
from workline.sources.schemas import SCHEMAS, VALUE_COLUMN
from workline.sources.tables import Tables

WORKFORCE = ("employees", "salaries", "dept_emp", "titles")


def check_requests(tables: dict[str, DataFrame], hire: DataFrame, salary: DataFrame, retire: DataFrame,
                   as_of: dt.date = DEFAULT_AS_OF, min_salary: int = MIN_SALARY, strict: bool = False) -> DataFrame:
    """The first failing test of each request, as if it were the only one; changes nothing.

    With ``strict`` a failing request raises an error, so a caller can stop before a run.
    """
    hires = validate_hires(hire, tables["titles"], min_salary).select("request_id", F.lit("hire").alias("kind"), "error_code")
    named = (salary.select("request_id", F.lit("salary").alias("kind"), "emp_no", F.col("salary").isNull().alias("_lacks"))
             .unionByName(retire.select("request_id", F.lit("retire").alias("kind"), "emp_no", F.lit(False).alias("_lacks")))
             .dropDuplicates(["request_id"]))
    active = current_rows(tables["salaries"], as_of).select("emp_no", F.lit(True).alias("_active")).distinct()
    code = (F.when(F.col("emp_no").isNull() | F.col("_lacks"), F.lit("NULL_ARGUMENT"))
            .when(F.col("_active").isNull(), F.lit("EMPLOYEE_NOT_ACTIVE")))
    checked = hires.unionByName(named.join(active, "emp_no", "left").select("request_id", "kind", code.alias("error_code")))
    if strict:
        failing = checked.where(F.col("error_code").isNotNull()).first()
        if failing is not None:
            raise ValueError(f"request {failing.request_id} fails: {failing.error_code}")
    return checked


def months_of(*requests: DataFrame) -> list[dt.date]:
    """First days of the calendar months in which requests were made, in order."""
    months = reduce(DataFrame.unionAll, [r.select(F.trunc("submitted_at", "month").alias("month")) for r in requests]).distinct()
    return sorted(r.month for r in months.collect())


def apply_requests_by_month(tables: dict[str, DataFrame], hire: DataFrame, salary: DataFrame, retire: DataFrame,
                            out_root: str) -> DataFrame:
    """Apply each calendar month's requests on the first day of the next, starting from the tables of the run before.

    Every run publishes its tables, outcomes and rejects in ``out_root`` as one
    version named after its date.  Calling this again goes on after the last
    published run and changes nothing in finished ones.  ``tables`` must read
    whole Parquet files; runs share the files that they leave unchanged.
    """
    spark = salary.sparkSession
    month = F.trunc("submitted_at", "month")
    done = spark.createDataFrame([], "request_id bigint, run_date date, kind string, emp_no bigint, error_code string, "
                                     "closed_from_date date")
    for start in months_of(hire, salary, retire):
        run_date = (start + dt.timedelta(days=31)).replace(day=1)
        batch = [r.where(month == F.lit(start)) for r in (hire, salary, retire)]
        outcomes = apply_batch(tables, *batch, out_root, run_date.isoformat(), run_date, whole_files=True)
        tables = {name: read_published(spark, out_root, name, run_date.isoformat()) for name in WORKFORCE}
        done = done.unionByName(outcomes.select(
            "request_id", F.lit(run_date).alias("run_date"), "kind", "emp_no", "error_code",
            F.when(F.col("kind") == "salary", F.col("closed_from_date")).alias("closed_from_date")))
    return done


def publish_for_changes(tables: dict[str, DataFrame], out_root: str, version: str, rows_per_file: int = 1_000_000) -> None:
    """Publish tables as files that hold neighbouring employee numbers, so that later changes touch few of them.

    An employee with very many rows takes several files, split by start date.
    """
    def laid_out(df: DataFrame):
        by = [c for c in ("emp_no", "from_date") if c in df.columns]
        parts = -(-df.count() // rows_per_file) or 1
        return lambda path: df.repartitionByRange(parts, *by).sortWithinPartitions(*by).write.parquet(path)

    publish_tables({name: laid_out(df) for name, df in tables.items()}, out_root, version, spark=next(iter(tables.values())).sparkSession)


def next_version(version: str) -> str:
    return f"{int(version) + 1:010d}"


def newest_tables(spark: SparkSession, store: str) -> tuple[str, dict[str, DataFrame]]:
    """Name of the newest version in ``store``, and its workforce tables."""
    newest = latest_version(spark, store)
    return newest["version"], {name: read_paths(spark, name, paths) for name, paths in newest["tables"].items() if name in WORKFORCE}


def change_and_retire(spark: SparkSession, store: str, emp: int, new_salary: int, as_of: dt.date = DEFAULT_AS_OF) -> bool:
    """Change one employee's salary in the newest tables of ``store``, then retire them; False if they aren't employed.

    Each call is a version of its own that shares all files without the employee's
    changed rows.  A refused call publishes nothing.
    """
    change = spark.createDataFrame([(1, emp, new_salary)], "request_id bigint, emp_no bigint, salary bigint")
    for call, request in ((change_salaries, change), (retire_employees, change.drop("salary"))):
        base, tables = newest_tables(spark, store)
        tables.setdefault("employees", spark.createDataFrame([], SCHEMAS["employees"]))  # neither call needs them
        try:
            call(tables, request, store, next_version(base), as_of, whole_files=True, strict=True, base=base)
        except RefusedRequests:
            return False
    return True


def competing_runs(spark: SparkSession, store: str, batches: list[tuple[dt.date, list[DataFrame]]], as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Apply batches that all start from the newest version of ``store``; one row per attempt.

    ``batches`` has a month with its hires, salary changes and departures.  The first to
    publish succeeds.  The others are refused, as their version is no longer the newest, and
    start again from there, so no change is lost and no employee number is given twice.
    """
    attempts, turn = [], 1
    while batches:
        base, tables = newest_tables(spark, store)
        refused = []
        for month, requests in batches:
            try:
                outcomes = apply_batch(tables, *requests, store, next_version(base), as_of, whole_files=True, base=base)
            except NewerVersion:
                refused.append((month, requests))
                attempts.append((month, turn, int(base), None, None, None, None))
                continue
            hired = F.when(F.col("kind") == "hire", F.col("emp_no"))
            found = outcomes.where("error_code is null").agg(F.count("*"), F.min(hired), F.max(hired)).first()
            attempts.append((month, turn, int(base), int(next_version(base)), *found))
        batches, turn = refused, turn + 1
    return spark.createDataFrame(attempts, "month date, round int, base_version int, published_version int, accepted bigint, "
                                           "first_emp_no bigint, last_emp_no bigint")


def employee_rows(tables: dict[str, DataFrame], emp: int) -> DataFrame:
    """The distinct history rows of one employee: ``table_name, from_date, to_date, value``."""
    return reduce(DataFrame.unionAll, [
        tables[name].where(F.col("emp_no") == emp).select(F.lit(name).alias("table_name"), "from_date", "to_date",
                                                          F.col(VALUE_COLUMN[name]).cast("string").alias("value")).distinct()
        for name in ("salaries", "dept_emp", "titles")])


def history_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """History rows that only one of two states of the tables holds, marked ADDED or REMOVED; repeats count once."""
    def changed(name: str) -> DataFrame:
        value = F.col(VALUE_COLUMN[name]).cast("string").alias("value")
        side = lambda df, new: df.select("emp_no", "from_date", "to_date", value, F.lit(new).alias("_new"))
        rows = side(before[name], False).unionAll(side(after[name], True))
        # Equal rows are combined before the shuffle; a row of one side only has one mark.
        marks = rows.groupBy("emp_no", "from_date", "to_date", "value").agg(
            F.min("_new").alias("_low"), F.max("_new").alias("_high")).where(F.col("_low") == F.col("_high"))
        return marks.select(F.when(F.col("_low"), "ADDED").otherwise("REMOVED").alias("change"),
                            F.lit(name).alias("table_name"), "emp_no", "from_date", "to_date", "value")
    return reduce(DataFrame.unionAll, [changed(name) for name in ("salaries", "dept_emp", "titles")])


def dept_budget_forecast(salaries: DataFrame, dept_emp: DataFrame, changed_salaries: DataFrame) -> DataFrame:
    """Annual payroll per department over open salary rows, before and after a batch of salary changes."""
    is_open = F.col("to_date") == F.lit(OPEN_END)
    amount = F.coalesce(F.col("salary"), F.lit(0)).cast("decimal(20,0)")
    side = lambda df, now, later: df.where(is_open).distinct().select(
        "emp_no", (amount * now).alias("now"), (amount * later).alias("later"), F.lit(later).alias("stays"))
    per_employee = side(salaries, 1, 0).unionAll(side(changed_salaries, 0, 1)).groupBy("emp_no").agg(
        F.sum("now").alias("now"), F.sum("later").alias("later"), F.max("stays").alias("stays"))
    dept = first_by_order(dept_emp.where(is_open), ["emp_no"],
                          [order_key("from_date", True, "date"), F.col("dept_no").isNull(), F.col("dept_no")], ["dept_no"])
    return per_employee.join(dept, "emp_no", "left").groupBy("dept_no").agg(
        F.sum("stays").cast("bigint").alias("employees"), F.sum("now").cast("decimal(38,0)").alias("payroll_now"),
        F.sum("later").cast("decimal(38,0)").alias("payroll_next_year"))


# ---- jobs over a folder of tables -------------------------------------------------------------


def _workforce(t: Tables) -> dict[str, DataFrame]:
    return {name: t.get(name) for name in WORKFORCE}


def _new_root(spark: SparkSession, name: str) -> str:
    return f"{scratch_root(spark)}/{name}/{new_batch_id()}"


def check_requests_before_run_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, strict: bool = False) -> DataFrame:
    t = Tables(spark, root)
    return check_requests(_workforce(t), t.hire_requests, t.salary_requests, t.retire_requests, as_of_date(as_of),
                          strict=strict)


def apply_requests_by_month_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Apply all requests month by month; pass ``out_root`` to go on with runs published there."""
    t = Tables(spark, root)
    return apply_requests_by_month(_workforce(t), t.hire_requests, t.salary_requests, t.retire_requests,
                                   out_root or _new_root(spark, "apply_requests_by_month"))


def change_one_employee_job(spark: SparkSession, root: str, emp: int = 10016, new_salary: int = 3000, as_of=DEFAULT_AS_OF,
                            store: str | None = None) -> DataFrame:
    """History of one employee after a salary change and their departure; pass ``store`` to go on with tables published there."""
    t = Tables(spark, root)
    histories = ("salaries", "dept_emp", "titles")
    if store is None:
        store = _new_root(spark, "change_one_employee")
        publish_for_changes({name: t.get(name) for name in histories}, store, next_version("0"))
    change_and_retire(spark, store, emp, new_salary, as_of_date(as_of))
    return employee_rows({name: read_published(spark, store, name) for name in histories}, emp)


def competing_request_runs_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """One run for each calendar month of requests, all started from the tables as given."""
    t = Tables(spark, root)
    if store is None:
        store = _new_root(spark, "competing_request_runs")
        publish_tables({name: shared(df) for name, df in _workforce(t).items()}, store, next_version("0"), spark=spark)
    requests = (t.hire_requests, t.salary_requests, t.retire_requests)
    return competing_runs(spark, store, [(m, [r.where(F.trunc("submitted_at", "month") == F.lit(m)) for r in requests])
                                         for m in months_of(*requests)], as_of_date(as_of))


def batch_change_feed_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    after = replay_requests(_workforce(t), t.hire_requests, t.salary_requests, t.retire_requests, as_of_date(as_of))
    return history_changes(_workforce(t), after)


def salary_history_as_of_version_job(spark: SparkSession, root: str, version: int = 2, as_of=DEFAULT_AS_OF,
                                     out_root: str | None = None) -> DataFrame:
    """Publish the tables as given, after the hires and after the salary changes; return one version's salaries."""
    t, day = Tables(spark, root), as_of_date(as_of)
    out_root = out_root or _new_root(spark, "salary_history_as_of_version")
    names = [f"{n:010d}" for n in (1, 2, 3)]
    publish_tables(_workforce(t), out_root, names[0])
    stored = lambda name: {table: read_published(spark, out_root, table, name) for table in WORKFORCE}
    apply_batch(stored(names[0]), t.hire_requests, None, None, out_root, names[1], day, whole_files=True)
    apply_batch(stored(names[1]), None, t.salary_requests, None, out_root, names[2], day, whole_files=True)
    return read_published(spark, out_root, "salaries", f"{version:010d}")


def dept_budget_forecast_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Next year's payroll per department if all valid salary requests are applied."""
    t = Tables(spark, root)
    after = replay_requests(_workforce(t), None, t.salary_requests, None, as_of_date(as_of))
    return dept_budget_forecast(t.salaries, t.dept_emp, after["salaries"])
