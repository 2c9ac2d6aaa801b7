"""Single table-level operations, each run over the workforce and course tables.

These are the building blocks the reports and batches are made of, exposed one
by one so each can be run, timed and checked on its own: scans, filters,
joins, aggregates, the running sum, ordering, scalar functions, key checks and
layouts.  Most are one or two DataFrame calls.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.functions.dates import as_of_date
from workline.functions.numeric import exact_ratio, round_whole
from workline.functions.text import fold
from workline.operators.keys import assign_next_keys
from workline.operators.quality import append_rows, duplicate_rows
from workline.operators.sequence import running_sum_by_value
from workline.operators.temporal import current_rows, first_by_order, open_intervals, order_key
from workline.plans import courses, maintenance, salary_reports as sr
from workline.session import scratch_root
from workline.sources.layout import create_table_if_absent, write_range_partitioned
from workline.sources.schemas import SCHEMAS
from workline.sources.tables import Tables, read_table

DEFAULT_AS_OF = dt.date(2026, 1, 1)
COURSE_TABLES = ("students", "teachers", "courses")


def _dir(spark: SparkSession, name: str) -> str:
    return f"{scratch_root(spark)}/{name}/{uuid.uuid4().hex}"


# ---- scans, sources and sinks -----------------------------------------------------------------


def scan_table_job(spark: SparkSession, root: str, name: str = "salaries") -> DataFrame:
    """Full scan of one table by name, with its declared schema."""
    return read_table(spark, root, name)


def create_table_job(spark: SparkSession, root: str, catalog_dir: str | None = None) -> DataFrame:
    """Create the three course tables with their declared schemas unless present, fill them, and list them.

    Returns ``table_name, created, columns, rows``; a second run against the
    same folder reports ``created = false`` and keeps the stored rows.
    """
    cat = catalog_dir or _dir(spark, "course_catalog")
    t = Tables(spark, root)
    parts = []
    for name in COURSE_TABLES:
        path = f"{cat}/{name}"
        created = create_table_if_absent(spark, path, SCHEMAS[name])
        stored = spark.read.schema(SCHEMAS[name]).parquet(path)
        if created:
            append_rows(t.get(name), stored, path)
        n = spark.read.schema(SCHEMAS[name]).parquet(path).count()
        parts.append((name, created, len(SCHEMAS[name].fields), n))
    return spark.createDataFrame(parts, "table_name string, created boolean, columns int, rows bigint")


def append_rows_job(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Append student rows listed with email before name; columns are matched by name."""
    path = table_dir or _dir(spark, "students_append")
    create_table_if_absent(spark, path, SCHEMAS["students"])
    stored = spark.read.schema(SCHEMAS["students"]).parquet(path)
    src = Tables(spark, root).students.select("student_no", "teacher_no", "course_no", "email", "student_name",
                                              "birth_date")
    append_rows(src, stored, path)
    return spark.read.schema(SCHEMAS["students"]).parquet(path)


def write_range_partitioned_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write students split into birth-year ranges and count the rows stored in each range folder."""
    out = path or _dir(spark, "students_ranges")
    write_range_partitioned(Tables(spark, root).students, out, sort_col="email")
    return spark.read.parquet(out).groupBy("birth_range").agg(F.count(F.lit(1)).alias("rows"))


def append_with_generated_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Insert teachers without their keys twice; keys run from 1 and the second load continues.

    Rows are numbered in the order of their stored teacher numbers.  Returns
    ``load, teacher_no (generated), teacher_name, phone_no``.
    """
    src = Tables(spark, root).teachers.select(F.col("teacher_no").alias("_order"), "teacher_name", "phone_no")
    empty = spark.createDataFrame([], "teacher_no bigint")
    first = assign_next_keys(empty, src, "teacher_no", "_order")
    second = assign_next_keys(first.select("teacher_no"), src, "teacher_no", "_order")
    return (first.select(F.lit(1).alias("load"), "teacher_no", "teacher_name", "phone_no")
            .unionByName(second.select(F.lit(2).alias("load"), "teacher_no", "teacher_name", "phone_no")))


def enforce_primary_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Student rows tagged by the required-column, length and (student_no, birth_date) key checks."""
    return courses.validate_students(Tables(spark, root).students)


def enforce_unique_job(spark: SparkSession, root: str) -> DataFrame:
    """Teacher rows tagged by the checks ending in phone-number uniqueness."""
    return courses.validate_teachers(Tables(spark, root).teachers)


def enforce_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Course rows tagged by the required-column and name-length checks."""
    return courses.validate_courses(Tables(spark, root).courses).select("course_no", "error_code")


# ---- projections, filters and predicates ------------------------------------------------------


def project_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Salary rows with computed, aliased columns: monthly amount and interval length."""
    s = Tables(spark, root).salaries
    return s.select("emp_no", "salary", "from_date", "to_date",
                    exact_ratio("salary", 12).alias("monthsal"),
                    F.datediff("to_date", "from_date").alias("days"))


def filter_equals_job(spark: SparkSession, root: str, emp: int = 10001) -> DataFrame:
    """One employee's whole salary history (an equality pushed into the scan)."""
    return Tables(spark, root).salaries.where(F.col("emp_no") == F.lit(emp))


def filter_current_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Salary rows that end after the reporting date, including rows that have not started."""
    return current_rows(Tables(spark, root).salaries, as_of_date(as_of))


def filter_conjunction_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Salary rows that have started and are still current on the reporting date."""
    d = F.lit(as_of_date(as_of))
    return Tables(spark, root).salaries.where((F.col("from_date") <= d) & (F.col("to_date") > d))


def filter_below_job(spark: SparkSession, root: str, limit: int = 30000) -> DataFrame:
    """Salary rows strictly below the hiring floor."""
    return Tables(spark, root).salaries.where(F.col("salary") < F.lit(limit))


def filter_scalar_subquery_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Manager assignments as long as the longest current one (an uncorrelated scalar subquery)."""
    dm = Tables(spark, root).dept_manager.distinct()
    longest = (current_rows(dm, as_of_date(as_of))
               .agg(F.max(F.datediff("to_date", "from_date"))).scalar())
    return dm.where(F.datediff("to_date", "from_date") == longest)


# ---- joins ------------------------------------------------------------------------------------


def join_inner_job(spark: SparkSession, root: str) -> DataFrame:
    """Salary rows with the employee's names (many-to-one equi-join on emp_no)."""
    t = Tables(spark, root)
    e = t.employees.select("emp_no", "first_name", "last_name").distinct()
    # Tasks hold one row for each employee, rather than sort all of their salaries.
    return t.salaries.join(e.hint("shuffle_hash"), "emp_no").select("emp_no", "salary", "from_date", "to_date", "first_name", "last_name")


def join_current_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current salary rows paired with current department rows of the same employee."""
    t = Tables(spark, root)
    return sr.current_pairs(t.salaries, t.dept_emp, as_of_date(as_of))


def join_group_stats_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every current pair with its department's mean and the absolute difference."""
    t = Tables(spark, root)
    return sr.salary_deviation(t.salaries, t.dept_emp, as_of_date(as_of))


def join_anti_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Salary requests naming an employee with no current salary row (NULL employee numbers excluded)."""
    t = Tables(spark, root)
    active = current_rows(t.salaries, as_of_date(as_of)).select("emp_no").distinct()
    return (t.salary_requests.where(F.col("emp_no").isNotNull()).join(active, "emp_no", "left_anti")
            .select("request_id", "emp_no", "salary"))


# ---- aggregations -----------------------------------------------------------------------------


def agg_avg_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact mean (four decimals) of current pair salaries per department."""
    t = Tables(spark, root)
    p = sr.current_pairs(t.salaries, t.dept_emp, as_of_date(as_of))
    return p.groupBy("dept_no").agg(exact_ratio(F.sum("salary"), F.count("salary")).alias("avg_salary"))


def agg_count_avg_job(spark: SparkSession, root: str) -> DataFrame:
    """Pair count and exact mean per department and salary start year."""
    t = Tables(spark, root)
    return sr.dept_year_groups(t.salaries, t.dept_emp).select("dept_no", "year", "n", "avg_sal")


def agg_max_of_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Largest pair count per year among the department-year groups."""
    t = Tables(spark, root)
    g = sr.dept_year_groups(t.salaries, t.dept_emp)
    return g.groupBy("year").agg(F.max("n").alias("max_n"))


def agg_global_max_job(spark: SparkSession, root: str) -> DataFrame:
    """The largest employee number: one row, NULL on an empty table."""
    return Tables(spark, root).employees.agg(F.max("emp_no").alias("max_emp_no"))


def agg_distinct_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct job titles as stored."""
    return Tables(spark, root).titles.select("title").distinct()


def agg_having_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Employees with more than one current salary row (a count filtered after grouping)."""
    cur = current_rows(Tables(spark, root).salaries, as_of_date(as_of))
    return cur.groupBy("emp_no").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Student value combinations, ignoring the student number, occurring more than once."""
    cols = ["teacher_no", "course_no", "student_name", "email", "birth_date"]
    return duplicate_rows(Tables(spark, root).students, cols)


# ---- running sum, ordering ------------------------------------------------------------------


def running_sum_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each current salary row with the sum of all current salaries up to and including its amount."""
    rows = current_rows(Tables(spark, root).salaries, as_of_date(as_of)).where(F.col("salary").isNotNull())
    cum = running_sum_by_value(rows, [], "salary", {"_amt": F.col("salary").cast("decimal(38,0)")})
    return rows.join(cum.select("salary", F.col("cum__amt").alias("running_total")), "salary").select(
        "emp_no", "salary", "from_date", "to_date", "running_total")


def sort_rows_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current salary rows sorted by salary, highest first (a range-partitioned global sort)."""
    cur = current_rows(Tables(spark, root).salaries, as_of_date(as_of))
    return cur.orderBy(F.col("salary").desc_nulls_last(), "emp_no", "from_date", "to_date")


def top_k_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The k highest current salary rows (a top-k report: per-partition top-k, then one merge)."""
    cur = current_rows(Tables(spark, root).salaries, as_of_date(as_of)).where(F.col("salary").isNotNull())
    return cur.orderBy(F.col("salary").desc(), "emp_no", "from_date", "to_date").limit(k)


def latest_per_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's newest salary row (latest start, then smallest salary, then earliest end)."""
    s = Tables(spark, root).salaries
    return first_by_order(s, ["emp_no"], [order_key("from_date", True, "date"), F.col("salary"), F.col("to_date")],
                          ["salary", "from_date", "to_date"])


# ---- scalar functions -----------------------------------------------------------------------


def fn_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Salary rows per calendar year of their start."""
    return Tables(spark, root).salaries.groupBy(F.year("from_date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"))


def fn_datediff_job(spark: SparkSession, root: str) -> DataFrame:
    """Length in days of every manager assignment."""
    return Tables(spark, root).dept_manager.select("emp_no", "dept_no", "from_date", "to_date",
                                                   F.datediff("to_date", "from_date").alias("days"))


def fn_as_of_date_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The pinned reporting date and how many salary rows are current on it."""
    d = as_of_date(as_of)
    return current_rows(Tables(spark, root).salaries, d).agg(F.count(F.lit(1)).alias("current_rows")).select(
        F.lit(d).alias("as_of"), "current_rows")


def fn_round_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly amounts rounded to whole numbers, halves away from zero."""
    s = Tables(spark, root).salaries.where(F.col("salary").isNotNull())
    return s.select("emp_no", "salary", "from_date", round_whole(exact_ratio("salary", 12)).alias("monthly_whole"))


def fn_abs_job(spark: SparkSession, root: str) -> DataFrame:
    """Absolute interval length in days, so reversed intervals count positive."""
    s = Tables(spark, root).salaries.where(F.col("to_date").isNotNull())
    return s.select("emp_no", "from_date", "to_date", F.abs(F.datediff("to_date", "from_date")).alias("abs_days"))


def fn_arithmetic_job(spark: SparkSession, root: str) -> DataFrame:
    """Addition, subtraction and exact division on salaries."""
    s = Tables(spark, root).salaries.where(F.col("salary").isNotNull())
    return s.select("emp_no", "from_date", "salary", (F.col("salary") + 1000).alias("plus"),
                    (F.col("salary") - 1000).alias("minus"), exact_ratio("salary", 12).alias("monthly"))


def fn_coerce_job(spark: SparkSession, root: str) -> DataFrame:
    """Hire requests with the salary rounded to a whole decimal and the submission time as a date."""
    h = Tables(spark, root).hire_requests
    return h.select("request_id", F.round("salary", 0).cast("decimal(10,0)").alias("salary_whole"),
                    F.to_date("submitted_at").alias("submitted_day"),
                    (F.col("birth_date") >= F.to_date(F.lit("1980-01-01"))).alias("born_1980_or_later"))


def fn_collated_match_job(spark: SparkSession, root: str) -> DataFrame:
    """Job titles grouped ignoring case and accents (blanks count), with their smallest spelling."""
    t = Tables(spark, root).titles.where(F.col("title").isNotNull())
    return t.groupBy(fold("title").alias("_k")).agg(F.min("title").alias("title"),
                                                    F.count(F.lit(1)).alias("rows")).drop("_k")


# ---- history maintenance pieces -------------------------------------------------------------


def validate_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Hire requests with the first failing check named (NULL when valid)."""
    t = Tables(spark, root)
    return maintenance.validate_hires(t.hire_requests, t.titles).select("request_id", "error_code")


def assign_next_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid hire requests numbered after the largest employee number, in request order."""
    t = Tables(spark, root)
    ok = maintenance.validate_hires(t.hire_requests, t.titles).where(F.col("error_code").isNull())
    return assign_next_keys(t.employees, ok, "emp_no", "request_id").select("request_id", "emp_no")


def open_intervals_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The salary rows valid hires would open: from the run date to the open end."""
    t = Tables(spark, root)
    ok = maintenance.validate_hires(t.hire_requests, t.titles).where(F.col("error_code").isNull())
    numbered = assign_next_keys(t.employees, ok, "emp_no", "request_id")
    return open_intervals(numbered.select("emp_no", F.col("salary_whole").alias("salary")), as_of_date(as_of))
