"""Data quality of the workforce tables and the change-request feeds."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workline.functions.dates import as_of_date
from workline.functions.text import fold_trimmed, nfc_lower_trim
from workline.operators.sequence import day_number, hot_keys, running_max_before, running_sum_by_value
from workline.session import cut_lineage, scratch_root, stored
from workline.sources.publish import publish_tables
from workline.sources.schemas import HISTORY_TABLES, VALUE_COLUMN
from workline.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 1, 1)

# Employees with more history rows than this are counted with the bucketed sweep.
HOT_KEY_ROWS = 100_000

ISSUES = ["REPEATED_ROW", "NULL_TO_DATE", "REVERSED", "ZERO_LENGTH", "MULTIPLE_CURRENT", "OVERLAP"]


def overlapping_pairs(history: DataFrame, keys: tuple[str, ...] = ("emp_no",),
                      hot_threshold: int = HOT_KEY_ROWS) -> DataFrame:
    """Per key, the number of unordered pairs of rows whose intervals share a day.

    Rows need ``from_date < to_date``.  With ``C(t)`` the number of rows starting
    before ``t``, the count is ``sum_i C(to_i) - n(n+1)/2``, so no pairs are ever
    formed.  ``C`` is a running count of starts over each key's start and end
    events: one window per key for ordinary keys, and a bucketed running sum
    over days for keys with more than ``hot_threshold`` rows (their list is
    small by construction and checked on the driver).
    """
    k = list(keys)
    v = history.where(F.col("from_date") < F.col("to_date"))
    ev = F.explode(F.array(
        F.struct(day_number("from_date").alias("_day"), F.lit(1).alias("_s"), F.lit(0).alias("_q")),
        F.struct((day_number("to_date") - 1).alias("_day"), F.lit(0).alias("_s"), F.lit(1).alias("_q"))))
    events = lambda rows: rows.select(*k, ev.alias("_e")).select(*k, "_e.*")

    def ordinary(rows: DataFrame) -> DataFrame:
        # Rows are dealt out before each becomes two events, which halves the shuffle.
        e = events(rows.select(*k, "from_date", "to_date").repartition(*k))
        w = Window.partitionBy(*k).orderBy("_day", "_q").rowsBetween(Window.unboundedPreceding, 0)
        e = e.withColumn("_c", F.sum("_s").over(w))
        return e.groupBy(*k).agg(F.sum(F.when(F.col("_q") == 1, F.col("_c"))).alias("_cross"),
                                 F.sum("_s").alias("_n"))

    hot = cut_lineage(hot_keys(v, k, hot_threshold))
    if hot.isEmpty():
        g = ordinary(v)
    else:
        hot = F.broadcast(hot)
        cum = running_sum_by_value(events(v.join(hot, k, "left_semi")), k, "_day",
                                   {"s": F.col("_s").cast("long"), "q": F.col("_q").cast("long")})
        warm = cum.groupBy(*k).agg(F.sum(F.col("q") * F.col("cum_s")).alias("_cross"), F.sum("s").alias("_n"))
        g = ordinary(v.join(hot, k, "left_anti")).unionByName(warm)
    return g.select(*k, F.expr("_cross - _n * (_n + 1) div 2").alias("overlap"))


def interval_defects(history: DataFrame, as_of: dt.date = DEFAULT_AS_OF, hot_threshold: int = HOT_KEY_ROWS) -> DataFrame:
    """Counts of interval defects per (table_name, emp_no), one row per issue found.

    ``history`` has ``table_name, emp_no, value, from_date, to_date``.  Each
    employee's rows are ordered once.  There, copies follow each other, and a row
    that shares no day with another one starts after all earlier ends and ends
    before the next start.  Only rows that count toward some issue are stored for
    the counts, which leaves out most of a sound history.  Employees with more
    than ``hot_threshold`` rows are ordered day by day and keep all their rows.
    """
    k = ["table_name", "emp_no"]
    hot = F.broadcast(hot_keys(history, k, hot_threshold))
    rows = history.join(hot, k, "left").withColumn("_day", F.when(F.col("_hot"), F.col("from_date"))).drop("_hot")
    w = Window.partitionBy(*k, "_day").orderBy("from_date", "to_date", "value")
    copy = reduce(Column.__and__, [F.lag(c).over(w).eqNullSafe(F.col(c)) for c in ("from_date", "to_date", "value")],
                  F.row_number().over(w) > 1)
    earlier_end = F.max("to_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    meets = F.col("_day").isNotNull() | (F.col("from_date") < earlier_end) | (F.lead("from_date").over(w) < F.col("to_date"))
    rows = rows.select(*k, "from_date", "to_date", copy.alias("_copy"), F.coalesce(meets, F.lit(False)).alias("_meets"))
    rows = stored(rows.where(F.col("_copy") | F.col("_meets") | F.col("to_date").isNull()
                             | (F.col("to_date") <= F.col("from_date")) | (F.col("to_date") > F.lit(as_of))), "rows-with-issues")
    count = lambda issue: F.count_if(~F.col("_copy") & issue)
    per = rows.groupBy(*k).agg(
        F.count_if("_copy").alias("REPEATED_ROW"),
        count(F.col("to_date").isNull()).alias("NULL_TO_DATE"),
        count(F.col("to_date") < F.col("from_date")).alias("REVERSED"),
        count(F.col("to_date") == F.col("from_date")).alias("ZERO_LENGTH"),
        count(F.col("to_date") > F.lit(as_of)).alias("_cur"))
    per = per.withColumn("MULTIPLE_CURRENT", F.when(F.col("_cur") > 1, F.col("_cur")).otherwise(0))
    ov = overlapping_pairs(rows.where(F.col("_meets") & ~F.col("_copy")), tuple(k), hot_threshold).withColumnRenamed("overlap", "OVERLAP")
    wide = per.join(ov, k, "left")
    stack = ", ".join(f"'{i}', coalesce(CAST({i} AS BIGINT), 0)" for i in ISSUES)
    long = wide.selectExpr(*k, f"stack({len(ISSUES)}, {stack}) AS (issue, n)")
    return long.where(F.col("n") > 0).select("table_name", "emp_no", "issue", "n")


def history_integrity_report(tables: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Interval defects of every history table: repeats, NULL ends, reversed, zero-length, overlaps, multiple current."""
    parts = [tables[n].select(F.lit(n).alias("table_name"), "emp_no", F.col(VALUE_COLUMN[n]).cast("string").alias("value"),
                              "from_date", "to_date") for n in HISTORY_TABLES]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return interval_defects(u, as_of)


def orphan_history_rows(employees: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of history tables and requests naming an employee missing from ``employees``.

    All tables are counted in one grouping by employee, with ``employees`` as one more
    table, so a task holds a few counts for each of its employees and sorts nothing.
    """
    names = ("salaries", "dept_emp", "titles", "dept_manager", "salary_requests", "retire_requests")
    marks = [df.where(F.col("emp_no").isNotNull()).select("emp_no", F.lit(k).alias("_table"))
             for k, df in enumerate((employees, *(tables[name] for name in names)))]
    counts = reduce(DataFrame.unionAll, marks).groupBy("emp_no").agg(
        *[F.count_if(F.col("_table") == k).alias(name) for k, name in enumerate(("_known", *names))])
    stack = ", ".join(f"'{name}', {name}" for name in names)
    missing = counts.where(F.col("_known") == 0).selectExpr("emp_no", f"stack({len(names)}, {stack}) AS (table_name, rows)")
    return missing.where(F.col("rows") > 0).select("table_name", "emp_no", "rows")


EMPLOYEE_STRINGS = ["first_name", "last_name", "gender"]


def duplicate_employees(employees: DataFrame) -> DataFrame:
    """People entered more than once under different employee numbers.

    Strings are grouped ignoring case, accents, normalization form and
    surrounding blanks.  Only rows of groups with two or more numbers go
    through the Python normalization that picks the reported spelling.
    """
    e = employees.distinct()
    keyed = e.select("emp_no", "birth_date", "hire_date", *EMPLOYEE_STRINGS,
                     *[fold_trimmed(c).alias(f"_k_{c}") for c in EMPLOYEE_STRINGS])
    keys = ["birth_date", "hire_date", *[f"_k_{c}" for c in EMPLOYEE_STRINGS]]
    groups = (keyed.groupBy(*keys).agg(F.countDistinct("emp_no").alias("emp_count"),
                                       F.min("emp_no").alias("first_emp_no"))
              .where(F.col("emp_count") >= 2))
    members = keyed.alias("k").join(groups.alias("g"), [F.col(f"k.{k}").eqNullSafe(F.col(f"g.{k}")) for k in keys])
    members = members.select(*[F.col(f"k.{k}").alias(k) for k in keys], "g.emp_count", "g.first_emp_no",
                             *[nfc_lower_trim(F.col(f"k.{c}")).alias(c) for c in EMPLOYEE_STRINGS])
    out = members.groupBy(*keys, "emp_count", "first_emp_no").agg(*[F.min(c).alias(c) for c in EMPLOYEE_STRINGS])
    return out.select("birth_date", "first_name", "last_name", "gender", "hire_date", "emp_count", "first_emp_no")


def history_consistency_report(salaries: DataFrame, dept_emp: DataFrame, titles: DataFrame,
                               as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Employees whose current salary, department and title rows disagree."""
    flag = lambda df, name: df.select("emp_no", *[
        (F.col("to_date") > F.lit(as_of)).cast("int").alias(n) if n == name else F.lit(0).alias(n)
        for n in ("s", "d", "t")])
    u = flag(salaries, "s").unionByName(flag(dept_emp, "d")).unionByName(flag(titles, "t"))
    g = u.groupBy("emp_no").agg(*[F.max(F.coalesce(F.col(n), F.lit(0))).alias(n) for n in ("s", "d", "t")])
    return g.where(~((F.col("s") == F.col("d")) & (F.col("d") == F.col("t")))).select(
        "emp_no", (F.col("s") == 1).alias("has_salary"), (F.col("d") == 1).alias("has_dept"),
        (F.col("t") == 1).alias("has_title"))


def quarantine_rule(df: DataFrame, history: bool) -> F.Column:
    """Reason a raw row is quarantined, NULL when it passes."""
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(c).isNull()
    reason = F.when(any_null, F.lit("NULL_VALUE"))
    if history:
        reason = reason.when(F.col("to_date") < F.col("from_date"), F.lit("REVERSED_INTERVAL"))
    return reason


def load_workforce_history(tables: dict[str, DataFrame], out_dir: str, version: str | None = None) -> DataFrame:
    """Validate raw workforce tables, publish clean tables and quarantined rows together, and report counts.

    Clean tables keep one copy of repeated rows; quarantined rows keep every
    copy with a ``reason`` column.  All ten outputs are published as one
    version under ``out_dir``; counts are read back from what was published.
    """
    names = ("employees", *HISTORY_TABLES)
    spark = tables["employees"].sparkSession
    outputs = {}
    for name in names:
        raw = tables[name]
        tagged = raw.withColumn("reason", quarantine_rule(raw, name != "employees"))
        outputs[f"quarantine_{name}"] = tagged.where(F.col("reason").isNotNull())
        outputs[f"clean_{name}"] = tagged.where(F.col("reason").isNull()).drop("reason").distinct()
    paths = publish_tables(outputs, out_dir, version or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f"))
    rows = []
    for name in names:
        read = tables[name].count()
        kept = spark.read.parquet(paths[f"clean_{name}"]).count()
        quarantined = spark.read.parquet(paths[f"quarantine_{name}"]).count()
        rows.append((name, read, kept, quarantined, read - quarantined - kept))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_kept bigint, "
                                       "rows_quarantined bigint, repeats_dropped bigint")


def request_sequence(hire: DataFrame, salary: DataFrame, retire: DataFrame) -> DataFrame:
    """All requests as one sequence: ``request_id, kind, submitted_at``, one row per request id."""
    parts = [df.select("request_id", F.lit(kind).alias("kind"), "submitted_at")
             for df, kind in ((hire, "hire"), (salary, "salary"), (retire, "retire"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).dropDuplicates(["request_id"])


def late_requests_report(hire: DataFrame, salary: DataFrame, retire: DataFrame) -> DataFrame:
    """Requests submitted earlier than some request applied before them, with the lateness."""
    seq = request_sequence(hire, salary, retire)
    r = running_max_before(seq, "request_id", "submitted_at")
    late = r.where(F.col("submitted_at") < F.col("prior_max"))
    lateness = (F.unix_micros("prior_max") - F.unix_micros("submitted_at")).alias("lateness_us")
    return late.select("request_id", "kind", "submitted_at", lateness)


def repeated_request_deliveries(hire: DataFrame, salary: DataFrame, retire: DataFrame) -> DataFrame:
    """Request ids delivered more than once, with the number of copies."""
    parts = [df.groupBy("request_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
             .select(F.lit(kind).alias("kind"), "request_id", "copies")
             for df, kind in ((hire, "hire"), (salary, "salary"), (retire, "retire"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---- jobs over a folder of tables -------------------------------------------------------------


def history_integrity_report_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return history_integrity_report({n: t.get(n) for n in HISTORY_TABLES}, as_of_date(as_of))


def orphan_history_rows_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = ("salaries", "dept_emp", "titles", "dept_manager", "salary_requests", "retire_requests")
    return orphan_history_rows(t.employees, {n: t.get(n) for n in names})


def duplicate_employees_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_employees(Tables(spark, root).employees)


def history_consistency_report_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return history_consistency_report(t.salaries, t.dept_emp, t.titles, as_of_date(as_of))


def load_workforce_history_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    out = out_dir or f"{scratch_root(spark)}/load_workforce_history"
    return load_workforce_history({n: t.get(n) for n in ("employees", *HISTORY_TABLES)}, out)


def late_requests_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return late_requests_report(t.hire_requests, t.salary_requests, t.retire_requests)


def repeated_request_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return repeated_request_deliveries(t.hire_requests, t.salary_requests, t.retire_requests)
