"""Headcount, tenure, movement and point-in-time views of the workforce."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workline.functions.dates import as_of_date
from workline.functions.numeric import exact_ratio
from workline.functions.text import norm_title, strip_blanks
from workline.operators.sequence import (
    day_number, expand_points, hot_keys, interval_coverage, running_sum_by_value, with_previous,
)
from workline.operators.temporal import current_rows, first_by_order, order_key, rows_valid_on
from workline.sources.schemas import VALUE_COLUMN
from workline.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 1, 1)
# Keys with more rows than this are split by date in ordered per-employee steps.
HOT_KEY_ROWS = 100_000


def headcount_by_dept_as_of(dept_emp: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct employees with a current row in each department."""
    cur = current_rows(dept_emp, as_of).where(F.col("dept_no").isNotNull())
    return cur.groupBy("dept_no").agg(F.countDistinct("emp_no").alias("headcount"))


def headcount_by_dept_year_end(dept_emp: DataFrame, first_year: int = 1985, last_year: int = 2025) -> DataFrame:
    """Distinct employees per department valid on 31 December of each year.

    Point ``p`` is 31 December of ``first_year + p``; a row covers the years from
    that of ``from_date`` up to the one before that of ``to_date``.  Coverage is
    counted with +1/-1 events, never by expanding rows into years.
    """
    n = last_year - first_year + 1
    rows = dept_emp.where(F.col("dept_no").isNotNull() & F.col("to_date").isNotNull()).select(
        "dept_no", "emp_no",
        (F.year("from_date") - first_year).alias("_lo"), (F.year("to_date") - first_year).alias("_hi"))
    cov = interval_coverage(rows, ["dept_no"], "_lo", "_hi", n, entity="emp_no")
    full = expand_points(cov, ["dept_no"], n, ["entities"])
    return (full.where(F.col("entities") > 0)
            .select((F.col("point") + first_year).cast("int").alias("year"), "dept_no",
                    F.col("entities").cast("bigint").alias("headcount")))


def _month_index(c: str, base_year: int) -> F.Column:
    """Index of the first month start on or after the date (month 0 = January of ``base_year``)."""
    d = F.col(c)
    return ((F.year(d) - base_year) * 12 + F.month(d) - 1 + F.when(F.dayofmonth(d) > 1, 1).otherwise(0))


def monthly_payroll_cost(salaries: DataFrame, first_year: int = 1985, last_year: int = 2025) -> DataFrame:
    """Monthly cost: one twelfth of the annual salaries valid on the first day of each month."""
    n = (last_year - first_year + 1) * 12
    rows = salaries.where(F.col("salary").isNotNull() & F.col("to_date").isNotNull()).distinct().select(
        "emp_no", _month_index("from_date", first_year).alias("_lo"), _month_index("to_date", first_year).alias("_hi"),
        "salary")
    cov = interval_coverage(rows, [], "_lo", "_hi", n, measures={"_amt": F.col("salary").cast("decimal(38,0)")},
                            entity="emp_no")
    full = expand_points(cov, [], n, ["rows", "entities", "_amt"])
    return full.where(F.col("rows") > 0).select(
        F.add_months(F.lit(dt.date(first_year, 1, 1)), F.col("point").cast("int")).alias("month"),
        F.col("rows").cast("bigint").alias("paid_rows"), F.col("entities").cast("bigint").alias("employees"),
        exact_ratio("_amt", 12, out_type="decimal(38,4)").alias("monthly_cost"))


def hires_by_year(employees: DataFrame) -> DataFrame:
    """Employees hired in each calendar year."""
    e = employees.where(F.col("hire_date").isNotNull())
    return e.groupBy(F.year("hire_date").alias("year")).agg(F.countDistinct("emp_no").alias("hires"))


def leave_dates(salaries: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Employees whose pay has ended: no current row and a last non-NULL end date."""
    g = salaries.groupBy("emp_no").agg(
        F.max(F.when(F.col("to_date") > F.lit(as_of), 1).otherwise(0)).alias("_cur"),
        F.max("to_date").alias("leave_date"))
    return g.where((F.col("_cur") == 0) & F.col("leave_date").isNotNull()).select("emp_no", "leave_date")


def leavers_by_year(salaries: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Employees whose pay ended in each calendar year."""
    return (leave_dates(salaries, as_of).groupBy(F.year("leave_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("leavers")))


def attrition_rate_by_dept_year(salaries: DataFrame, dept_emp: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each department's members on 1 January who leave during that year.

    Years run from the first to the last 1 January on which anybody is a member;
    open rows last until the year before their end date.
    """
    first, last = dept_emp.agg(F.min(F.year("from_date")), F.max(F.year("to_date"))).first()
    base_year = first if first is not None else as_of.year
    n = max(1, (last if last is not None else base_year) - base_year + 2)
    jan1 = lambda c: (F.year(c) - base_year + F.when((F.month(c) > 1) | (F.dayofmonth(c) > 1), 1).otherwise(0))
    de = dept_emp.where(F.col("dept_no").isNotNull() & F.col("to_date").isNotNull()).distinct()
    rows = de.select("dept_no", "emp_no", jan1("from_date").alias("_lo"), jan1("to_date").alias("_hi"))
    cov = interval_coverage(rows, ["dept_no"], "_lo", "_hi", n, entity="emp_no")
    start = (expand_points(cov, ["dept_no"], n, ["entities"]).where(F.col("entities") > 0)
             .select((F.col("point") + base_year).cast("int").alias("year"), "dept_no",
                     F.col("entities").cast("bigint").alias("start_headcount")))
    lv = leave_dates(salaries.distinct(), as_of).withColumn("year", F.year("leave_date"))
    day = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    left = (de.join(lv, "emp_no").where((F.col("from_date") <= day) & (day < F.col("to_date")))
            .groupBy("year", "dept_no").agg(F.countDistinct("emp_no").alias("leavers")))
    out = start.join(left, ["year", "dept_no"], "left").fillna(0, ["leavers"])
    return out.select("year", "dept_no", "start_headcount", "leavers",
                      (F.col("leavers") / F.col("start_headcount")).cast("double").alias("rate"))


def tenure_by_employee(employees: DataFrame, salaries: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Days served from hire to departure, or to the reporting date."""
    e = employees.where(F.col("hire_date").isNotNull()).select("emp_no", "hire_date").distinct()
    lv = leave_dates(salaries, as_of)
    j = e.join(lv, "emp_no", "left")
    return j.select("emp_no", "hire_date", "leave_date",
                    F.datediff(F.coalesce(F.col("leave_date"), F.lit(as_of)), F.col("hire_date")).alias("tenure_days"))


def hire_cohort_retention(employees: DataFrame, salaries: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of each year's hires still employed after one, two and more full years of service.

    Only years that every member of the cohort could have served are listed.
    """
    hired = employees.where(F.col("hire_date").isNotNull()).select("emp_no", "hire_date").distinct()
    members = (hired.join(salaries.select("emp_no").distinct(), "emp_no").join(leave_dates(salaries, as_of), "emp_no", "left")
               .select("hire_date", "leave_date", F.year("hire_date").alias("hire_year")))
    gap = F.year("leave_date") - F.col("hire_year")
    full_years = gap - F.when(F.add_months("hire_date", 12 * gap) <= F.col("leave_date"), 0).otherwise(1)
    cohorts = (members.select("hire_year", F.when(F.col("leave_date").isNotNull(), full_years).alias("served"))
               .groupBy("hire_year", "served").agg(F.count(F.lit(1)).alias("n")))
    last = as_of.year - 1 - F.col("hire_year")
    each = cohorts.where(last >= 1).select("*", F.explode(F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).alias("years"))
    stays = F.col("served").isNull() | (F.col("served") >= F.col("years"))
    return (each.groupBy("hire_year", "years").agg(
        F.sum("n").alias("hired"), F.sum(F.when(stays, F.col("n")).otherwise(0)).alias("retained"))
        .withColumn("retention", F.col("retained") / F.col("hired")))


def avg_tenure_by_dept(employees: DataFrame, salaries: DataFrame, dept_emp: DataFrame,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Mean tenure in days of current employees by their latest current department."""
    paid = current_rows(salaries, as_of).select("emp_no").distinct()
    hired = employees.where(F.col("hire_date").isNotNull()).select("emp_no", "hire_date").distinct()
    dept = first_by_order(current_rows(dept_emp, as_of), ["emp_no"], [order_key("from_date", True, "date"), F.col("dept_no")],
                          ["dept_no"]).where(F.col("dept_no").isNotNull())
    j = paid.join(hired, "emp_no").join(dept, "emp_no")
    return j.groupBy("dept_no").agg(
        F.count(F.lit(1)).alias("employees"),
        F.avg(F.datediff(F.lit(as_of), F.col("hire_date")).cast("double")).alias("avg_tenure_days"))


def current_title_headcount(titles: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current employees per job title, titles compared trimmed and lower-cased."""
    cur = current_rows(titles, as_of).where(F.col("title").isNotNull())
    return cur.groupBy(norm_title("title").alias("title")).agg(F.countDistinct("emp_no").alias("headcount"))


def age_band_headcount(employees: DataFrame, salaries: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current employees by ten-year age band and gender."""
    paid = current_rows(salaries, as_of).select("emp_no").distinct()
    e = employees.where(F.col("birth_date").isNotNull()).distinct()
    b = F.col("birth_date")
    before_birthday = (F.lit(as_of.month) < F.month(b)) | (
        (F.lit(as_of.month) == F.month(b)) & (F.lit(as_of.day) < F.dayofmonth(b)))
    age = F.lit(as_of.year) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    j = e.join(paid, "emp_no").select(
        "emp_no", (F.floor(age / 10) * 10).cast("int").alias("band_start"),
        F.upper(strip_blanks("gender")).alias("gender"))
    return j.groupBy("band_start", "gender").agg(F.countDistinct("emp_no").alias("headcount"))


def departments_with_multiple_managers(dept_manager: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Departments with more than one current manager."""
    cur = current_rows(dept_manager, as_of).distinct()
    g = cur.groupBy("dept_no").agg(F.countDistinct("emp_no").alias("managers"),
                                   F.min("from_date").alias("earliest_from"), F.max("from_date").alias("latest_from"))
    return g.where(F.col("managers") >= 2)


def manager_tenure_by_dept(dept_manager: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Total days each manager has led each department, and whether still current."""
    dm = dept_manager.where(F.col("from_date") < F.lit(as_of)).distinct()
    return dm.groupBy("dept_no", "emp_no").agg(
        F.count(F.lit(1)).alias("assignments"),
        F.sum(F.datediff(F.least(F.col("to_date"), F.lit(as_of)), F.col("from_date"))).cast("bigint").alias("days_served"),
        F.max(F.col("to_date") > F.lit(as_of)).alias("is_current"))


def team_size_by_manager(dept_manager: DataFrame, dept_emp: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each current manager with the current headcount of the department they lead."""
    mgr = current_rows(dept_manager, as_of).select("dept_no", "emp_no").distinct()
    hc = headcount_by_dept_as_of(dept_emp, as_of)
    return mgr.join(hc, "dept_no", "left").select("dept_no", "emp_no",
                                                  F.coalesce(F.col("headcount"), F.lit(0)).cast("bigint").alias("headcount"))


def _membership_changes(dept_emp: DataFrame, base: dt.date, n_points: int) -> DataFrame:
    """Per department and day: employees entering and leaving, with running totals.

    Day ``p`` is ``base + p``.  An employee enters on a day they are in the
    department after a day they were not, and leaves on the first day they are no
    longer in it; overlapping or repeated rows of one employee count once.  Each
    row emits +1/-1 events, the per-employee level is a running sum over that
    employee's few event days, and only level changes between zero and positive
    are kept.  They are summed per (department, day) before the running totals,
    so a department holding most rows still yields one row per day.
    """
    b = F.lit(base)
    rows = dept_emp.where(F.col("dept_no").isNotNull() & F.col("from_date").isNotNull()
                          & F.col("to_date").isNotNull()).select(
        "dept_no", "emp_no",
        F.greatest(F.datediff("from_date", b), F.lit(0)).alias("_lo"),
        F.least(F.datediff("to_date", b), F.lit(n_points)).alias("_hi")).where(F.col("_lo") < F.col("_hi"))
    ev = F.explode(F.array(F.struct(F.col("_lo").alias("point"), F.lit(1).alias("_d")),
                           F.struct(F.col("_hi").alias("point"), F.lit(-1).alias("_d"))))
    keyed = (rows.select("dept_no", "emp_no", ev.alias("_e")).select("dept_no", "emp_no", "_e.*")
             .groupBy("dept_no", "emp_no", "point").agg(F.sum("_d").alias("_d")))
    we = Window.partitionBy("dept_no", "emp_no").orderBy("point")
    lvl = keyed.select("dept_no", "emp_no", "point",
                       F.sum("_d").over(we.rowsBetween(Window.unboundedPreceding, 0)).alias("_lvl"))
    prev = F.coalesce(F.lag("_lvl").over(we), F.lit(0))
    trans = lvl.select("dept_no", "point",
                       F.when((F.col("_lvl") > 0) & (prev <= 0), 1).otherwise(0).alias("_in"),
                       F.when((F.col("_lvl") <= 0) & (prev > 0), 1).otherwise(0).alias("_out"))
    return running_sum_by_value(trans, ["dept_no"], "point", {"enter": F.col("_in"), "leave": F.col("_out")})


def manager_span_of_control(dept_manager: DataFrame, dept_emp: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                            base: dt.date | None = None) -> DataFrame:
    """Each manager assignment with the department's headcount over the tenure.

    The tenure runs from ``from_date`` up to ``to_date`` or, for a current
    assignment, up to and including ``as_of``.  ``headcount_at_start`` and
    ``headcount_at_end`` count distinct employees in the department on its first
    and last day, ``joiners`` the entries after the first day and ``leavers`` the
    departures before the last day (an employee who returns counts each time), so
    ``headcount_at_end = headcount_at_start + joiners - leavers``.  Assignments
    that start after ``as_of`` are left out.

    The counts are looked up, by one equi-join on (department, day) for both
    ends of every assignment, in a table of
    running totals with one row per department and calendar day up to ``as_of``;
    its size depends on the calendar, not on the number of rows.  Days are
    counted from ``base``, by default the first start in the data.
    """
    if base is None:
        starts = dept_emp.select("from_date").unionAll(dept_manager.select("from_date"))
        base = min(starts.agg(F.min("from_date")).first()[0] or as_of, as_of)
    n_points = (as_of - base).days + 1
    changes = _membership_changes(dept_emp, base, n_points)
    w = Window.partitionBy("dept_no").orderBy("point")
    runs = changes.select("dept_no", "point", F.coalesce(F.lead("point").over(w), F.lit(n_points)).alias("_next"),
                          F.col("cum_enter").alias("_ce"), F.col("cum_leave").alias("_cl"))
    daily = runs.where(F.col("point") < n_points).select(
        "dept_no", F.explode(F.sequence(F.col("point"), F.col("_next") - 1)).alias("day"), "_ce", "_cl")
    b = F.lit(base)
    m = (dept_manager.where(F.col("dept_no").isNotNull() & F.col("from_date").isNotNull()
                            & F.col("to_date").isNotNull())
         .select("dept_no", "emp_no", "from_date", "to_date").distinct()
         .withColumn("_a", F.greatest(F.datediff("from_date", b), F.lit(0)))
         .withColumn("_z", F.least(F.datediff("to_date", b), F.lit(n_points)) - 1)
         .where(F.col("_a") <= F.col("_z")))
    keys = ["dept_no", "emp_no", "from_date", "to_date"]
    ends = F.explode(F.array(F.struct(F.col("_a").alias("day"), F.lit(0).alias("_side")),
                             F.struct(F.col("_z").alias("day"), F.lit(1).alias("_side"))))
    looked = m.select(*keys, ends.alias("_e")).select(*keys, "_e.*").join(daily, ["dept_no", "day"], "left")

    def on(side: int, c: str) -> F.Column:
        return F.coalesce(F.max(F.when(F.col("_side") == side, F.col(c))), F.lit(0))

    j = looked.groupBy(*keys).agg(on(0, "_ce").alias("_ce_a"), on(0, "_cl").alias("_cl_a"),
                                  on(1, "_ce").alias("_ce_z"), on(1, "_cl").alias("_cl_z"))
    return j.select(*keys, (F.col("to_date") > F.lit(as_of)).alias("is_current"),
                    (F.col("_ce_a") - F.col("_cl_a")).cast("bigint").alias("headcount_at_start"),
                    (F.col("_ce_z") - F.col("_cl_z")).cast("bigint").alias("headcount_at_end"),
                    (F.col("_ce_z") - F.col("_ce_a")).cast("bigint").alias("joiners"),
                    (F.col("_cl_z") - F.col("_cl_a")).cast("bigint").alias("leavers"))


def dept_transfers(dept_emp: DataFrame, hot_threshold: int = HOT_KEY_ROWS) -> DataFrame:
    """Moves between departments, by origin and destination."""
    de = dept_emp.where(F.col("dept_no").isNotNull()).distinct()
    prev = with_previous(de, "emp_no", [F.col("from_date"), F.col("dept_no"), F.col("to_date")], ["dept_no"],
                         hot_keys(de, "emp_no", hot_threshold), day_number("from_date"))
    moves = prev.where(F.col("prev_dept_no").isNotNull() & (F.col("prev_dept_no") != F.col("dept_no")))
    return moves.groupBy(F.col("prev_dept_no").alias("from_dept"), F.col("dept_no").alias("to_dept")).agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("emp_no").alias("employees"))


def title_transitions(titles: DataFrame, hot_threshold: int = HOT_KEY_ROWS) -> DataFrame:
    """Changes between job titles (trimmed, lower-cased), by old and new title."""
    t = (titles.where(F.col("title").isNotNull())
         .select("emp_no", norm_title("title").alias("title"), "from_date", "to_date").distinct())
    prev = with_previous(t, "emp_no", [F.col("from_date"), F.col("title"), F.col("to_date")], ["title"],
                         hot_keys(t, "emp_no", hot_threshold), day_number("from_date"))
    moves = prev.where(F.col("prev_title").isNotNull() & (F.col("prev_title") != F.col("title")))
    return moves.groupBy(F.col("prev_title").alias("from_title"), F.col("title").alias("to_title")).agg(
        F.count(F.lit(1)).alias("transitions"))


def _latest_value(history: DataFrame, value_col: str, name: str) -> DataFrame:
    return first_by_order(history.distinct(), ["emp_no"],
                          [order_key("from_date", True, "date"), F.col(value_col)], [value_col]
                          ).withColumnRenamed(value_col, name)


def current_employee_profile(employees: DataFrame, salaries: DataFrame, dept_emp: DataFrame, titles: DataFrame,
                             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every currently paid employee with name, current salary, department and title."""
    sal = _latest_value(current_rows(salaries, as_of), "salary", "salary")
    dep = _latest_value(current_rows(dept_emp, as_of), "dept_no", "dept_no")
    tit = _latest_value(current_rows(titles, as_of), "title", "title")
    emp = employees.select("emp_no", "first_name", "last_name", "hire_date").distinct()
    return (sal.join(emp, "emp_no", "left").join(dep, "emp_no", "left").join(tit, "emp_no", "left")
            .select("emp_no", "first_name", "last_name", "hire_date", "salary", "dept_no", "title"))


def employee_snapshot_on_date(salaries: DataFrame, dept_emp: DataFrame, titles: DataFrame,
                              day: dt.date = dt.date(2015, 6, 30)) -> DataFrame:
    """Each employee's salary, department and title valid on a past date."""
    sal = _latest_value(rows_valid_on(salaries, day), "salary", "salary")
    dep = _latest_value(rows_valid_on(dept_emp, day), "dept_no", "dept_no")
    tit = _latest_value(rows_valid_on(titles, day), "title", "title")
    return (sal.join(dep, "emp_no", "left").join(tit, "emp_no", "left")
            .select("emp_no", "salary", "dept_no", "title"))


def employee_history(tables: dict[str, DataFrame], emp: int = 10001) -> DataFrame:
    """The full salary, department, title and manager history of one employee."""
    parts = []
    for name in ("salaries", "dept_emp", "titles", "dept_manager"):
        v = VALUE_COLUMN[name]
        df = tables[name].where(F.col("emp_no") == F.lit(emp)).distinct()
        parts.append(df.select(F.lit(name).alias("table_name"), "from_date", "to_date",
                               F.col(v).cast("string").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- jobs over a folder of tables -------------------------------------------------------------


def headcount_by_dept_as_of_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return headcount_by_dept_as_of(Tables(spark, root).dept_emp, as_of_date(as_of))


def headcount_by_dept_year_end_job(spark: SparkSession, root: str) -> DataFrame:
    return headcount_by_dept_year_end(Tables(spark, root).dept_emp)


def monthly_payroll_cost_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_payroll_cost(Tables(spark, root).salaries)


def hires_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return hires_by_year(Tables(spark, root).employees)


def leavers_by_year_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return leavers_by_year(Tables(spark, root).salaries, as_of_date(as_of))


def attrition_rate_by_dept_year_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return attrition_rate_by_dept_year(t.salaries, t.dept_emp, as_of_date(as_of))


def tenure_by_employee_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return tenure_by_employee(t.employees, t.salaries, as_of_date(as_of))


def hire_cohort_retention_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return hire_cohort_retention(t.employees, t.salaries, as_of_date(as_of))


def avg_tenure_by_dept_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return avg_tenure_by_dept(t.employees, t.salaries, t.dept_emp, as_of_date(as_of))


def current_title_headcount_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return current_title_headcount(Tables(spark, root).titles, as_of_date(as_of))


def age_band_headcount_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return age_band_headcount(t.employees, t.salaries, as_of_date(as_of))


def departments_with_multiple_managers_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return departments_with_multiple_managers(Tables(spark, root).dept_manager, as_of_date(as_of))


def manager_tenure_by_dept_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return manager_tenure_by_dept(Tables(spark, root).dept_manager, as_of_date(as_of))


def team_size_by_manager_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return team_size_by_manager(t.dept_manager, t.dept_emp, as_of_date(as_of))


def manager_span_of_control_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return manager_span_of_control(t.dept_manager, t.dept_emp, as_of_date(as_of))


def dept_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    return dept_transfers(Tables(spark, root).dept_emp)


def title_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return title_transitions(Tables(spark, root).titles)


def current_employee_profile_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return current_employee_profile(t.employees, t.salaries, t.dept_emp, t.titles, as_of_date(as_of))


def employee_snapshot_on_date_job(spark: SparkSession, root: str, day=dt.date(2015, 6, 30)) -> DataFrame:
    t = Tables(spark, root)
    return employee_snapshot_on_date(t.salaries, t.dept_emp, t.titles, as_of_date(day))


def employee_history_job(spark: SparkSession, root: str, emp: int = 10001) -> DataFrame:
    t = Tables(spark, root)
    return employee_history({n: t.get(n) for n in ("salaries", "dept_emp", "titles", "dept_manager")}, emp)
