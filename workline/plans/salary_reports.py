"""Salary reports over effective-dated salary and department history.

Each report deduplicates exact repeated rows first (copies of one row count
once), then aggregates.  Per-employee pieces are combined before joins, so the
pooled record that holds a large share of all salary rows is reduced to a few
rows before it reaches a shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workline.functions.dates import as_of_date
from workline.functions.numeric import exact_ratio, round_whole
from workline.operators.sequence import day_number, hot_keys, running_sum_by_value, with_previous
from workline.operators.temporal import current_rows, first_by_order, order_key
from workline.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def current_pairs(salaries: DataFrame, dept_emp: DataFrame, as_of: dt.date) -> DataFrame:
    """Every current salary row paired with every current department row of the same employee.

    Both sides are distinct rows with ``to_date > as_of``; NULL departments are
    dropped.  Returns ``emp_no, dept_no, salary``.
    """
    s = current_rows(salaries, as_of).distinct().select("emp_no", "salary")
    d = current_rows(dept_emp, as_of).where(F.col("dept_no").isNotNull()).distinct().select("emp_no", "dept_no")
    return s.join(d, "emp_no")


def avg_salary_by_year(salaries: DataFrame) -> DataFrame:
    """Mean salary of the rows starting in each calendar year, rounded to a whole number."""
    g = (salaries.distinct().groupBy(F.year("from_date").alias("year"))
         .agg(F.sum("salary").alias("_s"), F.count("salary").alias("_c")))
    return g.select("year", round_whole(exact_ratio("_s", "_c")).alias("avg_salary"))


def current_avg_salary_by_dept(salaries: DataFrame, dept_emp: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rounded mean of current salaries by current department (every pair counts)."""
    s = (current_rows(salaries, as_of).distinct().groupBy("emp_no")
         .agg(F.sum("salary").alias("_s"), F.count("salary").alias("_c")))
    d = (current_rows(dept_emp, as_of).where(F.col("dept_no").isNotNull()).distinct()
         .groupBy("emp_no", "dept_no").agg(F.count(F.lit(1)).alias("_m")))
    g = (s.join(d, "emp_no").groupBy("dept_no")
         .agg(F.sum(F.col("_s") * F.col("_m")).alias("_s"), F.sum(F.col("_c") * F.col("_m")).alias("_c")))
    return g.select("dept_no", round_whole(exact_ratio("_s", "_c")).alias("avg_salary"))


def dept_year_groups(salaries: DataFrame, dept_emp: DataFrame) -> DataFrame:
    """Groups of (department, salary start year) over all salary-department pairs of an employee.

    Returns ``dept_no, year, n`` (pairs) and ``avg_sal`` (exact mean to four decimals).
    """
    s = (salaries.distinct().groupBy("emp_no", F.year("from_date").alias("year"))
         .agg(F.sum("salary").alias("_s"), F.count("salary").alias("_c"), F.count(F.lit(1)).alias("_n")))
    d = (dept_emp.where(F.col("dept_no").isNotNull()).distinct()
         .groupBy("emp_no", "dept_no").agg(F.count(F.lit(1)).alias("_m")))
    g = (s.join(d, "emp_no").groupBy("dept_no", "year")
         .agg(F.sum(F.col("_s") * F.col("_m")).alias("_s"), F.sum(F.col("_c") * F.col("_m")).alias("_c"),
              F.sum(F.col("_n") * F.col("_m")).alias("n")))
    return g.select("dept_no", "year", "n", exact_ratio("_s", "_c").alias("avg_sal"))


def avg_salary_by_dept_year(salaries: DataFrame, dept_emp: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Mean salary by department and salary start year; a salary counts in every department of its employee.

    ``groups`` may hold the ``dept_year_groups`` of both tables, if they are already known.
    """
    return (dept_year_groups(salaries, dept_emp) if groups is None else groups).select("dept_no", "year", "avg_sal")


def largest_dept_by_year(salaries: DataFrame, dept_emp: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """For each year's largest pair count, every department-year group of any year with that count.

    The groups are matched on the count alone, so a group can be listed under
    several years; the result is a bag.  ``groups`` is as in ``avg_salary_by_dept_year``.
    """
    return largest_groups(dept_year_groups(salaries, dept_emp) if groups is None else groups)


def largest_groups(groups: DataFrame) -> DataFrame:
    """The groups of ``dept_year_groups`` whose size is the largest of some year, once for each such year."""
    top = groups.groupBy("year").agg(F.max("n").alias("_top"))
    return (top.join(groups.select("dept_no", F.col("n").alias("_top"), F.col("avg_sal").alias("avgsal")), "_top")
            .select("year", "dept_no", "avgsal"))


def longest_serving_manager(dept_manager: DataFrame, employees: DataFrame,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Managers whose assignment is as long as the longest current one, with days served so far."""
    dm = dept_manager.distinct().withColumn("_len", F.datediff("to_date", "from_date"))
    longest = current_rows(dm, as_of).agg(F.max("_len").alias("_len")).where(F.col("_len").isNotNull())
    winners = dm.join(longest, "_len").select("emp_no", "from_date")
    emp = employees.distinct()
    return winners.join(emp, "emp_no").select(
        "emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date",
        F.datediff(F.lit(as_of), F.col("from_date")).alias("days_in_role"))


def salary_deviation(salaries: DataFrame, dept_emp: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every current pair with its department's mean and the absolute difference."""
    pairs = current_pairs(salaries, dept_emp, as_of)
    means = (pairs.groupBy("dept_no").agg(F.sum("salary").alias("_s"), F.count("salary").alias("_c"))
             .select("dept_no", exact_ratio("_s", "_c").alias("avgsal")))
    return pairs.join(means, "dept_no").select(
        "emp_no", "dept_no", "salary", "avgsal",
        F.abs(F.col("salary").cast("decimal(19,0)") - F.col("avgsal")).cast("decimal(24,4)").alias("saldif"))


def top_salary_deviation(salaries: DataFrame, dept_emp: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                         k: int = 10) -> DataFrame:
    """The k current pairs furthest above or below their department's mean (a top-k report)."""
    dev = salary_deviation(salaries, dept_emp, as_of)
    return dev.orderBy(F.col("saldif").desc_nulls_last(), "emp_no", "dept_no", F.col("salary").asc_nulls_last()).limit(k)


def _budget_cut(rows: DataFrame, keys: list[str], budget: int) -> DataFrame:
    """Rows whose running annual total (equal salaries share one) stays under 12 x budget."""
    cum = running_sum_by_value(rows, keys, "salary", {"_amt": F.col("salary").cast("decimal(38,0)")})
    ok = cum.where(F.col("cum__amt") < F.lit(12 * budget)).select(*keys, "salary", "cum__amt")
    return rows.join(ok, [*keys, "salary"]).select(
        *keys, "emp_no",
        exact_ratio("salary", 12).alias("monthsal"),
        exact_ratio("cum__amt", 12, out_type="decimal(38,4)").alias("total_sum"))


def payroll_within_budget(salaries: DataFrame, as_of: dt.date = DEFAULT_AS_OF, budget: int = 500000) -> DataFrame:
    """Current salary rows paid lowest first while the running monthly total stays under one budget."""
    rows = current_rows(salaries, as_of).where(F.col("salary").isNotNull()).distinct()
    return _budget_cut(rows, [], budget)


def payroll_within_budget_by_dept(salaries: DataFrame, dept_emp: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                                  budget: int = 500000) -> DataFrame:
    """Per department, current pairs paid lowest first while the department total stays under budget."""
    pairs = current_pairs(salaries, dept_emp, as_of).where(F.col("salary").isNotNull())
    return _budget_cut(pairs, ["dept_no"], budget).select("dept_no", "emp_no", "monthsal", "total_sum")


def avg_salary_by_active_year(salaries: DataFrame, active_through: int = 2005) -> DataFrame:
    """Mean salary by year over every salary row paid during that year, up to a last year."""
    rows = (salaries.where(F.col("salary").isNotNull() & F.col("to_date").isNotNull()
                           & (F.col("from_date") < F.col("to_date"))).distinct())
    first = F.year("from_date")
    last = F.least(F.year(F.date_sub(F.col("to_date"), 1)), F.lit(active_through))
    per_emp = rows.where(first <= last).select(
        "salary", F.explode(F.sequence(first, last)).alias("year"))
    g = per_emp.groupBy("year").agg(F.sum("salary").alias("_s"), F.count("salary").alias("_c"))
    return g.select("year", round_whole(exact_ratio("_s", "_c")).alias("avg_salary"))


def overlaps(salaries: DataFrame, dept_emp: DataFrame, as_of: dt.date = DEFAULT_AS_OF, repeats: bool = False) -> DataFrame:
    """(emp_no, dept_no, salary, first, last) for each salary and department row sharing a day.

    ``first`` and ``last`` are the years in which they do, up to the reporting year.
    Repeated rows count once, unless ``repeats`` says that they do no harm.
    """
    once = (lambda df: df) if repeats else DataFrame.distinct
    s = (once(salaries.where(F.col("salary").isNotNull() & F.col("to_date").isNotNull()
                        & (F.col("from_date") < F.col("to_date"))))
         .select("emp_no", "salary", F.col("from_date").alias("s_from"), F.col("to_date").alias("s_to")))
    d = (once(dept_emp.where(F.col("dept_no").isNotNull() & F.col("to_date").isNotNull()
                        & (F.col("from_date") < F.col("to_date"))))
         .select("emp_no", "dept_no", F.col("from_date").alias("d_from"), F.col("to_date").alias("d_to")))
    lo = F.greatest("s_from", "d_from")
    hi = F.least("s_to", "d_to")
    j = s.join(d.hint("shuffle_hash"), "emp_no").where(lo < hi)  # few department rows are held, many salaries pass by
    first = F.year(lo)
    last = F.least(F.year(F.date_sub(hi, 1)), F.lit(as_of.year))
    return j.where(first <= last).select("emp_no", "dept_no", "salary", first.alias("first"), last.alias("last"))


def mean_by_dept_year(found: DataFrame) -> DataFrame:
    """Mean salary of ``overlaps`` by department and year."""
    g = (found.select("dept_no", "salary", F.explode(F.sequence("first", "last")).alias("year"))
         .groupBy("dept_no", "year").agg(F.sum("salary").alias("_s"), F.count("salary").alias("_c")))
    return g.select("dept_no", "year", exact_ratio("_s", "_c").alias("avg_sal"))


def headcount_by_dept_year(found: DataFrame) -> DataFrame:
    """Distinct employees of ``overlaps`` by department and year.

    The years of an employee in a department are the bits of one number for each 64
    years, so tasks hold a row for each stay rather than for each of its years.
    """
    start = F.col("_block") * 64
    low, high = (F.greatest("first", start) - start).cast("int"), (F.least("last", start + 63) - start).cast("int")
    ones = F.lit(-1).cast("long")
    years = F.call_function("shiftleft", ones, low).bitwiseAND(F.call_function("shiftrightunsigned", ones, 63 - high))
    stays = (found.withColumn("_block", F.explode(F.sequence(F.floor(F.col("first") / 64), F.floor(F.col("last") / 64))))
             .groupBy("emp_no", "dept_no", "_block").agg(F.bit_or(years).alias("_years")))
    held = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda k: F.getbit("_years", k) == 1)
    return (stays.select("dept_no", F.explode(F.transform(held, lambda k: (start + k).cast("int"))).alias("year"))
            .groupBy("dept_no", "year").agg(F.count(F.lit(1)).alias("headcount")))


def avg_salary_by_dept_year_overlap(salaries: DataFrame, dept_emp: DataFrame,
                                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Mean salary by department and year, counting a salary only where salary, membership and year overlap."""
    return mean_by_dept_year(overlaps(salaries, dept_emp, as_of))


def largest_dept_by_headcount_per_year(salaries: DataFrame, dept_emp: DataFrame,
                                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """For each year, the department or departments with most distinct employees, with their mean salary."""
    g = headcount_by_dept_year(overlaps(salaries, dept_emp, as_of, repeats=True))
    w = Window.partitionBy("year")
    largest = g.withColumn("_max", F.max("headcount").over(w)).where(F.col("headcount") == F.col("_max"))
    return largest.join(avg_salary_by_dept_year_overlap(salaries, dept_emp, as_of), ["dept_no", "year"]).select("year", "dept_no", "headcount", "avg_sal")


def approx_salary_quantiles_by_dept(salaries: DataFrame, dept_emp: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of current salaries per department.

    ``percentile_approx`` keeps a bounded sketch per group and returns actual
    values of the group, with rank error about ``1 / accuracy``.
    """
    pairs = current_pairs(salaries, dept_emp, as_of).where(F.col("salary").isNotNull())
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75, 0.9], accuracy)
    g = pairs.groupBy("dept_no").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
    return g.select("dept_no", "pairs", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def approx_median_salary_by_year(salaries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of the salary rows starting in each calendar year."""
    rows = salaries.where(F.col("salary").isNotNull()).distinct()
    return rows.groupBy(F.year("from_date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("salary", 0.5, accuracy).alias("median_salary"))


def approx_distinct_employees_by_year(salaries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct employees with a salary row starting in each year (HyperLogLog++)."""
    return salaries.groupBy(F.year("from_date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("emp_no", rsd).alias("approx_employees"))


def top_earners_per_dept(salaries: DataFrame, dept_emp: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                         k: int = 5) -> DataFrame:
    """The k best-paid current employees of each department (a per-group top-k report)."""
    pairs = current_pairs(salaries, dept_emp, as_of).where(F.col("salary").isNotNull())
    w = Window.partitionBy("dept_no").orderBy(F.col("salary").desc(), "emp_no")
    return (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("dept_no", "rank", "emp_no", "salary"))


def salary_rank_within_dept(salaries: DataFrame, dept_emp: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Dense rank of every current pair's salary within its department, highest first.

    The rank is computed over the department's distinct salaries (combined
    map-side) with a bucketed running count, then joined back to the pairs.
    """
    pairs = current_pairs(salaries, dept_emp, as_of).where(F.col("salary").isNotNull())
    neg = pairs.select("dept_no", (-F.col("salary")).alias("_neg"))
    ranks = running_sum_by_value(neg.distinct(), ["dept_no"], "_neg", {"_one": F.lit(1)})
    sizes = pairs.groupBy("dept_no").agg(F.count(F.lit(1)).alias("dept_pairs"))
    return (pairs.join(ranks.select("dept_no", (-F.col("_neg")).alias("salary"),
                                    F.col("cum__one").cast("int").alias("salary_rank")), ["dept_no", "salary"])
            .join(sizes, "dept_no")
            .select("dept_no", "emp_no", "salary", "salary_rank", "dept_pairs"))


def gender_pay_gap_by_dept(salaries: DataFrame, dept_emp: DataFrame, employees: DataFrame,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Mean current salary of men and of women per department, and the gap in percent."""
    pairs = current_pairs(salaries, dept_emp, as_of).where(F.col("salary").isNotNull())
    g = employees.distinct().select("emp_no", F.upper(F.trim(F.col("gender"), F.lit(" \t\r\n"))).alias("_g"))
    j = pairs.join(g, "emp_no").where(F.col("_g").isin("M", "F"))
    agg = j.groupBy("dept_no").agg(
        F.avg(F.when(F.col("_g") == "M", F.col("salary").cast("double"))).alias("avg_salary_m"),
        F.avg(F.when(F.col("_g") == "F", F.col("salary").cast("double"))).alias("avg_salary_f"))
    return agg.withColumn("gap_pct", F.lit(100.0) * (F.col("avg_salary_m") - F.col("avg_salary_f"))
                          / F.col("avg_salary_m"))


def salary_band_histogram(salaries: DataFrame, as_of: dt.date = DEFAULT_AS_OF, width: int = 10000) -> DataFrame:
    """Current salary rows and employees per band of annual salary."""
    rows = current_rows(salaries, as_of).where(F.col("salary").isNotNull()).distinct()
    band = (F.floor(F.col("salary") / F.lit(width)) * F.lit(width)).cast("bigint")
    return rows.groupBy(band.alias("band_start")).agg(F.count(F.lit(1)).alias("rows"),
                                                      F.countDistinct("emp_no").alias("employees"))


def current_salary_lookup(keys: DataFrame, salaries: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current salary per requested employee; NULL with an error mark when ambiguous.

    Current rows are reduced to (count, max) per employee before the join, so
    an employee with several current rows yields one row and an error mark
    instead of failing the whole lookup.
    """
    k = keys.where(F.col("emp_no").isNotNull()).select("emp_no").distinct()
    cur = (current_rows(salaries, as_of).distinct().groupBy("emp_no")
           .agg(F.count(F.lit(1)).alias("_n"), F.max("salary").alias("_s")))
    j = k.join(cur, "emp_no", "left")
    return j.select("emp_no",
                    F.when(F.col("_n") == 1, F.col("_s")).alias("salary"),
                    F.when(F.col("_n") > 1, F.lit("MULTIPLE_CURRENT_ROWS")).alias("error"))


# Employees with more salary rows than this are split by start day when ordering their rows.
HOT_KEY_ROWS = 100_000


def salary_raises(salaries: DataFrame, hot_threshold: int = HOT_KEY_ROWS) -> DataFrame:
    """Every change between consecutive salary rows of an employee, with amount and percentage.

    Rows are distinct with a salary, ordered by start, then end (NULL last),
    then salary.  Decreases are negative raises.  The previous row comes from
    a skew-safe lookup, so the pooled record's many rows are split by day.
    Copies of a row follow each other in this order, so they are left out there
    instead of being looked for in a shuffle of their own.
    """
    rows = salaries.where(F.col("salary").isNotNull())
    order = [F.col("from_date"), F.col("to_date").isNull(), F.col("to_date"), F.col("salary")]
    value = ["salary", "from_date", "to_date"]
    prev = with_previous(rows, "emp_no", order, value, hot_keys(rows, "emp_no", hot_threshold), day_number("from_date"))
    copy = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"prev_{c}")) for c in value])
    pairs = prev.where(F.col("prev_salary").isNotNull() & ~copy)
    raise_ = F.col("salary") - F.col("prev_salary")
    return pairs.select(
        "emp_no", "from_date", F.col("prev_salary").alias("old_salary"), F.col("salary").alias("new_salary"),
        raise_.alias("raise"),
        F.when(F.col("prev_salary") != 0, F.lit(100.0) * raise_ / F.col("prev_salary")).alias("raise_pct"))


def avg_raise_pct_by_year(salaries: DataFrame) -> DataFrame:
    """Number of salary changes and their mean percentage by calendar year of the change."""
    r = salary_raises(salaries)
    return r.groupBy(F.year("from_date").alias("year")).agg(F.count(F.lit(1)).alias("changes"),
                                                            F.avg("raise_pct").alias("avg_raise_pct"))


def salary_growth_since_hire(salaries: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """First salary, current salary and growth in percent of each currently paid employee."""
    rows = salaries.where(F.col("salary").isNotNull()).distinct()
    first = first_by_order(rows, ["emp_no"], [F.col("from_date"), F.col("salary")], ["salary"], "first_")
    cur = first_by_order(current_rows(rows, as_of), ["emp_no"],
                         [order_key("from_date", True, "date"), F.col("salary")], ["salary"], "current_")
    j = cur.join(first, "emp_no")
    growth = F.when(F.col("first_salary") != 0, F.lit(100.0) * (F.col("current_salary") - F.col("first_salary"))
                    / F.col("first_salary"))
    return j.select("emp_no", "first_salary", "current_salary", growth.alias("growth_pct"))


# ---- jobs over a folder of tables -------------------------------------------------------------


def avg_salary_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_salary_by_year(Tables(spark, root).salaries)


def current_avg_salary_by_dept_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return current_avg_salary_by_dept(t.salaries, t.dept_emp, as_of_date(as_of))


def avg_salary_by_dept_year_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return avg_salary_by_dept_year(t.salaries, t.dept_emp)


def largest_dept_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return largest_dept_by_year(t.salaries, t.dept_emp)


def longest_serving_manager_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return longest_serving_manager(t.dept_manager, t.employees, as_of_date(as_of))


def top_salary_deviation_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return top_salary_deviation(t.salaries, t.dept_emp, as_of_date(as_of), k)


def payroll_within_budget_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, budget: int = 500000) -> DataFrame:
    return payroll_within_budget(Tables(spark, root).salaries, as_of_date(as_of), budget)


def payroll_within_budget_by_dept_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                      budget: int = 500000) -> DataFrame:
    t = Tables(spark, root)
    return payroll_within_budget_by_dept(t.salaries, t.dept_emp, as_of_date(as_of), budget)


def avg_salary_by_active_year_job(spark: SparkSession, root: str, active_through: int = 2005) -> DataFrame:
    return avg_salary_by_active_year(Tables(spark, root).salaries, active_through)


def avg_salary_by_dept_year_overlap_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return avg_salary_by_dept_year_overlap(t.salaries, t.dept_emp, as_of_date(as_of))


def largest_dept_by_headcount_per_year_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return largest_dept_by_headcount_per_year(t.salaries, t.dept_emp, as_of_date(as_of))


def approx_salary_quantiles_by_dept_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return approx_salary_quantiles_by_dept(t.salaries, t.dept_emp, as_of_date(as_of))


def approx_median_salary_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_median_salary_by_year(Tables(spark, root).salaries)


def approx_distinct_employees_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_employees_by_year(Tables(spark, root).salaries)


def top_earners_per_dept_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    t = Tables(spark, root)
    return top_earners_per_dept(t.salaries, t.dept_emp, as_of_date(as_of), k)


def salary_rank_within_dept_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return salary_rank_within_dept(t.salaries, t.dept_emp, as_of_date(as_of))


def gender_pay_gap_by_dept_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return gender_pay_gap_by_dept(t.salaries, t.dept_emp, t.employees, as_of_date(as_of))


def salary_band_histogram_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, width: int = 10000) -> DataFrame:
    return salary_band_histogram(Tables(spark, root).salaries, as_of_date(as_of), width)


def current_salary_lookup_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return current_salary_lookup(t.salary_requests, t.salaries, as_of_date(as_of))


def salary_raises_job(spark: SparkSession, root: str) -> DataFrame:
    return salary_raises(Tables(spark, root).salaries)


def avg_raise_pct_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_raise_pct_by_year(Tables(spark, root).salaries)


def salary_growth_since_hire_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return salary_growth_since_hire(Tables(spark, root).salaries, as_of_date(as_of))
