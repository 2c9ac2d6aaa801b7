"""Physical plans: pushed filters, top-k before shuffles, and no Python in report plans."""

import datetime as dt
import re

import pytest

from registry import jobs
from workline.operators.temporal import close_rows
from workline.plans.integrity import interval_defects
from workline.plans.kept_reports import report_sums
from workline.plans.maintenance import replay_requests
from workline.plans.prediction import employee_features
from workline.plans.reports import standard_reports
from workline.plans.runs import WORKFORCE
from workline.sources.tables import Tables

JOBS = jobs()

# Reports whose plans must stay in the JVM (built-in expressions only).
JVM_ONLY = ["avg_salary_by_year", "current_avg_salary_by_dept", "avg_salary_by_dept_year", "largest_dept_by_year",
            "longest_serving_manager", "top_salary_deviation", "payroll_within_budget", "monthly_payroll_cost",
            "history_integrity_report", "headcount_by_dept_year_end", "salary_raises", "dept_transfers",
            "duplicate_students", "late_requests_report", "attrition_rate_by_dept_year"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, root, name):
    plan = _plan(JOBS[name](spark, root))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_current_filter_reaches_the_scan(spark, root):
    df = JOBS["current_avg_salary_by_dept"](spark, root)
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "GreaterThan(to_date,2026-01-01)" in text
    assert "ReadSchema: struct<emp_no:bigint,dept_no:string,from_date:date,to_date:date>" in text


def test_per_department_top_k_is_limited_before_the_shuffle(spark, root):
    plan = _plan(JOBS["top_earners_per_dept"](spark, root))
    assert plan.count("WindowGroupLimit") >= 2


def test_single_employee_lookup_is_pushed_down(spark, root):
    text = JOBS["filter_equals"](spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(emp_no,10001)" in text


def test_orphans_are_counted_without_joining_each_table(spark, root):
    plan = _plan(JOBS["orphan_history_rows"](spark, root))
    assert "Join" not in plan and plan.count("Exchange hashpartitioning(emp_no") == 1


def test_employee_features_read_each_table_once(spark, root):
    t = Tables(spark, root)
    features = employee_features(t.employees, t.salaries, t.dept_emp, t.titles, dt.date(2025, 1, 1))
    assert _plan(features).count("FileScan parquet") == 4


def test_integrity_counts_share_the_distinct_rows(spark, root):
    assert not any("salaries" in file for file in JOBS["history_integrity_report"](spark, root).inputFiles())


def test_reports_by_department_and_year_share_their_sums(spark, root):
    found = standard_reports(Tables(spark, root), dt.date(2026, 1, 1))
    for name in ("avg_salary_by_dept_year", "largest_dept_by_year"):
        assert not any("salaries" in file for file in found[name].inputFiles())


def test_only_current_rows_are_looked_up_for_closing(spark, root):
    salaries, day = Tables(spark, root).salaries, dt.date(2026, 1, 1)
    closed = spark.createDataFrame([(1, 50000, day, dt.date(9999, 1, 1))], salaries.schema)
    assert "GreaterThan(to_date,2026-01-01)" in _plan(close_rows(salaries, closed, day, "salary"))


def test_replay_reads_current_salaries_once(spark, root):
    t = Tables(spark, root)
    found = replay_requests({name: t.get(name) for name in WORKFORCE}, t.hire_requests, t.salary_requests, t.retire_requests)
    closed, _ = found["changes"]["salaries"]
    assert not any("salaries.parquet" in file for file in closed.inputFiles())


def test_salaries_are_not_sorted_to_find_names(spark, root):
    plan = _plan(JOBS["join_inner"](spark, root))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_headcounts_hold_no_row_for_each_year_of_an_employee(spark, root):
    plan = _plan(JOBS["largest_dept_by_headcount_per_year"](spark, root))
    assert not re.search(r"keys=\[[^]]*year#[^]]*emp_no#", plan)


def test_report_sums_read_each_table_once(spark, root):
    t = Tables(spark, root)
    assert _plan(report_sums(t.salaries, t.dept_emp, dt.date(2026, 1, 1))).count("FileScan parquet") == 2


def test_raises_need_no_shuffle_for_repeated_rows(spark, root):
    plan = _plan(JOBS["avg_raise_pct_by_year"](spark, root))
    assert not re.search(r"hashpartitioning\(emp_no[^)]*salary", plan)


def test_sound_history_rows_are_not_stored_for_integrity_counts(spark):
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    sound = [("titles", emp, "Engineer", day(n), day(n + 10)) for emp in range(5) for n in range(0, 100, 10)]
    history = spark.createDataFrame([*sound, ("titles", 9, "Engineer", day(5), day(1))],
                                    "table_name string, emp_no long, value string, from_date date, to_date date")
    found = interval_defects(history)
    assert [tuple(r) for r in found.collect()] == [("titles", 9, "REVERSED", 1)]
    assert spark.read.parquet(*found.inputFiles()).count() == 1
