"""Rows at the edges of the data: old dates, later years, missing salaries, repeated rows."""

import datetime as dt

from workline.plans import headcount, maintenance, prediction
from workline.sources.schemas import SCHEMAS
from workline.sources.tables import Tables

D, OPEN = dt.date, dt.date(9999, 1, 1)


def test_attrition_covers_every_year_with_members(spark):
    dept = spark.createDataFrame([(1, "d1", D(1890, 5, 1), D(1893, 3, 1)), (2, "d1", D(2024, 1, 1), D(2029, 1, 1))], SCHEMAS["dept_emp"])
    pay = spark.createDataFrame([(1, 10, D(1890, 5, 1), D(1893, 3, 1)), (2, 10, D(2024, 1, 1), D(2029, 1, 1))], SCHEMAS["salaries"])
    got = {r.year: (r.start_headcount, r.leavers) for r in headcount.attrition_rate_by_dept_year(pay, dept).collect()}
    assert got == {1891: (1, 0), 1892: (1, 0), 1893: (1, 1), **{y: (1, 0) for y in range(2024, 2029)}}


def test_manager_span_before_1900(spark):
    dept = spark.createDataFrame([(1, "d1", D(1880, 1, 1), OPEN), (2, "d1", D(1895, 1, 1), OPEN)], SCHEMAS["dept_emp"])
    lead = spark.createDataFrame([(1, "d1", D(1885, 1, 1), D(1890, 1, 1))], SCHEMAS["dept_manager"])
    row = headcount.manager_span_of_control(lead, dept).first()
    assert (row.headcount_at_start, row.headcount_at_end, row.joiners) == (1, 1, 0)


def test_latest_department_without_a_number_counts_nowhere(spark):
    staff = spark.createDataFrame([(1, None, "A", "B", "F", D(2020, 1, 1))], SCHEMAS["employees"])
    pay = spark.createDataFrame([(1, 10, D(2020, 1, 1), OPEN)], SCHEMAS["salaries"])
    dept = spark.createDataFrame([(1, "d1", D(2020, 1, 1), OPEN), (1, None, D(2021, 1, 1), OPEN)], SCHEMAS["dept_emp"])
    assert headcount.avg_tenure_by_dept(staff, pay, dept).count() == 0


def test_every_current_employee_gets_a_score(spark, root):
    t = Tables(spark, root)
    tables = {n: t.get(n) for n in ("employees", "salaries", "dept_emp", "titles")}
    more = spark.createDataFrame([(-1, None, D(2020, 1, 1), OPEN), (-2, 50000, D(2027, 1, 1), OPEN)], SCHEMAS["salaries"])
    tables["salaries"] = tables["salaries"].unionAll(more)
    current = {r.emp_no for r in tables["salaries"].where("to_date > date'2026-01-01'").collect()} - {10000}
    assert sorted(r.emp_no for r in prediction.leaver_prediction(tables).collect()) == sorted(current)


def test_hiring_leaves_repeated_rows_alone(spark, root, tmp_path):
    t = Tables(spark, root)
    tables = {n: t.get(n) for n in ("employees", "salaries", "dept_emp", "titles")}
    tables["salaries"] = tables["salaries"].unionAll(tables["salaries"].limit(50))
    result = maintenance.replay_requests(tables, t.hire_requests, None, None)
    assert tables["salaries"].exceptAll(result["salaries"]).count() == 0


def test_batch_names_sort_by_time():
    names = [maintenance.new_batch_id() for _ in range(20)]
    assert names == sorted(names)
