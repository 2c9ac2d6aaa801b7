"""Timelines, staff over whole assignments and named tables, against plain versions."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from workline.plans import headcount, salary_reports, staff
from workline.sources import databases
from workline.sources.tables import Tables

DAY = dt.date(2020, 1, 1)
OPEN = dt.date(9999, 1, 1)


def made_up_history(rng, values, n: int) -> list:
    """Short overlapping intervals of a few employees, with reversed, empty, endless and repeated ones."""
    day = lambda: DAY + dt.timedelta(days=rng.randrange(40))
    rows = [(rng.randrange(6), rng.choice(values), day(), rng.choice((day(), day(), day(), OPEN, None))) for _ in range(n)]
    return rows + rows[:5]


def histories(spark, seed: int) -> list:
    rng = random.Random(seed)
    return [(made_up_history(rng, values, n), f"emp_no long, {column}, from_date date, to_date date")
            for values, n, column in (([100, 200, 300, None], 40, "salary long"), (["d1", "d2", None], 15, "dept_no string"), (["A", "b", "é"], 15, "title string"))]


def shown(rows, emp, day):
    valid = [r for r in rows if r[0] == emp and r[3] and r[2] <= day < r[3]]
    return min(valid, key=lambda r: (-r[2].toordinal(), r[1] is None, r[1] or 0)) if valid else None


@pytest.mark.parametrize("seed", range(3))
def test_timeline_matches_every_day(spark, seed):
    given = histories(spark, seed)
    found = sorted(map(tuple, staff.employee_timeline(*(spark.createDataFrame(*g) for g in given)).collect()))
    expected = []
    for emp in range(6):
        last = None
        for k in range(42):  # nothing starts or ends after the 40th day but open rows
            day = DAY + dt.timedelta(days=k)
            rows = [shown(rows, emp, day) for rows, _ in given]
            now = tuple(r and r[1] for r in rows) if rows[0] else None
            if now != last and now:
                expected.append([emp, day, None, *now])
            if now != last and last:
                next(e for e in expected if e[0] == emp and e[2] is None)[2] = day
            last = now
        if last:
            expected[-1][2] = OPEN
    assert found == sorted(map(tuple, expected), key=lambda r: r[:2])


def test_timeline_agrees_with_snapshots(spark, root):
    line = staff.employee_timeline_job(spark, root).cache()
    assert line.where("emp_no = 10000").count() > 100
    for day in (dt.date(2001, 3, 5), dt.date(2015, 6, 30)):
        snapshot = headcount.employee_snapshot_on_date_job(spark, root, day).select("emp_no", "salary", "dept_no", "title")
        held = line.where((F.col("from_date") <= F.lit(day)) & (F.lit(day) < F.col("to_date"))).select("emp_no", "salary", "dept_no", "title")
        assert Counter(map(tuple, held.collect())) == Counter(map(tuple, snapshot.collect()))


def staff_by_hand(managers, members, as_of) -> list:
    return sorted((d, e, a, b, len({m[0] for m in members if m[1] == d and m[3] and m[2] < min(b, as_of) and m[3] > a and m[2] < m[3]}) if a < min(b, as_of) else 0)
                  for e, d, a, b in set(managers))


def test_staff_matches_comparing_all_pairs(spark, root):
    rng = random.Random(7)
    members = made_up_history(rng, ["d1", "d2", None], 60)
    managers = [(e, d or "d3", a, b or OPEN) for e, d, a, b in made_up_history(rng, ["d1", "d2", None], 40)]
    as_of = DAY + dt.timedelta(days=25)
    schema = "emp_no long, dept_no string, from_date date, to_date date"
    found = staff.staff_led_by_manager(spark.createDataFrame(managers, schema), spark.createDataFrame(members, schema), as_of)
    assert sorted(map(tuple, found.collect())) == staff_by_hand(managers, members, as_of)
    t = Tables(spark, root)
    rows = lambda df: [tuple(r) for r in df.select("emp_no", "dept_no", "from_date", "to_date").collect()]
    assert sorted(map(tuple, staff.staff_led_by_manager_job(spark, root).collect())) == staff_by_hand(rows(t.dept_manager), rows(t.dept_emp), staff.DEFAULT_AS_OF)


def test_named_tables(spark, root):
    found = databases.named_databases_job(spark, root)
    assert databases.set_up_databases(spark, root) == []
    t = Tables(spark, root)
    row = found.where("table_name = 'students' and column_name = 'email'").first()
    assert (row.database_name, row.position, row.rows, row.filled) == ("courses", 5, t.students.count(), t.students.where("email is not null").count())
    assert found.count() == sum(len(t.get(name).columns) for names in databases.DATABASES.values() for name in names)
    before = spark.catalog.currentDatabase()
    try:
        spark.sql("USE employees")
        assert Counter(map(tuple, spark.table("salaries").collect())) == Counter(map(tuple, t.salaries.collect()))
        spark.sql("USE courses")
        assert spark.sql("SELECT count(*) FROM employees.salaries").first()[0] == t.salaries.count()
        assert spark.sql("SELECT count(*) FROM teachers").first()[0] == t.teachers.count()
    finally:
        spark.catalog.setCurrentDatabase(before)


def test_histories_laid_out_together_join_without_a_shuffle(spark, root, tmp_path):
    other = f"{tmp_path}/copy"
    os.symlink(root, other)
    assert len(databases.set_up_databases(spark, other, buckets=4)) == 8  # filled from another folder before
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        report = salary_reports.current_avg_salary_by_dept(spark.table("employees.salaries"), spark.table("employees.dept_emp"))
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "SortMergeJoin" in plan  # only the sums per department move
        assert Counter(map(tuple, report.collect())) == Counter(map(tuple, salary_reports.current_avg_salary_by_dept_job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
