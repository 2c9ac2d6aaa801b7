"""Checks without reference SQL: approximations, duplicate people and held-out scoring."""

import datetime as dt
import os

import duckdb

from workline.plans import integrity, prediction, salary_reports as sr
from workline.sources.tables import Tables


def test_approximate_answers_within_bounds(spark, root):
    s = Tables(spark, root).salaries
    con = duckdb.connect()
    exact = dict(con.sql(f"select year(from_date), count(distinct emp_no) from '{root}/salaries.parquet' group by 1")
                 .fetchall())
    for r in sr.approx_distinct_employees_by_year(s).collect():
        assert abs(r.approx_employees - exact[r.year]) <= 0.05 * exact[r.year]
    med = sr.approx_median_salary_by_year(s).collect()
    for r in med:
        vals = sorted(x[0] for x in con.sql(
            f"select distinct emp_no, salary, from_date, to_date from '{root}/salaries.parquet' "
            f"where salary is not null and year(from_date) = {r.year}").fetchall() for x in [(x[1],)])
        n = len(vals)
        pos = [i + 1 for i, v in enumerate(vals) if v == r.median_salary]
        target = -(-n // 2)
        assert n == r.rows and min(abs(p - target) for p in pos) <= max(1, 0.01 * n)


def test_duplicate_people_found_across_spellings(spark):
    # made-up people for the test: one entered twice with case, accent and blank variants
    rows = [(1, dt.date(1980, 1, 1), "José", "Núñez", "M", dt.date(2000, 1, 1)),
            (2, dt.date(1980, 1, 1), "JOSÉ ", "nuñez", " m", dt.date(2000, 1, 1)),
            (3, dt.date(1981, 1, 1), "Ana", "Lind", "F", dt.date(2000, 1, 1)),
            (3, dt.date(1981, 1, 1), "Ana", "Lind", "F", dt.date(2000, 1, 1))]
    df = spark.createDataFrame(rows, "emp_no bigint, birth_date date, first_name string, last_name string, "
                                     "gender string, hire_date date")
    got = integrity.duplicate_employees(df).collect()
    assert len(got) == 1 and got[0].emp_count == 2 and got[0].first_emp_no == 1
    assert got[0].first_name == "josé" and got[0].last_name == "nuñez" and got[0].gender == "m"


def test_leaver_scores_beat_chance_on_held_out_year(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, root)
    tabs = {n: t.get(n) for n in ("employees", "salaries", "dept_emp", "titles")}
    # train on the year before 2024, evaluate on who left during 2024
    ref = dt.date(2024, 1, 1)
    assembler, scaler, model = prediction.train_leaver_model(tabs, ref - dt.timedelta(days=365))
    feats = prediction.employee_features(tabs["employees"], tabs["salaries"], tabs["dept_emp"], tabs["titles"], ref)
    data = feats.join(prediction.leaver_labels(tabs["salaries"], ref), "emp_no").na.fill(0.0)
    scored = model.transform(scaler.transform(assembler.transform(data)))
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    assert auc > 0.55


def test_sql_lookup_registers_twice_and_marks_ambiguous(spark):
    from workline.functions.sql_functions import register_current_salary
    open_end = dt.date(9999, 1, 1)
    # made-up salary rows: employee 1 has two current rows, 2 one, 3 none
    rows = [(1, 60000, dt.date(2005, 1, 1), open_end), (1, 61000, dt.date(2009, 1, 1), open_end),
            (2, 48000, dt.date(2006, 1, 1), open_end), (3, 50000, dt.date(2004, 1, 1), dt.date(2008, 1, 1))]
    s = spark.createDataFrame(rows, "emp_no bigint, salary bigint, from_date date, to_date date")
    register_current_salary(spark, s, dt.date(2010, 1, 1))
    register_current_salary(spark, s, dt.date(2010, 1, 1))
    got = spark.sql("SELECT k AS emp_no, current_salary(k) AS salary, current_salary_error(k) AS error "
                    "FROM VALUES (1L), (2L), (3L), (99L) AS t(k)").collect()
    assert sorted(tuple(r) for r in got) == [(1, None, "MULTIPLE_CURRENT_ROWS"), (2, 48000, None), (3, None, None),
                                             (99, None, None)]


def test_approximate_quantiles_are_salaries_near_their_rank(spark, root):
    import math
    t = Tables(spark, root)
    got = sr.approx_salary_quantiles_by_dept(t.salaries, t.dept_emp).collect()
    con = duckdb.connect()
    pairs = con.sql(f"""
        WITH s AS (SELECT DISTINCT * FROM '{root}/salaries.parquet' WHERE to_date > DATE '2026-01-01' AND salary IS NOT NULL),
        d AS (SELECT DISTINCT * FROM '{root}/dept_emp.parquet' WHERE to_date > DATE '2026-01-01' AND dept_no IS NOT NULL)
        SELECT d.dept_no, s.salary FROM s JOIN d USING (emp_no)""").fetchall()
    by_dept = {}
    for dept, salary in pairs:
        by_dept.setdefault(dept, []).append(salary)
    assert {r.dept_no for r in got} == set(by_dept)
    for r in got:
        vals = sorted(by_dept[r.dept_no])
        n = len(vals)
        assert r.pairs == n
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (r.dept_no, p)
            assert min(abs(q - math.ceil(p * n)) for q in positions) <= max(1, 0.01 * n)
        assert r.p25 <= r.p50 <= r.p75 <= r.p90


def test_derived_history_same_with_hot_split(spark, root):
    from workline.sources.derived import derive_salaries_from_orders
    t = Tables(spark, root)
    plain = sorted(derive_salaries_from_orders(t.orders, t.customer).collect())
    split = sorted(derive_salaries_from_orders(t.orders, t.customer, hot_threshold=3).collect())
    assert plain == split and len(plain) > 0
