"""The batch replay equals applying requests one at a time."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from sequential_replay import replay
from workline.plans.maintenance import replay_requests
from workline.sources.schemas import SCHEMAS
from workline.sources.tables import Tables

OPEN = dt.date(9999, 1, 1)
AS_OF = dt.date(2010, 1, 1)
D = dt.date


def _frames(spark, employees, salaries, dept_emp, titles, hires=(), changes=(), retires=()):
    hr = {
        "employees": spark.createDataFrame(employees, SCHEMAS["employees"]),
        "salaries": spark.createDataFrame(salaries, SCHEMAS["salaries"]),
        "dept_emp": spark.createDataFrame(dept_emp, SCHEMAS["dept_emp"]),
        "titles": spark.createDataFrame(titles, SCHEMAS["titles"]),
    }
    ts = dt.datetime(2010, 1, 1)
    h = spark.createDataFrame([(r[0], ts, *r[1:]) for r in hires], SCHEMAS["hire_requests"])
    s = spark.createDataFrame([(r[0], ts, *r[1:]) for r in changes], SCHEMAS["salary_requests"])
    r_ = spark.createDataFrame([(r[0], ts, *r[1:]) for r in retires], SCHEMAS["retire_requests"])
    return hr, h, s, r_


# A small made-up workforce for the tests: employee 2 changed department, 5 has left, 2 and 3 earn the same.
EMPLOYEES = [(1, D(1970, 1, 10), "Ana", "Reyes", "F", D(2004, 1, 1)), (2, D(1972, 2, 20), "Bo", "Lind", "M", D(2004, 1, 1)),
             (3, D(1980, 3, 30), "Cy", "Okoro", "M", D(2005, 1, 1)), (4, D(1985, 4, 15), "Di", "Novak", "F", D(2006, 1, 1)),
             (5, D(1965, 5, 5), "Ed", "Sato", "M", D(2004, 1, 1))]
SALARIES = [(1, 48000, D(2004, 1, 1), D(2005, 1, 1)), (1, 60000, D(2005, 1, 1), OPEN), (2, 36001, D(2004, 1, 1), D(2006, 1, 1)),
            (2, 48000, D(2006, 1, 1), OPEN), (3, 48000, D(2005, 1, 1), OPEN), (4, 36001, D(2006, 1, 1), OPEN),
            (5, 72000, D(2004, 1, 1), D(2005, 7, 1)),
            # odd rows: a second open row for 4, a future raise for 3, a row starting on the run date for 4
            (4, 40000, D(2008, 1, 1), OPEN), (3, 52000, D(2011, 1, 1), OPEN), (4, 39000, AS_OF, D(2012, 1, 1))]
DEPT = [(1, "d001", D(2004, 1, 1), OPEN), (2, "d001", D(2004, 1, 1), D(2006, 1, 1)), (2, "d002", D(2006, 1, 1), OPEN),
        (3, "d002", D(2005, 1, 1), OPEN), (4, "d002", D(2006, 1, 1), OPEN), (5, "d001", D(2004, 1, 1), D(2005, 7, 1))]
TITLES = [(1, "Manager", D(2004, 1, 1), OPEN), (2, "Staff", D(2004, 1, 1), OPEN), (3, "Manager", D(2005, 1, 1), OPEN),
          (4, "Staff", D(2006, 1, 1), OPEN), (5, "Engineer", D(2004, 1, 1), D(2005, 7, 1))]


def _check(spark, hires, changes, retires, hot_threshold=50_000):
    hr, h, s, r = _frames(spark, EMPLOYEES, SALARIES, DEPT, TITLES, hires, changes, retires)
    res = replay_requests(hr, h, s, r, AS_OF, hot_threshold=hot_threshold)
    exp, tabs = replay(EMPLOYEES, [tuple(x) for x in SALARIES], DEPT, TITLES, hires, changes, retires, AS_OF)
    got = {x.request_id: x for x in res["outcomes"].collect()}
    for rid, (kind, emp, err, extra) in exp.items():
        g = got[rid]
        assert (g.kind, g.emp_no, g.error_code) == (kind, emp, err), rid
        if kind == "salary" and err is None:
            assert g.closed_from_date == extra
        if kind == "retire" and err is None:
            assert (g.rows_closed, g.dept_closed) == extra
    for name in ("salaries", "dept_emp", "titles"):
        assert Counter(tuple(x) for x in res[name].collect()) == Counter(tuple(x) for x in tabs[name]), name
    rejected = {rid: v[2] for rid, v in exp.items() if v[2] is not None}
    rej = res["rejects"].collect()
    assert {r.request_id: r.error_code for r in rej} == rejected
    assert {"title", "hire_salary", "emp_no", "salary", "kind"} <= set(res["rejects"].columns)
    return got


def test_guards_and_order(spark):
    hires = [(1, D(1990, 1, 1), "New", "Hire", "F", "d001", Decimal("29999.00"), "Staff"),
             (2, D(1990, 1, 1), "New", "Hire", "F", "d001", Decimal("29999.00"), "Pilot"),
             (3, D(1990, 1, 1), "New", "Hire", "F", "d001", Decimal("29999.50"), "engineer"),
             (4, D(1990, 1, 1), "New", "Hire", "F", "d001", Decimal("50000.00"), None)]
    changes = [(10, 99, 50000), (11, 5, 50000), (12, 1, 2500), (13, 1, 61000), (14, 1, 62000), (15, None, 1),
               (16, 6, 70000)]
    retires = [(20, 3), (21, 3), (22, 3), (23, 99), (24, None), (25, 4), (26, 4), (27, 4), (28, 4), (29, 6)]
    got = _check(spark, hires, changes, retires)
    assert got[1].error_code == "SALARY_BELOW_MINIMUM"
    assert got[2].error_code == "UNKNOWN_TITLE"
    assert got[3].emp_no == 6 and got[3].error_code is None
    assert got[4].error_code == "NULL_ARGUMENT"
    assert got[16].error_code is None and got[29].error_code is None


def test_hot_split_gives_same_answer(spark):
    changes = [(i, 4, 40000 + i) for i in range(100, 160)] + [(i, 1, 50000 + i) for i in range(200, 230)]
    retires = [(300, 4), (301, 4), (302, 1), (303, 4), (304, 4)]
    _check(spark, [], changes, retires, hot_threshold=5)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_sequential_on_tables(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    q = lambda s: [tuple(r) for r in con.sql(s.replace("@", root + "/")).fetchall()]
    as_of = dt.date(2026, 1, 1)
    exp, tabs = replay(
        q("select * from '@employees.parquet'"), q("select * from '@salaries.parquet'"),
        q("select * from '@dept_emp.parquet'"), q("select * from '@titles.parquet'"),
        q("select request_id, birth_date, first_name, last_name, gender, dept_no, salary, title from '@hire_requests.parquet'"),
        q("select request_id, emp_no, salary from '@salary_requests.parquet'"),
        q("select request_id, emp_no from '@retire_requests.parquet'"), as_of)
    t = Tables(spark, root)
    res = replay_requests({n: t.get(n) for n in ("employees", "salaries", "dept_emp", "titles")},
                          t.hire_requests, t.salary_requests, t.retire_requests, as_of)
    got = {x.request_id: (x.kind, x.emp_no, x.error_code) for x in res["outcomes"].collect()}
    assert got == {k: v[:3] for k, v in exp.items()}
    for name in ("salaries", "dept_emp", "titles", "employees"):
        assert Counter(tuple(x) for x in res[name].collect()) == Counter(tuple(x) for x in tabs[name]), name
