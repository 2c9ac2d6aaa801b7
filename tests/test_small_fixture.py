"""Hand-checked results on a small workforce (reporting date 2010-01-01)."""

import datetime as dt
from decimal import Decimal

from workline.plans import salary_reports as sr
from workline.sources.schemas import SCHEMAS
from test_replay import DEPT, EMPLOYEES

OPEN = dt.date(9999, 1, 1)
D = dt.date
AS_OF = D(2010, 1, 1)
# Made-up salary and manager rows for the tests.
SAL = [(1, 48000, D(2004, 1, 1), D(2005, 1, 1)), (1, 60000, D(2005, 1, 1), OPEN), (2, 36001, D(2004, 1, 1), D(2006, 1, 1)),
       (2, 48000, D(2006, 1, 1), OPEN), (3, 48000, D(2005, 1, 1), OPEN), (4, 36001, D(2006, 1, 1), OPEN),
       (5, 72000, D(2004, 1, 1), D(2005, 7, 1))]
MGR = [(5, "d001", D(2004, 1, 1), D(2005, 7, 1)), (1, "d001", D(2005, 7, 1), OPEN), (3, "d002", D(2005, 1, 1), OPEN)]


def _t(spark):
    return (spark.createDataFrame(SAL, SCHEMAS["salaries"]), spark.createDataFrame(DEPT, SCHEMAS["dept_emp"]),
            spark.createDataFrame(EMPLOYEES, SCHEMAS["employees"]), spark.createDataFrame(MGR, SCHEMAS["dept_manager"]))


def test_avg_salary_by_year_rounds_half_up(spark):
    s, _, _, _ = _t(spark)
    assert sorted(sr.avg_salary_by_year(s).collect()) == [(2004, 52000), (2005, 54000), (2006, 42001)]


def test_current_avg_and_dept_year(spark):
    s, d, _, _ = _t(spark)
    assert sorted(sr.current_avg_salary_by_dept(s, d, AS_OF).collect()) == [("d001", 60000), ("d002", 44000)]
    got = sorted(sr.avg_salary_by_dept_year(s, d).collect())
    assert got == [("d001", 2004, Decimal("52000.3333")), ("d001", 2005, Decimal("60000.0000")),
                   ("d001", 2006, Decimal("48000.0000")), ("d002", 2004, Decimal("36001.0000")),
                   ("d002", 2005, Decimal("48000.0000")), ("d002", 2006, Decimal("42000.5000"))]
    assert len(sr.largest_dept_by_year(s, d).collect()) == 6


def test_manager_deviation_and_budget(spark):
    s, d, e, m = _t(spark)
    assert [(r.emp_no, r.days_in_role) for r in sr.longest_serving_manager(m, e, AS_OF).collect()] == [(3, 1826)]
    top2 = [(r.emp_no, r.dept_no, r.salary, r.saldif) for r in sr.top_salary_deviation(s, d, AS_OF, 2).collect()]
    assert top2 == [(4, "d002", 36001, Decimal("7999.3333")), (2, "d002", 48000, Decimal("3999.6667"))]
    one = [(r.emp_no, r.monthsal, r.total_sum) for r in sr.payroll_within_budget(s, AS_OF, 8000).collect()]
    assert one == [(4, Decimal("3000.0833"), Decimal("3000.0833"))]
    three = sorted((r.emp_no, r.total_sum) for r in sr.payroll_within_budget(s, AS_OF, 12000).collect())
    assert three == [(2, Decimal("11000.0833")), (3, Decimal("11000.0833")), (4, Decimal("3000.0833"))]
    only1 = sr.payroll_within_budget(s.where("emp_no = 1"), AS_OF, 5000).collect()
    assert only1 == []
