"""Manager span of control equals a day-by-day count over hand-built membership rows."""

import datetime as dt
import random

from workline.plans.headcount import manager_span_of_control

AS_OF = dt.date(2000, 3, 1)
D0 = dt.date(2000, 1, 1)


def _day(i):
    return D0 + dt.timedelta(days=i)


def _membership(seed=3, n=300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        # dept "a" is deliberately hot; employees leave and return, overlap themselves and repeat rows
        dept = "a" if rnd.random() < 0.6 else rnd.choice(["b", "c", None])
        lo = rnd.randint(-5, 70)
        hi = lo + rnd.randint(-2, 25)
        end = None if rnd.random() < 0.03 else (dt.date(9999, 1, 1) if rnd.random() < 0.1 else _day(hi))
        rows.append((rnd.randint(1, 40), dept, _day(lo), end))
    return rows + rows[:10]


def _managers():
    return [(900, "a", _day(0), _day(20)), (900, "a", _day(0), _day(20)), (901, "a", _day(10), dt.date(9999, 1, 1)),
            (902, "b", _day(-3), _day(45)), (903, "c", _day(59), _day(61)), (904, "d", _day(5), _day(9)),
            (905, "a", _day(80), dt.date(9999, 1, 1)), (906, "b", None, _day(9)), (907, "c", _day(30), _day(30))]


def _present(rows, dept, emp, day):
    return any(d == dept and e == emp and f is not None and t is not None and f <= day < t for e, d, f, t in rows)


def _expected(rows, managers):
    emps = sorted({r[0] for r in rows})
    out = set()
    for emp_no, dept, f, t in set(managers):
        if f is None or t is None:
            continue
        last = min(t - dt.timedelta(days=1), AS_OF)
        if f > last:
            continue
        days = [f + dt.timedelta(days=i) for i in range((last - f).days + 1)]
        count = [sum(_present(rows, dept, e, d) for e in emps) for d in days]
        joiners = leavers = 0
        for e in emps:
            on = [_present(rows, dept, e, d) for d in days]
            joiners += sum(1 for i in range(1, len(on)) if on[i] and not on[i - 1])
            leavers += sum(1 for i in range(1, len(on)) if on[i - 1] and not on[i])
        out.add((dept, emp_no, f, t, t > AS_OF, count[0], count[-1], joiners, leavers))
    return out


def test_span_of_control_matches_daily_count(spark):
    rows = _membership()
    de = spark.createDataFrame(rows, "emp_no long, dept_no string, from_date date, to_date date")
    dm = spark.createDataFrame(_managers(), "emp_no long, dept_no string, from_date date, to_date date")
    got = manager_span_of_control(dm, de, AS_OF, base=dt.date(1999, 12, 1))
    assert got.columns == ["dept_no", "emp_no", "from_date", "to_date", "is_current",
                           "headcount_at_start", "headcount_at_end", "joiners", "leavers"]
    assert {tuple(r) for r in got.collect()} == _expected(rows, _managers())
