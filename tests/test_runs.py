"""Runs that build on each other, compared with one-request-at-a-time replays."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sequential_replay import replay
from workline.plans import courses, runs
from workline.sources.publish import read_published
from workline.sources.tables import Tables

HISTORY = ("salaries", "dept_emp", "titles")
HIRE = ["request_id", "birth_date", "first_name", "last_name", "gender", "dept_no", "salary", "title"]


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_monthly_runs_equal_requests_applied_one_by_one(spark, folder):
    t, out = Tables(spark, folder), tempfile.mkdtemp(prefix="months-")
    state = {n: [tuple(r) for r in t.get(n).collect()] for n in runs.WORKFORCE}
    month = F.date_format("submitted_at", "yyyy-MM")
    want = {}
    requests = (t.hire_requests, t.salary_requests, t.retire_requests)
    for m in sorted({r[0] for q in requests for r in q.select(month).distinct().collect()}):
        day = (dt.date.fromisoformat(f"{m}-01") + dt.timedelta(days=31)).replace(day=1)
        h, s, r = (q.where(month == m) for q in requests)
        outcomes, state = replay(*state.values(), _rows(h, *HIRE), _rows(s, "request_id", "emp_no", "salary"),
                                 _rows(r, "request_id", "emp_no"), day)
        want |= {i: (day, kind, emp, err, extra if kind == "salary" else None) for i, (kind, emp, err, extra) in outcomes.items()}
    got = runs.apply_requests_by_month_job(spark, folder, out).collect()
    assert {r.request_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    for name in runs.WORKFORCE:
        assert _bag(read_published(spark, out, name)) == Counter(tuple(r) for r in state[name]), name
    assert sorted(map(str, runs.apply_requests_by_month_job(spark, folder, out).collect())) == sorted(map(str, got))


def test_changes_lead_from_the_rows_before_to_those_after(spark, folder):
    t = Tables(spark, folder)
    _, after = replay(*[[tuple(r) for r in t.get(n).collect()] for n in runs.WORKFORCE], _rows(t.hire_requests, *HIRE),
                      _rows(t.salary_requests, "request_id", "emp_no", "salary"), _rows(t.retire_requests, "request_id", "emp_no"),
                      dt.date(2026, 1, 1))
    feed = runs.batch_change_feed_job(spark, folder).collect()
    text = lambda rows: {(e, a, b, None if v is None else str(v)) for e, v, a, b in rows}
    for name in HISTORY:
        old, new = text(_rows(t.get(name), "*")), text(after[name])
        got = {c: {tuple(r)[2:] for r in feed if (r.change, r.table_name) == (c, name)} for c in ("ADDED", "REMOVED")}
        assert got == {"ADDED": new - old, "REMOVED": old - new}


def test_earlier_versions_stay_readable(spark, folder):
    given = Tables(spark, folder).salaries
    out = tempfile.mkdtemp(prefix="versions-")
    read = lambda v: _bag(runs.salary_history_as_of_version_job(spark, folder, v, out_root=out))
    first, second = read(1), read(2)
    assert first == _bag(given)
    hired = second - first
    assert not first - second and all(r[2:] == (dt.date(2026, 1, 1), dt.date(9999, 1, 1)) for r in hired)
    assert read(3) != second and read(2) == second


def test_forecast_adds_up_to_all_open_salaries(spark, folder):
    t = Tables(spark, folder)
    rows = [[tuple(r) for r in t.get(n).collect()] for n in runs.WORKFORCE]
    _, after = replay(*rows, [], _rows(t.salary_requests, "request_id", "emp_no", "salary"), [], dt.date(2026, 1, 1))
    total = lambda history: sum(r[1] or 0 for r in {tuple(x) for x in history} if r[3] == dt.date(9999, 1, 1))
    got = runs.dept_budget_forecast_job(spark, folder).collect()
    assert sum(r.payroll_now for r in got) == total(rows[1])
    assert sum(r.payroll_next_year for r in got) == total(after["salaries"])
    assert sum(r.employees for r in got) == len({r[0] for r in after["salaries"] if r[3] == dt.date(9999, 1, 1)})


def test_strict_check_stops_at_a_failing_request(spark, folder):
    with pytest.raises(ValueError, match="fails"):
        runs.check_requests_before_run_job(spark, folder, strict=True)


def test_second_delivery_stores_no_teacher(spark, folder):
    got = {tuple(r)[:3]: r.rows for r in courses.redeliver_course_tables_job(spark, folder).collect()}
    t = Tables(spark, folder)
    for name in ("courses", "teachers", "students"):
        n = t.get(name).count()
        for delivery in (1, 2):
            assert sum(v for k, v in got.items() if k[:2] == (delivery, name)) == delivery * n
    assert (2, "teachers", "ACCEPTED") not in got
    assert got[2, "courses", "ACCEPTED"] == got[1, "courses", "ACCEPTED"]
    assert got[2, "students", "ACCEPTED"] == got[1, "students", "ACCEPTED"]
