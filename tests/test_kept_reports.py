"""Reports kept up to date against reports computed afresh, and a log that is merged while it is read."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from workline.plans import kept_reports, request_log, salary_reports
from workline.plans.runs import WORKFORCE, apply_requests_by_month
from workline.sources.publish import NewerVersion, all_versions, publish_tables, read_published
from workline.sources.schemas import REQUEST_KIND
from workline.sources.tables import Tables


def bag(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def afresh(salaries, dept_emp, day) -> Counter:
    rows = Counter()
    for name, df in (("avg_salary_by_year", salary_reports.avg_salary_by_year(salaries)),
                     ("current_avg_salary_by_dept", salary_reports.current_avg_salary_by_dept(salaries, dept_emp, day)),
                     ("avg_salary_by_dept_year", salary_reports.avg_salary_by_dept_year(salaries, dept_emp)),
                     ("largest_dept_by_year", salary_reports.largest_dept_by_year(salaries, dept_emp))):
        for r in df.collect():
            r = r.asDict()
            mean = next(r[c] for c in ("avg_salary", "avg_sal", "avgsal") if c in r)
            rows[day, name, r.get("year"), r.get("dept_no"), mean] += 1
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_equal_those_computed_afresh(spark, folder, tmp_path):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    tables = {name: t.get(name) for name in WORKFORCE}
    if folder == "sf0.001":  # made-up ends between the runs, of employees whom no request may name
        ends = F.when(F.col("emp_no") % 3 == 0, F.date_add(F.lit(dt.date(2025, 11, 1)), (F.col("emp_no") % 150).cast("int")))
        for name in ("salaries", "dept_emp"):
            current = F.col("to_date") == F.lit(dt.date(9999, 1, 1))
            tables[name].withColumn("to_date", F.when(current, F.coalesce(ends, "to_date")).otherwise(F.col("to_date"))).write.parquet(f"{tmp_path}/{name}")
            tables[name] = spark.read.parquet(f"{tmp_path}/{name}")
    store, reports = f"{tmp_path}/tables", f"{tmp_path}/reports"
    requests = (t.hire_requests, t.salary_requests, t.retire_requests)
    first = min(r.agg(F.min("submitted_at")).first()[0] for r in requests)
    only_first = [r.where(F.trunc("submitted_at", "month") == F.trunc(F.lit(first), "month")) for r in requests]
    apply_requests_by_month(tables, *only_first, store)
    early = bag(kept_reports.refresh_reports(tables, store, reports))
    apply_requests_by_month(tables, *requests, store)
    found = bag(kept_reports.refresh_reports(tables, store, reports))
    days = [run["version"] for run in all_versions(spark, store)]
    expected = Counter()
    for day in days:
        expected += afresh(*(read_published(spark, store, name, day) for name in ("salaries", "dept_emp")), dt.date.fromisoformat(day))
    assert len(days) == 3 and found == expected and early <= found
    assert bag(kept_reports.refresh_reports(tables, store, reports)) == found


def test_log_is_the_same_before_and_after_merging(spark, root, tmp_path):
    t, log = Tables(spark, root), f"{tmp_path}/log"
    requests = {name: t.get(name) for name in REQUEST_KIND}
    rows = request_log.log_rows(requests)
    middle = sorted(r[0] for r in rows.select("load_day").distinct().collect())[40]
    first = request_log.append_days(rows.where(F.col("load_day") < F.lit(middle)), log)
    assert len(first) == 40 and request_log.merge_loads(spark, log) == 40
    rest = request_log.append_days(rows, log)
    assert rest[0] == middle and request_log.append_days(rows, log) == []
    reader = request_log.read_log(spark, log)
    assert len(request_log.latest_version(spark, log)["tables"]["request_log"]) == len(rest) + 1
    assert request_log.merge_loads(spark, log) == len(rest) + 1 and request_log.merge_loads(spark, log) == 0
    merged = request_log.read_log(spark, log)
    assert len(merged.inputFiles()) == 1
    assert bag(reader) == bag(merged) == bag(rows)
    assert rows.count() == len({r[0] for df in requests.values() for r in df.select("request_id").collect()})


def test_stopped_merge_leaves_the_log_readable(spark, root, tmp_path, monkeypatch):
    log = f"{tmp_path}/log"
    rows = request_log.log_rows({name: Tables(spark, root).get(name) for name in REQUEST_KIND})
    request_log.append_days(rows, log)

    def overtaken(tables, root, version, extra, spark, base):
        publish_tables({}, root, version, extra, spark, base)  # another writer takes the version first
        return publish_tables(tables, root, version, extra, spark, base)

    with monkeypatch.context() as patched:
        patched.setattr(request_log, "publish_tables", overtaken)
        with pytest.raises(NewerVersion):
            request_log.merge_loads(spark, log)
    assert bag(request_log.read_log(spark, log)) == bag(rows)
    assert request_log.merge_loads(spark, log) > 1 and bag(request_log.read_log(spark, log)) == bag(rows)
