"""Publishing, loads, lookups and stream restarts."""

import datetime as dt
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from workline.plans import courses
from workline.sources.publish import latest_version, publish_tables, read_published
from workline.sources.layout import write_range_partitioned
from workline.sources.tables import Tables
from workline.streaming import requests as st


def test_publish_is_all_or_nothing(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    a = spark.range(5).toDF("x")
    publish_tables({"t1": a, "t2": a}, root, "0001")
    # a publish whose second table fails leaves version 0001 as the readable one
    bad = spark.range(3).toDF("x").withColumn("y", F.expr("raise_error('stopped')"))
    try:
        publish_tables({"t1": a.union(a), "t2": bad}, root, "0002")
    except Exception:
        pass
    assert latest_version(spark, root)["version"] == "0001"
    assert read_published(spark, root, "t1").count() == 5
    publish_tables({"t1": a.union(a), "t2": a}, root, "0002")
    assert read_published(spark, root, "t1").count() == 10


def test_birth_date_lookup_reads_one_range(spark, root):
    path = tempfile.mkdtemp(prefix="students-") + "/s"
    write_range_partitioned(Tables(spark, root).students, path, sort_col="email")
    df = courses.students_by_birth_date(spark, path, dt.date(2005, 1, 29))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(birth_range" in plan and "p2005" in plan


def test_students_load_counts_stored_rows(spark, root):
    d = tempfile.mkdtemp(prefix="load-")
    raw = Tables(spark, root).students
    first = courses.load_students(raw, d)
    second = courses.load_students(raw, d)
    assert first.where("error_code IS NULL").count() > 0
    assert second.where("error_code IS NULL").count() == 0


def test_stream_restart_does_not_double_count(spark, root):
    out = tempfile.mkdtemp(prefix="stream-")
    a = st.requests_per_hour_stream(spark, root, out).agg(F.sum("requests")).first()[0]
    b = st.requests_per_hour_stream(spark, root, out).agg(F.sum("requests")).first()[0]
    assert a == b
    t = Tables(spark, root)
    distinct = (t.hire_requests.select("request_id").union(t.salary_requests.select("request_id"))
                .union(t.retire_requests.select("request_id")).distinct().count())
    assert a == distinct


def test_top_k_plan_uses_take_ordered(spark, root):
    from workline.plans.salary_reports import top_salary_deviation_job
    plan = top_salary_deviation_job(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def _split_folder(spark, root):
    """Copy the tables into folders; each request table becomes two files, the later one holding smaller ids."""
    folder = tempfile.mkdtemp(prefix="split-")
    t = Tables(spark, root)
    for name in ("employees", "salaries", "dept_emp", "titles"):
        t.get(name).write.parquet(f"{folder}/{name}.parquet")
    for name in ("hire_requests", "salary_requests", "retire_requests"):
        df = t.get(name)
        mid = df.approxQuantile("request_id", [0.5], 0.0)[0]
        df.where(F.col("request_id") > mid).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        df.where(F.col("request_id") <= mid).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def test_stream_batches_in_any_order_equal_the_ordered_replay(spark, root):
    from workline.plans.maintenance import replay_requests
    folder = _split_folder(spark, root)
    out = tempfile.mkdtemp(prefix="apply-")
    got = st.apply_requests_stream(spark, folder, out, dt.date(2026, 1, 1), files_per_trigger=1)
    t = Tables(spark, root)
    want = replay_requests({n: t.get(n) for n in ("employees", "salaries", "dept_emp", "titles")},
                           t.hire_requests, t.salary_requests, t.retire_requests, dt.date(2026, 1, 1))["outcomes"]
    assert sorted(got.collect()) == sorted(want.select("request_id", "kind", "emp_no", "error_code").collect())
    hourly = st.requests_per_hour_stream(spark, folder, tempfile.mkdtemp(prefix="hourly-"), files_per_trigger=1)
    once = st.requests_per_hour_stream(spark, root, tempfile.mkdtemp(prefix="hourly-"))
    assert sorted(hourly.collect()) == sorted(once.collect())


def test_streamed_upsert_equals_batch_merge(spark, root):
    from workline.plans.maintenance import upsert_latest_salary_requests
    folder = _split_folder(spark, root)
    got = st.upsert_latest_salary_requests_stream(spark, folder, tempfile.mkdtemp(prefix="upsert-"), files_per_trigger=1)
    want = upsert_latest_salary_requests(None, Tables(spark, root).salary_requests)
    assert sorted(got.collect()) == sorted(want.collect())


def _ordered_folder(spark, root):
    """Copy the tables into folders; each request table becomes two files, the later one holding larger ids."""
    folder = tempfile.mkdtemp(prefix="ordered-")
    t = Tables(spark, root)
    for name in ("employees", "salaries", "dept_emp", "titles"):
        t.get(name).write.parquet(f"{folder}/{name}.parquet")
    cut = (t.hire_requests.select("request_id").union(t.salary_requests.select("request_id"))
           .union(t.retire_requests.select("request_id")).approxQuantile("request_id", [0.5], 0.0)[0])
    for name in ("hire_requests", "salary_requests", "retire_requests"):
        df = t.get(name)
        df.where(F.col("request_id") <= cut).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
        df.where(F.col("request_id") > cut).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def test_stream_applied_incrementally_equals_the_ordered_replay(spark, root):
    from collections import Counter
    from workline.plans.maintenance import replay_requests
    from workline.sources.publish import latest_version
    folder = _ordered_folder(spark, root)
    out = tempfile.mkdtemp(prefix="apply-inc-")
    got = st.apply_requests_stream(spark, folder, out, dt.date(2026, 1, 1), files_per_trigger=1)
    t = Tables(spark, root)
    res = replay_requests({n: t.get(n) for n in ("employees", "salaries", "dept_emp", "titles")},
                          t.hire_requests, t.salary_requests, t.retire_requests, dt.date(2026, 1, 1))
    assert sorted(got.collect()) == sorted(res["outcomes"].select("request_id", "kind", "emp_no", "error_code").collect())
    man = latest_version(spark, out)
    for name in ("salaries", "dept_emp", "titles", "employees"):
        stored = Counter(tuple(r) for r in spark.read.parquet(man["tables"][name]).collect())
        assert stored == Counter(tuple(r) for r in res[name].collect()), name
    assert spark.read.parquet(man["tables"]["rejects"]).count() == res["rejects"].count()


def test_stream_stopped_at_its_writes_resumes_like_an_unbroken_run(spark, root, monkeypatch):
    from collections import Counter
    folder = _ordered_folder(spark, root)
    names = ("result", "rejects", "employees", "salaries", "dept_emp", "titles")
    run = lambda out: st.apply_requests_stream(spark, folder, out, dt.date(2026, 1, 1), files_per_trigger=1)
    tables = lambda out: {n: Counter(map(tuple, spark.read.parquet(latest_version(spark, out)["tables"][n]).collect())) for n in names}
    stops = ["after the tables", "after publishing"]

    def stopping(new, out, version, extra):
        if int(version) != 1 or not stops:
            return publish_tables(new, out, version, extra)
        if stops.pop(0) == "after publishing":
            publish_tables(new, out, version, extra)
            raise RuntimeError("stopped")

        def stop(_paths):
            raise RuntimeError("stopped")
        return publish_tables(new, out, version, stop)

    broken, whole = tempfile.mkdtemp(prefix="apply-stopped-"), tempfile.mkdtemp(prefix="apply-whole-")
    with monkeypatch.context() as m:
        m.setattr(st, "publish_tables", stopping)
        for _ in range(2):
            with pytest.raises(StreamingQueryException):
                run(broken)
        run(broken)
    run(whole)
    assert not stops
    assert tables(broken) == tables(whole)
