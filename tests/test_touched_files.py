"""Changes that rewrite only the files they touch, and runs that start from the same version."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from workline.plans import runs
from workline.plans.maintenance import RefusedRequests, apply_batch, replay_requests
from workline.sources.publish import NewerVersion, latest_version, publish_tables, read_published
from workline.sources.rewrite import _plain, rewritten
from workline.sources.tables import Tables

AS_OF = dt.date(2026, 1, 1)
HISTORIES = ("salaries", "dept_emp", "titles")


def bag(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def files(spark, store, name, version=None) -> set:
    return {_plain(f) for f in read_published(spark, store, name, version).inputFiles()}


@pytest.fixture(scope="module")
def t(spark, root):
    return Tables(spark, root)


def test_one_employee_changes_few_files(spark, root, t, tmp_path):
    store = f"{tmp_path}/a store=1"
    runs.publish_for_changes({name: t.get(name) for name in HISTORIES}, store, "0000000001", rows_per_file=300)
    before = {name: files(spark, store, name) for name in HISTORIES}
    assert len(before["salaries"]) > 10
    found = bag(runs.change_one_employee_job(spark, root, store=store))
    emp = 10016
    # The same two calls on the whole tables.
    tables = {name: t.get(name) for name in (*HISTORIES, "employees")}
    change = spark.createDataFrame([(1, emp, 3000)], "request_id bigint, emp_no bigint, salary bigint")
    middle = replay_requests(tables, None, change, None, AS_OF)
    after = replay_requests({n: middle[n] for n in tables}, None, None, change.drop("salary"), AS_OF)
    assert ("salaries", AS_OF, AS_OF, "3000") in found
    for name in HISTORIES:
        assert bag(read_published(spark, store, name)) == bag(after[name]), name
        assert len(before[name] - files(spark, store, name)) <= 2, name
    assert found == bag(runs.employee_rows(after, emp))
    newest = latest_version(spark, store)["version"]
    assert newest == "0000000003"
    assert not runs.change_and_retire(spark, store, emp, 5000)  # already left
    assert latest_version(spark, store)["version"] == newest


def test_hires_only_add_files(spark, t, tmp_path):
    tables = {name: t.get(name) for name in runs.WORKFORCE}
    apply_batch(tables, t.hire_requests, None, None, f"{tmp_path}/s", "1", AS_OF, whole_files=True)
    expected = replay_requests(tables, t.hire_requests, None, None, AS_OF)
    for name, df in tables.items():
        assert {_plain(f) for f in df.inputFiles()} < files(spark, f"{tmp_path}/s", name)
        assert bag(read_published(spark, f"{tmp_path}/s", name)) == bag(expected[name]), name


def test_strict_batches_publish_nothing(spark, t, tmp_path):
    tables = {name: t.get(name) for name in runs.WORKFORCE}
    with pytest.raises(RefusedRequests, match="UNKNOWN_TITLE"):
        apply_batch(tables, t.hire_requests, None, None, f"{tmp_path}/s", "1", AS_OF, whole_files=True, strict=True)
    assert latest_version(spark, f"{tmp_path}/s") is None


def test_competing_runs_equal_runs_in_turn(spark, root, t):
    rows = runs.competing_request_runs_job(spark, root).orderBy("month", "round").collect()
    assert [(r.month.month, r["round"], r.base_version, r.published_version) for r in rows] == [
        (1, 1, 1, 2), (2, 1, 1, None), (2, 2, 2, 3), (3, 1, 1, None), (3, 2, 2, None), (3, 3, 3, 4)]
    tables = {name: t.get(name) for name in runs.WORKFORCE}
    for r in (r for r in rows if r.published_version):
        batch = [q.where(F.trunc("submitted_at", "month") == F.lit(r.month)) for q in (t.hire_requests, t.salary_requests, t.retire_requests)]
        after = replay_requests(tables, *batch, AS_OF)
        ok = after["outcomes"].where("error_code is null").collect()
        hired = [o.emp_no for o in ok if o.kind == "hire"]
        assert (r.accepted, r.first_emp_no, r.last_emp_no) == (len(ok), min(hired), max(hired))
        tables = {name: after[name] for name in tables}


def test_a_writer_of_an_old_version_is_refused(spark, tmp_path):
    store, rows = str(tmp_path), spark.range(3)
    publish_tables({"a": rows, "b": rows}, store, "1")
    publish_tables({"a": rows.union(rows)}, store, "2", base="1")
    for version in ("2", "3"):
        with pytest.raises(NewerVersion):
            publish_tables({"a": rows}, store, version, base="1")
    assert read_published(spark, store, "a").count() == 6 and read_published(spark, store, "b").count() == 3


def test_files_are_not_searched_if_no_row_was_closed(spark, t, tmp_path):
    t.salaries.repartition(2).write.parquet(f"{tmp_path}/given")
    table = spark.read.schema(t.salaries.schema).parquet(f"{tmp_path}/given")
    none = spark.createDataFrame([], table.schema)
    # Rows that come from no file cannot be searched for one.
    write = rewritten(table, none, table.limit(1), AS_OF, "salary", where=none)
    assert write(f"{tmp_path}/new") == [*sorted(map(_plain, table.inputFiles())), f"{tmp_path}/new"]
