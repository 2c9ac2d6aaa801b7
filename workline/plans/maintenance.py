"""Batches of hires, salary changes and departures applied to effective-dated history.

A batch must equal applying its requests one at a time in ``request_id`` order,
each seeing the effect of every earlier one.  Instead of looping over requests,
the replay works per employee with running totals:

* An employee is active while it has at least one current salary row.  Hires
  add one, accepted departures remove one, salary changes keep the count.  The
  count after each request follows the recursion ``c = max(c + delta, 0)``,
  which is a running sum minus a running minimum, so acceptance of every
  request comes from one ordered pass.
* Each accepted change or departure closes the current row that sorts first
  (latest ``from_date``, then smallest value, then smallest ``to_date``).  Rows
  starting after the run date sort before the rows a batch opens (which start
  on the run date), and rows starting earlier sort after them.  Which row a
  request closes therefore follows from its position among the pops and from a
  second running count of rows opened on the run date.  Only when two or more
  such rows are pending at once is the choice a real priority queue; those
  employees alone are replayed by a small per-employee heap.

The running passes split an employee with very many requests into ranges, so
no single task holds a large key.
"""

from __future__ import annotations

import datetime as dt
import heapq
import uuid
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.functions.dates import OPEN_END, as_of_date
from workline.operators.keys import assign_next_keys
from workline.operators.sequence import hot_keys, ordered_prefix, position_in_order
from workline.operators.temporal import close_latest_open, close_rows, current_rows
from workline.session import cut_lineage, scratch_root, stored
from workline.sources.publish import NewerVersion, is_published, publish_tables, read_published
from workline.sources.rewrite import rewritten
from workline.sources.schemas import VALUE_COLUMN
from workline.sources.tables import Tables, as_request_rows

DEFAULT_AS_OF = dt.date(2026, 1, 1)
MIN_SALARY = 30000
# Employees with more requests than this are split into ranges in the ordered passes.
HOT_REQUESTS = 50_000
# Up to so many employees are named one by one in the filters of a batch's scans.
FEW_EMPLOYEES = 1_000

HIRE_ARGS = ["birth_date", "first_name", "last_name", "gender", "dept_no", "salary", "title"]


def validate_hires(hire_requests: DataFrame, titles: DataFrame, min_salary: int = MIN_SALARY) -> DataFrame:
    """Tag hire requests with the first failing test, in order.

    NULL_ARGUMENT, then UNKNOWN_TITLE (no titles row, past or current, holds
    the title ignoring letter case; blanks count), then SALARY_BELOW_MINIMUM
    (salary rounded to a whole number, halves away from zero).
    """
    known = titles.where(F.col("title").isNotNull()).select(F.lower("title").alias("_t")).distinct()
    h = hire_requests.dropDuplicates(["request_id"])
    j = h.join(known, F.lower(h["title"]) == known["_t"], "left")
    any_null = F.lit(False)
    for c in HIRE_ARGS:
        any_null = any_null | F.col(c).isNull()
    rounded = F.round(F.col("salary"), 0).cast("bigint")
    code = (F.when(any_null, F.lit("NULL_ARGUMENT")).when(F.col("_t").isNull(), F.lit("UNKNOWN_TITLE"))
            .when(rounded < F.lit(min_salary), F.lit("SALARY_BELOW_MINIMUM")))
    return j.select(*h.columns, rounded.alias("salary_whole"), code.alias("error_code"))


def _current_of(history: DataFrame, as_of: dt.date, emps: DataFrame, name: str) -> DataFrame:
    """Distinct current rows of the listed employees, stored: a replay asks for them several times.

    The employees are picked out first, so each row of the history moves at most once.
    """
    return stored(current_rows(history, as_of).join(emps, "emp_no", "left_semi").distinct(), f"current-{name}")


def _heap_closures(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one employee's rows opened on the run date as a priority queue.

    Input rows are ``E`` (an existing row starting on the run date), ``pop`` and
    ``push`` in request order.  A pop closes the pending row with the smallest
    salary, then the earliest end.  Returns which rows were closed.
    """
    heap, out = [], []
    emp = int(pdf["emp_no"].iloc[0])
    pdf = pdf.sort_values(["request_id", "sub"])
    for r in pdf.itertuples(index=False):
        if r.typ in ("E", "push"):
            ident = ("E", int(r.e_idx)) if r.typ == "E" else ("push", int(r.request_id))
            sal = float("-inf") if pd.isna(r.salary) else float(r.salary)
            heapq.heappush(heap, (sal, int(r.to_day), ident))
        elif heap:
            _, _, ident = heapq.heappop(heap)
            out.append((emp, ident[0], ident[1]))
    return pd.DataFrame(out, columns=["emp_no", "kind", "ident"])


def _ordered_steps(ev: DataFrame, hot: DataFrame | None) -> DataFrame:
    """The three ordered passes of the replay over one employee's requests.

    With ``hot`` the passes split those employees into request ranges;
    without it each employee is windowed whole and the passes share one
    partitioning.
    """
    # Pass 1: active count before each request (running sum minus running minimum).
    a = ordered_prefix(ev, "emp_no", "request_id", {"c": F.col("d")}, ("c", F.lit(0)), hot)
    active_before = F.col("c_before") - F.least(-F.col("c0"), F.col("min_before"))
    a = a.withColumn("accepted", (F.col("kind") == "hire") | (active_before > 0)).drop("c_before", "min_before")
    pop = F.col("accepted") & F.col("kind").isin("salary", "retire")
    retired = F.col("accepted") & (F.col("kind") == "retire")

    # Pass 2: position of each pop, and of each departure, among the employee's accepted ones.
    b = ordered_prefix(a, "emp_no", "request_id", {"pops": pop.cast("int"), "rets": retired.cast("int")}, None, hot)
    b = b.withColumns({"pop": pop, "k": F.col("pops_before") + 1, "j_ret": F.col("rets_before") + 1})
    b = b.withColumn("is_h", F.col("pop") & (F.col("k") <= F.col("h0")))
    d1 = F.when(F.col("pop") & ~F.col("is_h"), -1).otherwise(0)
    d2 = F.when(F.col("accepted") & F.col("kind").isin("salary", "hire"), 1).otherwise(0)
    b = b.withColumns({"d1": d1, "d2": d2})

    # Pass 3: rows opened on the run date that are pending before each pop.
    c = ordered_prefix(b, "emp_no", "request_id", {"p": F.col("d1") + F.col("d2")}, ("p", F.col("d2")), hot)
    pending = F.col("p_before") - F.least(-F.col("e0"), F.col("min_before"))
    c = c.withColumn("pending", pending)
    c = c.withColumns({
        "is_l": F.col("pop") & ~F.col("is_h") & (F.col("pending") == 0),
        "is_p": F.col("pop") & ~F.col("is_h") & (F.col("pending") >= 1),
        "j_l": F.greatest(F.lit(0), -F.col("e0") - F.least(F.col("min_before"), F.col("p_before") + F.col("d1"))),
    })
    c = c.withColumn("multi", F.col("is_p") & (F.col("pending") >= 2))
    steps = c.select("emp_no", "request_id", "kind", "new_salary", "accepted", "pop", "k", "j_ret", "is_h", "is_l",
                     "is_p", "j_l", "d2", "multi", "e0")
    return steps


def replay_requests(tables: dict[str, DataFrame], hire: DataFrame | None, salary: DataFrame | None,
                    retire: DataFrame | None, as_of: dt.date = DEFAULT_AS_OF, min_salary: int = MIN_SALARY,
                    hot_threshold: int = HOT_REQUESTS) -> dict[str, DataFrame]:
    """Apply hire, salary-change and departure requests in one ordered replay.

    ``tables`` holds employees, salaries, dept_emp and titles.  Returns the
    per-request ``outcomes`` (request_id, kind, emp_no, salary, error_code,
    closed_from_date, rows_closed, dept_closed) and the new ``employees``,
    ``salaries``, ``dept_emp`` and ``titles`` tables.  ``changes`` has for each of
    them the rows that were closed (as they were before) and those that were added.
    Repeated deliveries of a
    request id count once.  Repeated history rows count as one row, so closing it
    closes every copy; all other stored rows are written as they are.
    """
    spark = tables["salaries"].sparkSession
    emp_t = tables["employees"]
    empty_hire = spark.createDataFrame([], "request_id bigint, submitted_at timestamp, birth_date date, "
                                           "first_name string, last_name string, gender string, dept_no string, "
                                           "salary decimal(12,2), title string")
    hire = (hire if hire is not None else empty_hire)
    salary = (salary if salary is not None else spark.createDataFrame([], "request_id bigint, emp_no bigint, salary bigint"))
    retire = (retire if retire is not None else spark.createDataFrame([], "request_id bigint, emp_no bigint"))
    salary = salary.dropDuplicates(["request_id"])
    retire = retire.dropDuplicates(["request_id"])

    # Hires: checks do not depend on other requests; keys follow request order.
    tagged = validate_hires(hire, tables["titles"], min_salary)
    tagged = stored(tagged, "checked-hires")
    accepted_h = stored(assign_next_keys(emp_t, tagged.where(F.col("error_code").isNull()), "emp_no", "request_id"), "hires")
    hires = accepted_h.unionByName(tagged.where(F.col("error_code").isNotNull())
                                   .withColumn("emp_no", F.lit(None).cast("bigint")))

    events = (accepted_h.select("emp_no", "request_id", F.lit("hire").alias("kind"), F.lit(1).alias("d"),
                                F.col("salary_whole").alias("new_salary"))
              .unionByName(salary.where(F.col("emp_no").isNotNull() & F.col("salary").isNotNull())
                           .select("emp_no", "request_id", F.lit("salary").alias("kind"), F.lit(0).alias("d"),
                                   F.col("salary").alias("new_salary")))
              .unionByName(retire.where(F.col("emp_no").isNotNull())
                           .select("emp_no", "request_id", F.lit("retire").alias("kind"), F.lit(-1).alias("d"),
                                   F.lit(None).cast("bigint").alias("new_salary"))))
    emps = events.select("emp_no").distinct()
    hot = hot_keys(events, "emp_no", hot_threshold)

    cur = _current_of(tables["salaries"], as_of, emps, "salaries")
    stats = cur.groupBy("emp_no").agg(
        F.count(F.lit(1)).alias("c0"),
        F.sum((F.col("from_date") > F.lit(as_of)).cast("int")).alias("h0"),
        F.sum((F.col("from_date") == F.lit(as_of)).cast("int")).alias("e0"))
    ev = events.join(stats, "emp_no", "left").fillna(0, ["c0", "h0", "e0"])

    hot = cut_lineage(hot)
    if hot.isEmpty():
        steps = _ordered_steps(ev, None)
    else:
        cold = ev.join(F.broadcast(hot), "emp_no", "left_anti")
        warm = ev.join(F.broadcast(hot), "emp_no", "left_semi")
        steps = _ordered_steps(cold, None).unionByName(_ordered_steps(warm, hot))
    steps = stored(steps, "steps")
    flagged = steps.groupBy("emp_no").agg(F.max(F.col("multi").cast("int")).alias("_f")).where(F.col("_f") == 1) \
        .select("emp_no")

    # Which initial salary row each H or L pop closes.
    pop_emps = steps.where(F.col("pop")).select("emp_no").distinct()
    ranked = cur.join(pop_emps, "emp_no", "left_semi").select(
        "emp_no", "salary", "from_date", "to_date",
        F.when(F.col("from_date") > F.lit(as_of), "H").when(F.col("from_date") == F.lit(as_of), "E")
        .otherwise("L").alias("cls"))
    ranked = position_in_order(ranked, ["emp_no", "cls"], "from_date",
                               [F.col("salary").asc_nulls_first(), F.col("to_date").asc()])
    targets = (steps.where(F.col("is_h") | F.col("is_l"))
               .select("emp_no", "request_id", F.when(F.col("is_h"), "H").otherwise("L").alias("cls"),
                       F.when(F.col("is_h"), F.col("k")).otherwise(F.col("j_l")).alias("pos")))
    hit = stored(targets.join(ranked, ["emp_no", "cls", "pos"]), "closed-salaries")

    # Rows opened on the run date: closed when a later pop takes them.
    last_p = steps.where(F.col("is_p")).groupBy("emp_no").agg(F.max("request_id").alias("_lastp"))
    pushes = steps.where(F.col("d2") == 1).select("emp_no", "request_id", "new_salary")
    simple_push = (pushes.join(flagged, "emp_no", "left_anti").join(last_p, "emp_no", "left")
                   .withColumn("closed", F.coalesce(F.col("request_id") < F.col("_lastp"), F.lit(False))))
    e_rows = ranked.where(F.col("cls") == "E")
    simple_e = (e_rows.join(flagged, "emp_no", "left_anti").join(last_p, "emp_no", "left")
                .withColumn("closed", F.col("_lastp").isNotNull()))

    # Employees with two or more pending run-date rows: exact per-employee priority queue.
    heap_in = (e_rows.join(flagged, "emp_no", "left_semi")
               .select("emp_no", F.lit(-1).cast("long").alias("request_id"), F.lit(0).alias("sub"),
                       F.lit("E").alias("typ"), "salary", F.datediff("to_date", F.lit(dt.date(1970, 1, 1))).alias("to_day"),
                       F.col("pos").alias("e_idx"))
               .unionByName(steps.join(flagged, "emp_no", "left_semi").where(F.col("is_p"))
                            .select("emp_no", "request_id", F.lit(0).alias("sub"), F.lit("pop").alias("typ"),
                                    F.lit(None).cast("bigint").alias("salary"), F.lit(0).alias("to_day"),
                                    F.lit(0).alias("e_idx")))
               .unionByName(steps.join(flagged, "emp_no", "left_semi").where(F.col("d2") == 1)
                            .select("emp_no", "request_id", F.lit(1).alias("sub"), F.lit("push").alias("typ"),
                                    F.col("new_salary").alias("salary"),
                                    F.lit((OPEN_END - dt.date(1970, 1, 1)).days).alias("to_day"),
                                    F.lit(0).alias("e_idx"))))
    heap_out = heap_in.groupBy("emp_no").applyInPandas(_heap_closures, "emp_no long, kind string, ident long")
    heap_push = (pushes.join(flagged, "emp_no", "left_semi")
                 .join(heap_out.where(F.col("kind") == "push").select("emp_no", F.col("ident").alias("request_id"),
                                                                       F.lit(True).alias("_c")),
                       ["emp_no", "request_id"], "left")
                 .withColumn("closed", F.coalesce("_c", F.lit(False))))
    heap_e = (e_rows.join(flagged, "emp_no", "left_semi")
              .join(heap_out.where(F.col("kind") == "E").select("emp_no", F.col("ident").cast("int").alias("pos"),
                                                                  F.lit(True).alias("_c")), ["emp_no", "pos"], "left")
              .withColumn("closed", F.coalesce("_c", F.lit(False))))

    closed_initial = (hit.select("emp_no", "salary", "from_date", "to_date")
                      .unionByName(simple_e.where("closed").select("emp_no", "salary", "from_date", "to_date"))
                      .unionByName(heap_e.where("closed").select("emp_no", "salary", "from_date", "to_date")))
    opened = simple_push.select("emp_no", "request_id", "new_salary", "closed").unionByName(
        heap_push.select("emp_no", "request_id", "new_salary", "closed"))
    added_sal = opened.select(
        "emp_no", F.col("new_salary").alias("salary"), F.lit(as_of).alias("from_date"),
        F.when(F.col("closed"), F.lit(as_of)).otherwise(F.lit(OPEN_END)).alias("to_date"))

    # Departments and titles: the j-th accepted departure closes the j-th row in closing order.
    ret_steps = steps.where(F.col("accepted") & (F.col("kind") == "retire")).select("emp_no", "request_id", "j_ret")
    ret_emps = ret_steps.select("emp_no").distinct()
    hired = accepted_h.select("emp_no", "dept_no", "title")

    def close_side(name: str, value_col: str):
        extra = (hired.join(ret_emps, "emp_no", "left_semi")
                 .select("emp_no", value_col, F.lit(as_of).alias("from_date"), F.lit(OPEN_END).alias("to_date"),
                         F.lit(True).alias("_new")))
        now = _current_of(tables[name], as_of, ret_emps, name).select("emp_no", value_col, "from_date", "to_date", F.lit(False).alias("_new"))
        ranked = position_in_order(now.unionByName(extra), ["emp_no"], "from_date",
                                   [F.col(value_col).asc_nulls_first(), F.col("to_date").asc()], "j_ret")
        return stored(ret_steps.join(ranked, ["emp_no", "j_ret"]), f"closed-{name}")

    dep_hits = close_side("dept_emp", "dept_no")
    tit_hits = close_side("titles", "title")

    def side_changes(value_col: str, hits: DataFrame) -> tuple[DataFrame, DataFrame]:
        closed_new = hits.where(F.col("_new")).select("emp_no", F.lit(True).alias("_cn"))
        added = (hired.select("emp_no", value_col).join(closed_new, "emp_no", "left")
                 .select("emp_no", value_col, F.lit(as_of).alias("from_date"),
                         F.when(F.col("_cn"), F.lit(as_of)).otherwise(F.lit(OPEN_END)).alias("to_date")))
        return hits.where(~F.col("_new")).select("emp_no", value_col, "from_date", "to_date"), added

    changes = {"employees": (None, accepted_h.select(
                   "emp_no", "birth_date", "first_name", "last_name", "gender", F.lit(as_of).alias("hire_date"))),
               "salaries": (closed_initial, added_sal),
               "dept_emp": side_changes("dept_no", dep_hits),
               "titles": side_changes("title", tit_hits)}

    # Per-request outcomes.
    closed_from = (hit.select("emp_no", "request_id", F.col("from_date").alias("closed_from_date"))
                   .unionByName(steps.where(F.col("is_p")).select("emp_no", "request_id",
                                                                 F.lit(as_of).alias("closed_from_date"))))
    dep_flag = dep_hits.select("request_id", F.lit(1).alias("_dc"), F.col("dept_no").alias("dept_closed"))
    tit_flag = tit_hits.select("request_id", F.lit(1).alias("_tc"))
    ev_out = (steps.select("request_id", "emp_no", "kind", "accepted")
              .join(closed_from.select("request_id", "closed_from_date"), "request_id", "left")
              .join(dep_flag, "request_id", "left").join(tit_flag, "request_id", "left"))
    ev_out = ev_out.select(
        "request_id", "emp_no", "kind",
        F.when(~F.col("accepted"), F.lit("EMPLOYEE_NOT_ACTIVE")).alias("error_code"),
        "closed_from_date",
        F.when(F.col("kind") == "retire", F.when(F.col("accepted"), 1 + F.coalesce("_dc", F.lit(0))
                                                   + F.coalesce("_tc", F.lit(0))).otherwise(0)).alias("rows_closed"),
        "dept_closed")
    sal_out = salary.select("request_id", "salary")
    outcomes = (ev_out.where(F.col("kind") != "hire")
                .unionByName(salary.where(F.col("emp_no").isNull() | F.col("salary").isNull()).select(
                    "request_id", "emp_no", F.lit("salary").alias("kind"), F.lit("NULL_ARGUMENT").alias("error_code"),
                    F.lit(None).cast("date").alias("closed_from_date"), F.lit(None).cast("int").alias("rows_closed"),
                    F.lit(None).cast("string").alias("dept_closed")))
                .unionByName(retire.where(F.col("emp_no").isNull()).select(
                    "request_id", "emp_no", F.lit("retire").alias("kind"), F.lit("NULL_ARGUMENT").alias("error_code"),
                    F.lit(None).cast("date").alias("closed_from_date"), F.lit(0).alias("rows_closed"),
                    F.lit(None).cast("string").alias("dept_closed")))
                .join(sal_out, "request_id", "left")
                .unionByName(hires.select("request_id", "emp_no", F.lit("hire").alias("kind"), "error_code",
                                          F.lit(None).cast("date").alias("closed_from_date"),
                                          F.lit(None).cast("int").alias("rows_closed"),
                                          F.col("dept_no").alias("dept_closed"),
                                          F.col("salary_whole").alias("salary"))))
    outcomes = stored(outcomes, "outcomes")
    requests = (as_request_rows(hire.dropDuplicates(["request_id"]), "hire")
                .unionByName(as_request_rows(salary, "salary")).unionByName(as_request_rows(retire, "retire")))
    rejects = requests.join(outcomes.where(F.col("error_code").isNotNull()).select("request_id", "error_code"),
                            "request_id")
    after = {name: (tables[name] if closed is None else close_rows(tables[name], closed, as_of, VALUE_COLUMN[name]))
             .unionByName(added) for name, (closed, added) in changes.items()}
    return {"outcomes": outcomes, "rejects": rejects, "changes": changes} | after


class RefusedRequests(ValueError):
    """A strict batch held requests that fail their checks; nothing was published."""


def _rows_of_named(tables: dict[str, DataFrame], *requests: DataFrame | None) -> dict[str, DataFrame]:
    """``tables`` narrowed to the employees that requests name, if these are few; scans then skip most row groups."""
    named = reduce(DataFrame.unionAll, [r.select("emp_no") for r in requests if r is not None])
    ids = [r.emp_no for r in named.where("emp_no is not null").distinct().limit(FEW_EMPLOYEES + 1).collect()]
    return tables if len(ids) > FEW_EMPLOYEES else {name: t.where(F.col("emp_no").isin(ids)) for name, t in tables.items()}


def apply_batch(tables: dict[str, DataFrame], hire: DataFrame | None, salary: DataFrame | None,
                retire: DataFrame | None, out_root: str, batch_id: str, as_of: dt.date = DEFAULT_AS_OF,
                changed: tuple[str, ...] = ("employees", "salaries", "dept_emp", "titles"), whole_files: bool = False,
                strict: bool = False, base: str | None = None) -> DataFrame:
    """Replay a batch and publish the changed tables, outcomes and rejects as one version.

    ``batch_id`` names the version: rerunning a batch that was already
    published applies nothing and returns the stored outcomes.

    With ``whole_files`` the tables must read Parquet files without filters; only
    files with changed rows are then written anew, and the new version shares
    the others.  With ``strict`` a request that fails its checks raises
    ``RefusedRequests`` before anything is published.  ``base`` is passed on to
    ``publish_tables``.
    """
    spark = tables["salaries"].sparkSession
    if is_published(spark, out_root, batch_id):
        if base is not None:
            raise NewerVersion(f"{out_root} already has version {batch_id}")
        return read_published(spark, out_root, "outcomes", batch_id)
    source = _rows_of_named(tables, salary, retire) if whole_files and hire is None else tables
    res = replay_requests(source, hire, salary, retire, as_of)
    if strict:
        codes = res["outcomes"].where("error_code is not null").groupBy("error_code").count().orderBy("error_code").collect()
        if codes:
            raise RefusedRequests(", ".join(f"{r['count']} {r.error_code}" for r in codes))
    out = {name: rewritten(tables[name], *res["changes"][name], as_of, VALUE_COLUMN.get(name), source[name]) if whole_files else res[name]
           for name in changed}
    out["outcomes"] = res["outcomes"]
    out["rejects"] = res["rejects"]
    paths = publish_tables(out, out_root, batch_id, spark=spark, base=base)
    return spark.read.parquet(paths["outcomes"])


def _hr(t: Tables) -> dict[str, DataFrame]:
    return {n: t.get(n) for n in ("employees", "salaries", "dept_emp", "titles")}


# These four take the options of ``apply_batch``.
def hire_employees(tables, hire_requests, out_root, batch_id, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    """Apply a batch of new-hire requests; returns request_id, emp_no, error_code."""
    o = apply_batch(tables, hire_requests, None, None, out_root, batch_id, as_of, **options)
    return o.select("request_id", "emp_no", "error_code")


def change_salaries(tables, salary_requests, out_root, batch_id, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    """Apply a batch of salary changes; returns the closed row's start for accepted requests."""
    o = apply_batch(tables, None, salary_requests, None, out_root, batch_id, as_of, changed=("salaries",), **options)
    return o.select("request_id", "emp_no", "salary", "error_code", "closed_from_date")


def retire_employees(tables, retire_requests, out_root, batch_id, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    """Apply a batch of departures; returns how many history rows each closed."""
    o = apply_batch(tables, None, None, retire_requests, out_root, batch_id, as_of,
                    changed=("salaries", "dept_emp", "titles"), **options)
    return o.select("request_id", "emp_no", "error_code", F.col("rows_closed").cast("int").alias("rows_closed"))


def replay_mixed_requests(tables, hire, salary, retire, out_root, batch_id, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    """Apply all three kinds together in request_id order."""
    o = apply_batch(tables, hire, salary, retire, out_root, batch_id, as_of, **options)
    return o.select("request_id", "kind", "emp_no", "error_code")


def rejected_requests_summary(outcomes: DataFrame) -> DataFrame:
    """Accepted and rejected requests by kind and reason."""
    return outcomes.groupBy("kind", F.coalesce(F.col("error_code"), F.lit("ACCEPTED")).alias("outcome")).agg(
        F.countDistinct("request_id").alias("requests"))


def headcount_after_requests(outcomes: DataFrame, new_dept_emp: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current headcount per department after a replay, with the hires and departures it saw."""
    cur = current_rows(new_dept_emp, as_of).where(F.col("dept_no").isNotNull())
    hc = cur.groupBy("dept_no").agg(F.countDistinct("emp_no").alias("headcount"))
    ok = outcomes.where(F.col("error_code").isNull() & F.col("dept_closed").isNotNull())
    hires = ok.where(F.col("kind") == "hire").groupBy(F.col("dept_closed").alias("dept_no")).agg(
        F.count(F.lit(1)).alias("hires"))
    deps = ok.where(F.col("kind") == "retire").groupBy(F.col("dept_closed").alias("dept_no")).agg(
        F.count(F.lit(1)).alias("departures"))
    return (hc.join(hires, "dept_no", "left").join(deps, "dept_no", "left")
            .select("dept_no", "headcount", F.coalesce("hires", F.lit(0)).cast("bigint").alias("hires"),
                    F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures")))


def close_latest_open_rows(salaries: DataFrame, keys: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Close, for each listed employee, the current salary row that started last."""
    k = keys.where(F.col("emp_no").isNotNull()).select("emp_no").distinct()
    return close_latest_open(salaries.distinct(), k, as_of, "salary")


def upsert_latest_salary_requests(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of salary requests into the table of each employee's latest requested salary.

    The merge is order-free: the larger request id wins and request counts add
    up over distinct request ids, so batches may arrive in any order.
    """
    b = batch.where(F.col("emp_no").isNotNull() & F.col("salary").isNotNull()).dropDuplicates(["request_id"])
    inc = b.groupBy("emp_no").agg(
        F.max(F.struct("request_id", "salary", "submitted_at")).alias("_last"),
        F.count(F.lit(1)).alias("requests"))
    inc = inc.select("emp_no", F.col("_last.salary").alias("salary"), F.col("_last.request_id").alias("last_request_id"),
                     F.col("_last.submitted_at").alias("submitted_at"), "requests")
    if target is None:
        return inc
    both = target.unionByName(inc)
    return both.groupBy("emp_no").agg(
        F.max(F.struct("last_request_id", "salary", "submitted_at")).alias("_last"),
        F.sum("requests").alias("requests")).select(
        "emp_no", F.col("_last.salary").alias("salary"), F.col("_last.last_request_id").alias("last_request_id"),
        F.col("_last.submitted_at").alias("submitted_at"), F.col("requests").cast("bigint").alias("requests"))


# ---- jobs over a folder of tables -------------------------------------------------------------


def new_batch_id() -> str:
    """A version name that sorts after those made earlier."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _out(spark: SparkSession, name: str) -> str:
    return f"{scratch_root(spark)}/{name}"


def hire_employees_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out_root: str | None = None,
                       batch_id: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return hire_employees(_hr(t), t.hire_requests, out_root or _out(spark, "hire_employees"),
                          batch_id or new_batch_id(), as_of_date(as_of), whole_files=True)


def change_salaries_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out_root: str | None = None,
                        batch_id: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return change_salaries(_hr(t), t.salary_requests, out_root or _out(spark, "change_salaries"),
                           batch_id or new_batch_id(), as_of_date(as_of), whole_files=True)


def retire_employees_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out_root: str | None = None,
                         batch_id: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return retire_employees(_hr(t), t.retire_requests, out_root or _out(spark, "retire_employees"),
                            batch_id or new_batch_id(), as_of_date(as_of), whole_files=True)


def replay_mixed_requests_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out_root: str | None = None,
                              batch_id: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return replay_mixed_requests(_hr(t), t.hire_requests, t.salary_requests, t.retire_requests,
                                 out_root or _out(spark, "replay_mixed_requests"), batch_id or new_batch_id(),
                                 as_of_date(as_of), whole_files=True)


def rejected_requests_summary_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    after = replay_requests(_hr(t), t.hire_requests, t.salary_requests, t.retire_requests, as_of_date(as_of))
    return rejected_requests_summary(after["outcomes"])


def headcount_after_requests_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    after = replay_requests(_hr(t), t.hire_requests, t.salary_requests, t.retire_requests, as_of_date(as_of))
    return headcount_after_requests(after["outcomes"], after["dept_emp"], as_of_date(as_of))


def close_latest_open_rows_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return close_latest_open_rows(t.salaries, t.retire_requests, as_of_date(as_of))


def upsert_latest_salary_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert_latest_salary_requests(None, Tables(spark, root).salary_requests)
