"""One history out of several that overlap and disagree."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One history row as the sweep reads it: days since 1970, the history it comes from, and its value as a number or a text.
ROW = ["emp_no", "start", "end", "history", "number", "text"]
PERIODS = "emp_no long, from_date date, to_date date, salary long, dept_no string, title string"


def periods(rows: list[tuple]) -> Iterator[tuple]:
    """``start, end, salary, dept_no, title`` of one employee, for ``start, end, history, value`` rows ordered by start.

    Histories are numbered: 0 salaries, 1 departments, 2 titles.  Each keeps its valid rows in a
    heap with the latest start on top; a row that has ended is dropped once it comes to the top.
    """
    valid = paid, placed, titled = [], [], []
    days = sorted({row[0] for row in rows} | {row[1] for row in rows})
    at, count, since, shown = 0, len(rows), None, None
    for day in days:
        while at < count and rows[at][0] == day:
            start, end, history, value = rows[at]
            heapq.heappush(valid[history], (-start, value is None, 0 if value is None else value, end, value))
            at += 1
        for heap in valid:
            while heap and heap[0][3] <= day:
                heapq.heappop(heap)
        now = (paid[0][4], placed[0][4] if placed else None, titled[0][4] if titled else None) if paid else None
        if now != shown:
            if shown is not None:
                yield since, day, *shown
            since, shown = day, now


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.string()]
    names = ["emp_no", "from_date", "to_date", "salary", "dept_no", "title"]

    def pack(out: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * len(kinds), kinds)]
        return pa.RecordBatch.from_arrays([c.cast(pa.date32()) if 0 < k < 3 else c for k, c in enumerate(columns)], names)

    emp, rows = None, []
    for batch in batches:
        out: list[tuple] = []
        # Much faster than to_pylist; whole numbers stay whole beside missing ones.
        columns = (batch.column(c).to_pandas(integer_object_nulls=True).tolist() for c in ROW)
        for emp_no, start, end, history, number, text in zip(*columns):
            if emp_no != emp:
                out += [(emp, *p) for p in periods(rows)]
                emp, rows = emp_no, []
            rows.append((start, end, history, text if history else number))
        yield pack(out)
    yield pack([(emp, *p) for p in periods(rows)])


def employee_timeline(salaries: DataFrame, dept_emp: DataFrame, titles: DataFrame) -> DataFrame:
    """``emp_no, from_date, to_date, salary, dept_no, title``: the longest periods in which all three stay the same.

    On each day the valid row that started last counts, of several the smallest value.
    Days without a valid salary row are left out; rows without an end are never valid.

    Rows with equal dates are combined first, spread over all tasks however many one
    employee has.  What then meets in one task is at most a row for each pair of dates.
    """
    def side(history: DataFrame, number: int, value: str) -> DataFrame:
        day = lambda c: F.unix_date(c)
        least = F.min(value)
        return (history.where("from_date < to_date").groupBy("emp_no", "from_date", "to_date")
                .agg((F.lit(None).cast("long") if number else least).alias("number"), (least if number else F.lit(None).cast("string")).alias("text"))
                .select("emp_no", day("from_date").alias("start"), day("to_date").alias("end"), F.lit(number).alias("history"), "number", "text"))

    rows = side(salaries, 0, "salary").unionAll(side(dept_emp, 1, "dept_no")).unionAll(side(titles, 2, "title"))
    return rows.repartition("emp_no").sortWithinPartitions("emp_no", "start").mapInArrow(_swept, PERIODS)
