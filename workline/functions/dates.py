"""Dates of effective-dated history.

A history row is valid on the half-open interval ``[from_date, to_date)``.  An
open row ends on the fixed date 9999-01-01 rather than on NULL.  "Current"
means ``to_date`` strictly after the reporting date; ``from_date`` is not
tested, so a row that starts later is current too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The end date that marks an interval as still open.
OPEN_END = dt.date(9999, 1, 1)


def as_of_date(value: str | dt.date | None = None) -> dt.date:
    """Pin the reporting date once per job; ``None`` means today."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def is_current(as_of: dt.date, to_col: str = "to_date") -> Column:
    """Row ends after the reporting date; a NULL end is never current."""
    return F.col(to_col) > F.lit(as_of)


def valid_on(day: Column | dt.date, from_col: str = "from_date", to_col: str = "to_date") -> Column:
    """Row's half-open interval contains ``day``."""
    d = day if isinstance(day, Column) else F.lit(day)
    return (F.col(from_col) <= d) & (d < F.col(to_col))


def year_of(c: str | Column) -> Column:
    return F.year(c)


def days_between(end: str | Column, start: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when reversed)."""
    return F.datediff(end if isinstance(end, Column) else F.col(end),
                      start if isinstance(start, Column) else F.col(start))


def birth_range(date_col: str | Column) -> Column:
    """Name of the birth-year range a date falls in.

    Ranges of the student table: p2000 (2000 and earlier), p2001 .. p2010 (one
    year each) and pother (2011 on).  NULL dates give NULL.
    """
    y = F.year(date_col)
    return (F.when(y.isNull(), F.lit(None).cast("string"))
            .when(y <= 2000, F.lit("p2000"))
            .when(y <= 2010, F.concat(F.lit("p"), y.cast("string")))
            .otherwise(F.lit("pother")))


def birth_range_bounds(name: str) -> tuple[dt.date | None, dt.date | None]:
    """Half-open date bounds ``[lo, hi)`` of a birth-year range name."""
    if name == "p2000":
        return None, dt.date(2001, 1, 1)
    if name == "pother":
        return dt.date(2011, 1, 1), None
    y = int(name[1:])
    return dt.date(y, 1, 1), dt.date(y + 1, 1, 1)


def birth_range_of(day: dt.date) -> str:
    """Driver-side twin of :func:`birth_range` for one literal date."""
    if day.year <= 2000:
        return "p2000"
    if day.year <= 2010:
        return f"p{day.year}"
    return "pother"
