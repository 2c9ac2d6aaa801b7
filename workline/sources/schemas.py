"""Declared schemas of the workforce, course and request tables.

Files are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType, TimestampType,
)

_DDL = {
    "employees": "emp_no BIGINT, birth_date DATE, first_name STRING, last_name STRING, "
                 "gender STRING, hire_date DATE",
    "salaries": "emp_no BIGINT, salary BIGINT, from_date DATE, to_date DATE",
    "dept_emp": "emp_no BIGINT, dept_no STRING, from_date DATE, to_date DATE",
    "titles": "emp_no BIGINT, title STRING, from_date DATE, to_date DATE",
    "dept_manager": "emp_no BIGINT, dept_no STRING, from_date DATE, to_date DATE",
    "students": "student_no BIGINT, teacher_no BIGINT, course_no BIGINT, student_name STRING, "
                "email STRING, birth_date DATE",
    "teachers": "teacher_no BIGINT, teacher_name STRING, phone_no BIGINT",
    "courses": "course_no BIGINT, course_name STRING, start_date DATE, end_date DATE",
    "hire_requests": "request_id BIGINT, submitted_at TIMESTAMP, birth_date DATE, first_name STRING, "
                     "last_name STRING, gender STRING, dept_no STRING, salary DECIMAL(12,2), title STRING",
    "salary_requests": "request_id BIGINT, submitted_at TIMESTAMP, emp_no BIGINT, salary BIGINT",
    "retire_requests": "request_id BIGINT, submitted_at TIMESTAMP, emp_no BIGINT",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_totalprice DOUBLE, o_orderdate TIMESTAMP_NTZ",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_mktsegment STRING",
}

_SIMPLE: dict[str, DataType] = {
    "BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "DATE": DateType(),
    "TIMESTAMP": TimestampType(), "TIMESTAMP_NTZ": TimestampNTZType(), "DOUBLE": DoubleType(),
    "BOOLEAN": BooleanType(),
}


def _parse(ddl: str) -> StructType:
    """Build a StructType from ``name TYPE, ...`` without needing a running session."""
    fields = []
    for name, typ in re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", ddl):
        m = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", typ)
        fields.append(StructField(name, DecimalType(int(m[1]), int(m[2])) if m else _SIMPLE[typ], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {name: _parse(ddl) for name, ddl in _DDL.items()}

HISTORY_TABLES = ("salaries", "dept_emp", "titles", "dept_manager")

# The value column of each history table.
VALUE_COLUMN = {"salaries": "salary", "dept_emp": "dept_no", "titles": "title", "dept_manager": "dept_no"}

REQUEST_KIND = {"hire_requests": "hire", "salary_requests": "salary", "retire_requests": "retire"}


def schema_of(name: str) -> StructType:
    return SCHEMAS[name]
