"""Current-salary lookup as SQL functions.

``register_current_salary`` defines two temporary SQL functions over a salary
table registered as a view: ``<name>(emp_no)`` returns the single current
salary or NULL, and ``<name>_error(emp_no)`` returns 'MULTIPLE_CURRENT_ROWS'
when an employee has more than one current row.  Both bodies are aggregate
scalar subqueries, which Spark decorrelates into one grouped join when applied
to a column, and ``CREATE OR REPLACE`` makes registering again harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def register_current_salary(spark: SparkSession, salaries: DataFrame, as_of: dt.date,
                            name: str = "current_salary", view: str = "current_salary_rows") -> None:
    salaries.where(salaries["to_date"] > as_of).distinct().createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(p_emp BIGINT) RETURNS BIGINT RETURN
        CASE WHEN (SELECT count(1) FROM {view} s WHERE s.emp_no = p_emp) = 1
             THEN (SELECT max(s.salary) FROM {view} s WHERE s.emp_no = p_emp) END""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}_error(p_emp BIGINT) RETURNS STRING RETURN
        CASE WHEN (SELECT count(1) FROM {view} s WHERE s.emp_no = p_emp) > 1
             THEN 'MULTIPLE_CURRENT_ROWS' END""")
