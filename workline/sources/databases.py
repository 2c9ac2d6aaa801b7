"""The workforce and course tables as named tables of two databases in Spark's catalog."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.session import scratch_root
from workline.sources.tables import read_table

DATABASES = {"employees": ("employees", "salaries", "dept_emp", "titles", "dept_manager"),
             "courses": ("students", "teachers", "courses")}
#: Table property that names the folder a table was filled from.
SOURCE = "workline.source"


def _source(spark: SparkSession, name: str) -> str | None:
    facts = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return facts.get(SOURCE)


def set_up_databases(spark: SparkSession, root: str, buckets: int | None = None) -> list[str]:
    """Create both databases and those of their tables that are absent, filled from ``root``; returns the created names.

    A table that was filled from another folder is registered anew; its files stay.  Each
    table is registered only once it is written in full, in a folder of its own, so a stopped
    set-up can be repeated.

    With ``buckets``, tables with an ``emp_no`` are laid out together by it: joins between
    them then need no shuffle.  An employee with a large part of all rows makes one bucket
    as large, which is why this is off by default.
    """
    created = []
    for database, tables in DATABASES.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for table in tables:
            name = f"{database}.{table}"
            if spark.catalog.tableExists(name):
                if _source(spark, name) in (None, root):
                    continue
                spark.sql(f"DROP TABLE {name}")  # an external table: only the name goes
            rows = read_table(spark, root, table)
            if buckets and "emp_no" in rows.columns:
                writer = rows.repartition(buckets, "emp_no").write.bucketBy(buckets, "emp_no").sortBy("emp_no")
            else:
                writer = rows.write
            writer.format("parquet").option("path", f"{scratch_root(spark)}/databases/{name}-{uuid.uuid4().hex}").mode("ignore").saveAsTable(name)
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{SOURCE}' = '{root}')")
            created.append(name)
    return created


def described_tables(spark: SparkSession) -> DataFrame:
    """One row per column of the named tables: its place, the rows of the table, and those where it is filled."""
    def described(database: str, table: str) -> DataFrame:
        rows = spark.table(f"{database}.{table}")
        counts = rows.agg(F.count("*").alias("rows"), F.array(*(
            F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("position"), F.count(c).alias("filled")) for k, c in enumerate(rows.columns, 1))).alias("columns"))
        return counts.select(F.lit(database).alias("database_name"), F.lit(table).alias("table_name"), "rows", F.inline("columns")).select(
            "database_name", "table_name", "column_name", "position", "rows", "filled")

    return reduce(DataFrame.unionAll, [described(database, table) for database, tables in DATABASES.items() for table in tables])


def named_databases_job(spark: SparkSession, root: str) -> DataFrame:
    """Set up both databases, twice, and describe the columns of their tables."""
    set_up_databases(spark, root)
    set_up_databases(spark, root)  # finds every table and changes nothing
    return described_tables(spark)
