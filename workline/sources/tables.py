"""Reading tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the table's declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


@dataclass
class Tables:
    """Lazy access to the tables of one folder; each table is scanned on use."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


# Columns common to the three request kinds, so they can be handled as one table.
REQUEST_COLUMNS = ["request_id", "submitted_at", "kind", "emp_no", "salary", "birth_date", "first_name", "last_name",
                   "gender", "dept_no", "hire_salary", "title"]


def as_request_rows(df: DataFrame, kind: str) -> DataFrame:
    """Project one request table (``hire``, ``salary`` or ``retire``) onto the common request columns."""
    cols = set(df.columns)
    pick = lambda c, t: (F.col(c) if c in cols else F.lit(None)).cast(t).alias(c)
    return df.select(
        pick("request_id", "bigint"), pick("submitted_at", "timestamp"), F.lit(kind).alias("kind"),
        pick("emp_no", "bigint"),
        (pick("salary", "bigint") if kind == "salary" else F.lit(None).cast("bigint")).alias("salary"),
        pick("birth_date", "date"), pick("first_name", "string"), pick("last_name", "string"),
        pick("gender", "string"), pick("dept_no", "string"),
        (pick("salary", "decimal(12,2)") if kind == "hire" else F.lit(None).cast("decimal(12,2)")).alias("hire_salary"),
        pick("title", "string"))
