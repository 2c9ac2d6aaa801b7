"""Physical layouts that make lookups cheap on Parquet.

Parquet has no indexes.  A lookup is made cheap by (a) partitioning on a
derived range column so the planner prunes directories, (b) range clustering
and sorting on the lookup key so row-group statistics and Bloom filters let the
reader skip files and row groups that cannot hold the value, and (c) for text
compared without case and accents, which Parquet's statistics cannot judge, a
small table of the stretch of values that each part covers.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from workline.functions.dates import birth_range, birth_range_of
from workline.functions.text import fold


def write_range_partitioned(df: DataFrame, path: str, date_col: str = "birth_date", sort_col: str | None = None,
                            mode: str = "errorifexists", files: int | None = None) -> None:
    """Write rows split into the twelve birth-year ranges (column ``birth_range``).

    Each range is spread over as many tasks as its share of the rows needs.  With
    ``sort_col``, a text column, every part covers a narrow stretch of its values
    (ignoring case and accents), and a small table beside ``path`` lists these
    stretches for :func:`read_by_text`.
    """
    out = df if "birth_range" in df.columns else df.withColumn("birth_range", birth_range(date_col))
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = F.xxhash64(*df.columns)  # parts rows of equal values too
    if sort_col is None:
        out.repartitionByRange(n, "birth_range", spread).write.mode(mode).partitionBy("birth_range").parquet(path)
        return
    order = [F.col("birth_range"), fold(sort_col)]
    part = F.concat(F.lit(f"{uuid.uuid4().hex}-"), F.spark_partition_id())
    (out.repartitionByRange(n, *order, spread).withColumn("part", part).sortWithinPartitions(*order)
     .write.mode(mode).partitionBy("birth_range").parquet(path))
    ends = [F.collate(end(fold(sort_col)), "UTF8_BINARY").alias(name) for end, name in ((F.min, "low"), (F.max, "high"))]
    schema = StructType([f for f in out.schema.fields if f.name in (sort_col, "birth_range")]).add("part", "string")
    (df.sparkSession.read.schema(schema).parquet(path).groupBy("birth_range", "part").agg(*ends)
     .withColumn("folder", F.lit(path)).coalesce(1).write.mode(mode).parquet(_stretches(path, sort_col)))


def _stretches(path: str, col: str) -> str:
    return f"{path.rstrip('/')}_{col}_stretches"


def read_folders(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    """All rows of several tables of one schema; each folder may be split into ranges of its own."""
    frames = [spark.read.schema(schema).parquet(folder) for folder in folders]
    return reduce(DataFrame.unionAll, frames) if frames else spark.createDataFrame([], schema)


def read_by_text(spark: SparkSession, paths: list[str], col: str, value: str, schema: StructType) -> DataFrame:
    """Rows whose ``col`` equals ``value`` ignoring case and accents, reading only the parts that can hold it."""
    wanted = fold(F.lit(value))
    parts = (spark.read.parquet(*[_stretches(p, col) for p in paths])
             .where((fold("low") <= wanted) & (wanted <= fold("high"))).select("folder", "part").distinct())
    found = parts.collect()  # a few names; never more than the table has parts
    rows = read_folders(spark, sorted({r.folder for r in found}), StructType(list(schema.fields)).add("part", "string"))
    return rows.where(F.col("part").isin([r.part for r in found]) & (fold(col) == wanted)).drop("part")


def read_partition_pruned(spark: SparkSession, path: str, day: dt.date, date_col: str = "birth_date",
                          schema: str | None = None) -> DataFrame:
    """Rows with ``date_col == day``, reading only the range directory that can hold it."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.where((F.col("birth_range") == F.lit(birth_range_of(day))) & (F.col(date_col) == F.lit(day)))


def write_for_lookup(df: DataFrame, path: str, key: str, files: int | None = None,
                     mode: str = "errorifexists") -> None:
    """Write rows range-clustered and sorted on ``key`` with a Bloom filter on it.

    Each file then covers a narrow key range, so an equality filter on ``key``
    skips whole files and row groups by their min/max statistics, and the Bloom
    filter rejects row groups whose range contains the value but not the key.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, F.col(key)).sortWithinPartitions(key)
     .write.mode(mode).option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(path))


def create_table_if_absent(spark: SparkSession, path: str, schema, partition_cols: list[str] | None = None) -> bool:
    """Create an empty Parquet table with its declared schema unless one exists at ``path``.

    Returns True when the table was created.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return False
    df = spark.createDataFrame([], schema)
    for c in partition_cols or []:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    df.write.mode("ignore").parquet(path)
    return True
