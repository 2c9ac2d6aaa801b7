"""One log of all change requests: a load for each day, merged into few files while others read it.

Every load and every merge is a version that lists the folders of the log.  A
merge writes new files and publishes a list that names them in place of the
small ones.  Readers of an earlier version keep its files, and a merge that
stops midway leaves the log as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.plans.maintenance import new_batch_id
from workline.plans.runs import next_version
from workline.session import scratch_root
from workline.sources.publish import latest_version, publish_tables, read_paths
from workline.sources.schemas import REQUEST_KIND
from workline.sources.tables import Tables, as_request_rows

LOG = "request_log"
FIRST = "0000000000"
#: Size that merged files aim at, and below half of which a load counts as small.
FILE_BYTES = 256 << 20


def log_rows(requests: dict[str, DataFrame]) -> DataFrame:
    """Requests of all kinds with their arguments as given, each ``request_id`` once."""
    rows = reduce(DataFrame.unionAll, [as_request_rows(df, REQUEST_KIND[name]) for name, df in requests.items()])
    return rows.dropDuplicates(["request_id"]).select(
        "request_id", "kind", "submitted_at", F.to_date("submitted_at").alias("load_day"), "emp_no",
        F.coalesce(F.col("hire_salary").cast("decimal(22,2)"), F.col("salary").cast("decimal(22,2)")).alias("salary"),
        "birth_date", "first_name", "last_name", "gender", "dept_no", "title")


def append_days(rows: DataFrame, log: str) -> list[dt.date]:
    """Append each day of ``rows`` that the log doesn't hold yet, as a load of its own; returns these days.

    One job writes all new days; they then appear one by one, in order.  If another writer
    publishes in between, ``NewerVersion`` is raised; calling this again goes on from there.
    """
    spark = rows.sparkSession
    publish_tables({}, log, FIRST, extra=lambda paths: {"days": []}, spark=spark)
    newest = latest_version(spark, log)
    days = sorted({r.load_day for r in rows.select("load_day").distinct().collect()} - {dt.date.fromisoformat(d) for d in newest["days"]})
    if not days:
        return []
    folder = f"{log.rstrip('/')}/loads/{uuid.uuid4().hex}"
    new = rows.where(F.col("load_day").isin(days)).withColumn("day", F.col("load_day"))
    new.repartitionByRange("load_day", "request_id").write.partitionBy("day").parquet(folder)
    held, loaded, version = newest["tables"].get(LOG, []), newest["days"], newest["version"]
    for day in days:
        held, loaded = [*held, f"{folder}/day={day}"], [*loaded, day.isoformat()]
        publish_tables({LOG: lambda path: held}, log, next_version(version), lambda paths: {"days": loaded}, spark, base=version)
        version = next_version(version)
    return days


def _bytes(spark: SparkSession, path: str) -> int:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()


def merge_loads(spark: SparkSession, log: str, file_bytes: int = FILE_BYTES) -> int:
    """Merge the small loads of the log into files of about ``file_bytes``, in order of days; returns how many it merged.

    Large loads stay where they are, so the cost follows what was appended since the last merge.
    """
    newest = latest_version(spark, log)
    sizes = {path: _bytes(spark, path) for path in newest["tables"].get(LOG, [])}
    small = [path for path, size in sizes.items() if size < file_bytes / 2]
    if len(small) < 2:
        return 0

    def merge(path: str) -> list[str]:
        files = -(-sum(sizes[p] for p in small) // file_bytes)
        (read_paths(spark, LOG, small).repartitionByRange(files, "load_day", "request_id")
         .sortWithinPartitions("load_day", "request_id").write.parquet(path))
        return [p for p in sizes if p not in small] + [path]

    publish_tables({LOG: merge}, log, next_version(newest["version"]), lambda paths: {"days": newest["days"]}, spark, base=newest["version"])
    return len(small)


def read_log(spark: SparkSession, log: str) -> DataFrame:
    """All requests in the newest version of the log."""
    return read_paths(spark, LOG, latest_version(spark, log)["tables"][LOG])


def daily_request_log_job(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Log all requests day by day, merge the loads and read the log; pass ``log`` to go on with one."""
    t = Tables(spark, root)
    log = log or f"{scratch_root(spark)}/daily_request_log/{new_batch_id()}"
    append_days(log_rows({name: t.get(name) for name in REQUEST_KIND}), log)
    merge_loads(spark, log)
    return read_log(spark, log)
