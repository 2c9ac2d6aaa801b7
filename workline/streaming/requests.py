"""Streaming jobs over the hire, salary-change and departure request feeds.

Each job reads the request tables as a file stream and handles every
micro-batch in ``foreachBatch``:

1. Requests already seen (redeliveries, including copies arriving in later
   batches) are dropped by an anti-join against the log of seen requests:
   one fresh slice folder per batch, listed in the published manifest.
2. The new requests are merged into the job's tables, and all of them are
   published, together with the batch's slice of the log, as one version
   ``<batch id>``.  A batch starts from the version before it and is skipped if
   its own is already published, so a restart after a stop at any point replays
   the unfinished batch once, from the same state.

Late requests are never dropped: nothing depends on an event-time watermark;
every request id is counted in the window of its own ``submitted_at``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.functions.dates import as_of_date
from workline.plans.maintenance import MIN_SALARY, replay_requests, upsert_latest_salary_requests, validate_hires
from workline.session import scratch_root
from workline.sources.publish import is_published, latest_version, publish_tables
from workline.sources.schemas import REQUEST_KIND, SCHEMAS
from workline.sources.tables import Tables, as_request_rows

DEFAULT_AS_OF = dt.date(2026, 1, 1)

def read_request_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """One request table of ``root`` as a file stream with its declared schema.

    ``<root>/<name>.parquet`` may be a folder of files (new files are picked up
    as they land) or a single file.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory()
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def request_stream(spark: SparkSession, root: str, names=("hire_requests", "salary_requests", "retire_requests"),
                   files_per_trigger: int | None = None) -> DataFrame:
    parts = [as_request_rows(read_request_stream(spark, root, n, files_per_trigger), REQUEST_KIND[n]) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class BatchMerger:
    """foreachBatch handler: drop seen requests, merge the rest into the published tables.

    ``merge(previous, fresh, log)`` gets the tables of the version before (none at
    first), the new requests and all requests so far, and returns the tables of the
    new version; ``result`` is the one that the stream returns.  Every batch writes its new requests to a fresh slice folder; the manifest
    of the published version lists all slices so far, which together are the
    log of seen requests.
    """

    def __init__(self, out_dir: str, merge):
        self.out_dir = out_dir.rstrip("/")
        self.merge = merge

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = f"{batch_id:012d}"
        if is_published(spark, self.out_dir, version):
            return
        prev = latest_version(spark, self.out_dir)
        slices = list(prev.get("slices", [])) if prev else []
        fresh = batch.dropDuplicates(["request_id"])
        if slices:
            seen = spark.read.schema(batch.schema).parquet(*slices).select("request_id")
            fresh = fresh.join(seen, "request_id", "left_anti")
        slice_path = f"{self.out_dir}/log/{uuid.uuid4().hex}"
        fresh.write.parquet(slice_path)
        slices.append(slice_path)
        fresh = spark.read.schema(batch.schema).parquet(slice_path)
        log = spark.read.schema(batch.schema).parquet(*slices)
        previous = {name: spark.read.parquet(path) for name, path in prev["tables"].items()} if prev else {}
        publish_tables(self.merge(previous, fresh, log), self.out_dir, version, extra=lambda _paths: {"slices": slices})


def run_stream(stream: DataFrame, out_dir: str, merge) -> DataFrame:
    """Drive ``stream`` to the end of its input and return the final published result."""
    spark = stream.sparkSession
    q = (stream.writeStream.foreachBatch(BatchMerger(out_dir, merge))
         .option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    man = latest_version(spark, out_dir)
    if man is None:
        raise RuntimeError(f"stream produced no batch in {out_dir}")
    return spark.read.parquet(man["tables"]["result"])


def _add_counts(previous: dict[str, DataFrame], new_counts: DataFrame, keys: list[str]) -> dict[str, DataFrame]:
    if not previous:
        return {"result": new_counts}
    return {"result": previous["result"].unionByName(new_counts).groupBy(*keys)
            .agg(F.sum("requests").cast("bigint").alias("requests"))}


def hourly_counts(previous: dict[str, DataFrame], fresh: DataFrame, _log: DataFrame) -> dict[str, DataFrame]:
    """Add a batch of new request ids to the hourly counts by kind."""
    c = fresh.groupBy("kind", F.window("submitted_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"))
    c = c.select("kind", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests")
    return _add_counts(previous, c, ["kind", "window_start", "window_end"])


def hire_outcomes_merge(titles: DataFrame, min_salary: int = MIN_SALARY):
    """Merge function adding a batch of new hire requests to the daily outcome counts."""
    def merge(previous: dict[str, DataFrame], fresh: DataFrame, _log: DataFrame) -> dict[str, DataFrame]:
        hires = fresh.select("request_id", "submitted_at", "birth_date", "first_name", "last_name", "gender",
                             "dept_no", F.col("hire_salary").alias("salary"), "title")
        tagged = validate_hires(hires, titles, min_salary)
        c = tagged.groupBy(F.to_date("submitted_at").alias("day"),
                           F.coalesce("error_code", F.lit("VALID")).alias("outcome")).agg(
            F.count(F.lit(1)).alias("requests"))
        return _add_counts(previous, c, ["day", "outcome"])
    return merge


def latest_salary_merge(previous: dict[str, DataFrame], fresh: DataFrame, _log: DataFrame) -> dict[str, DataFrame]:
    """Upsert a batch of new salary requests into the latest-requested-salary table."""
    batch = fresh.select("request_id", "submitted_at", "emp_no", "salary")
    return {"result": upsert_latest_salary_requests(previous.get("result"), batch)}


def upsert_latest_salary_requests_stream(spark: SparkSession, root: str, out_dir: str,
                                         files_per_trigger: int | None = None) -> DataFrame:
    """Each employee's latest requested salary, upserted from the salary-request stream batch by batch."""
    stream = request_stream(spark, root, names=("salary_requests",), files_per_trigger=files_per_trigger)
    return run_stream(stream, out_dir, latest_salary_merge)


def requests_per_hour_stream(spark: SparkSession, root: str, out_dir: str,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Hourly counts of distinct change requests by kind, maintained from the request stream."""
    stream = request_stream(spark, root, files_per_trigger=files_per_trigger)
    return run_stream(stream.select("request_id", "kind", "submitted_at"), out_dir, hourly_counts)


def hire_request_outcomes_by_day_stream(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Daily counts of hire requests by validation outcome, maintained from the hire stream."""
    titles = Tables(spark, root).titles
    stream = request_stream(spark, root, names=("hire_requests",))
    return run_stream(stream, out_dir, hire_outcomes_merge(titles))


def apply_requests_stream(spark: SparkSession, root: str, out_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Apply the request stream to the history tables, publishing tables, rejects and outcomes together per batch.

    Requests apply in request_id order whatever order they arrive in.  When
    every request of a batch has a larger id than all requests applied so far,
    the batch is applied to the tables published by the previous batch, which
    equals replaying everything from the start.  A batch holding an id smaller
    than one already applied makes the job replay the whole log of seen
    requests against the base tables instead.
    """
    t = Tables(spark, root)
    names = ("employees", "salaries", "dept_emp", "titles")
    base = {n: t.get(n) for n in names}

    def split(log: DataFrame):
        hire = log.where(F.col("kind") == "hire").select(
            "request_id", "submitted_at", "birth_date", "first_name", "last_name", "gender", "dept_no",
            F.col("hire_salary").alias("salary"), "title")
        sal = log.where(F.col("kind") == "salary").select("request_id", "emp_no", "salary")
        ret = log.where(F.col("kind") == "retire").select("request_id", "emp_no")
        return hire, sal, ret

    def merge(previous: dict[str, DataFrame], fresh: DataFrame, log: DataFrame) -> dict[str, DataFrame]:
        in_order = False
        if previous:
            applied_max = previous["result"].agg(F.max("request_id")).first()[0]
            fresh_min = fresh.agg(F.min("request_id")).first()[0]
            in_order = applied_max is None or fresh_min is None or fresh_min > applied_max
        res = replay_requests({n: previous[n] for n in names}, *split(fresh), as_of) if in_order else replay_requests(base, *split(log), as_of)
        new = {"result": res["outcomes"].select("request_id", "kind", "emp_no", "error_code"), "rejects": res["rejects"]}
        if in_order:
            new = {name: previous[name].unionByName(rows) for name, rows in new.items()}
        return {**{n: res[n] for n in names}, **new}

    return run_stream(request_stream(spark, root, files_per_trigger=files_per_trigger), out_dir, merge)


# ---- jobs over a folder of tables -------------------------------------------------------------


def _fresh_dir(spark: SparkSession, name: str) -> str:
    return f"{scratch_root(spark)}/{name}/{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"


def upsert_latest_salary_requests_stream_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return upsert_latest_salary_requests_stream(spark, root, out_dir or _fresh_dir(spark, "latest_salary"))


def requests_per_hour_stream_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return requests_per_hour_stream(spark, root, out_dir or _fresh_dir(spark, "requests_per_hour"))


def hire_request_outcomes_by_day_stream_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return hire_request_outcomes_by_day_stream(spark, root, out_dir or _fresh_dir(spark, "hire_outcomes"))


def apply_requests_stream_job(spark: SparkSession, root: str, out_dir: str | None = None,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    return apply_requests_stream(spark, root, out_dir or _fresh_dir(spark, "apply_requests"), as_of_date(as_of))
