"""Session construction and the shared scratch location.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``.  Only a caller that owns the session (a test,
a local run) sets it; library code reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


# Settings for large clusters (thousands of cores, tens of terabytes per job).  Shuffles start
# with many partitions and adaptive execution merges them to about the advisory size, so no
# partition outgrows executor memory; skewed join partitions above the threshold are split;
# Parquet splits are sized so one scan task reads a few hundred megabytes.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "workline",
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    For a large cluster pass ``extra=CLUSTER_CONF`` (its shuffle partition
    count overrides ``shuffle_partitions``).
    """
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.driver.memory", driver_memory)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate and output tables.

    It is the cluster's ``spark.checkpoint.dir``; when a session sets none,
    a folder inside the session's warehouse directory (the catalog's shared
    storage) is used instead.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_workline_scratch"
    return path.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return a frame reading it.

    Cuts the lineage like a checkpoint, so a lost executor costs one read.  Unlike a
    checkpoint the file sizes are known to the planner, which then broadcasts the
    table in a later join only if it is small.
    """
    path = f"{scratch_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and return a frame reading it.

    Used after expensive ordered passes that several later branches reuse, so
    the plan stays small and a lost executor recomputes from the checkpoint
    rather than from the source tables.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_root(spark))
    return df.checkpoint(eager=True)
