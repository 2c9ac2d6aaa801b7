"""Publishing several tables as one version that readers see all at once.

Each publish attempt writes its tables into a folder of its own,
``<root>/versions/<version>/<attempt>/<table>``, which nothing else uses.  Only
after every table is written does a manifest naming those folders appear; it
is written under a temporary name and renamed into place, so a reader that
lists manifests sees either the previous version in full or the new one in
full.  A publish that stops midway leaves no manifest, and rerunning it writes
a fresh attempt; nothing is ever deleted or overwritten.  A version whose
manifest exists is never written again, so reruns of a batch apply nothing
twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.sources.schemas import SCHEMAS


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def manifest_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/manifests/MANIFEST-{version}.json"


def is_published(spark: SparkSession, root: str, version: str) -> bool:
    fs, p, _ = _fs(spark, manifest_path(root, version))
    return bool(fs.exists(p))


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _fs(spark, path)
    f = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(f, "UTF-8"))
    text = "".join(iter(reader.readLine, None))
    reader.close()
    return text


def read_manifest(spark: SparkSession, root: str, version: str) -> dict:
    return json.loads(_read_text(spark, manifest_path(root, version)))


Paths = dict[str, str | list[str]]


class NewerVersion(RuntimeError):
    """Another run published a version that this one did not start from."""


def publish_tables(tables: dict[str, DataFrame | Callable[[str], list[str] | None]], root: str, version: str,
                   extra: Callable[[Paths], dict] | None = None,
                   spark: SparkSession | None = None, base: str | None = None) -> Paths:
    """Write every table of a version, then publish its manifest; returns the published table paths.

    A table is a DataFrame, written as plain Parquet, or a function that
    writes the table to the path it is given (for partitioned or clustered
    layouts); it may return the files and folders that make up the table, some
    of which an earlier version may share.  ``extra`` may add fields to the
    manifest, given the paths.

    With ``base``, the version that the tables were made from, ``NewerVersion``
    is raised and nothing becomes visible if that is no longer the newest one.
    Writers that name ``base`` must take the next free name in order as
    ``version``, so that of two writers only one can get it.  Tables that are
    not given stay as they are in ``base``.
    """
    if spark is None:
        spark = next(v for v in tables.values() if isinstance(v, DataFrame)).sparkSession
    if is_published(spark, root, version):
        if base is not None:
            raise NewerVersion(f"{root} already has version {version}")
        return read_manifest(spark, root, version)["tables"]
    attempt = uuid.uuid4().hex
    paths = {name: f"{root.rstrip('/')}/versions/{version}/{attempt}/{name}" for name in tables}
    for name, table in tables.items():
        if isinstance(table, DataFrame):
            table.write.mode("errorifexists").parquet(paths[name])
        else:
            paths[name] = table(paths[name]) or paths[name]
    if base is not None:
        paths = read_manifest(spark, root, base)["tables"] | paths
    manifest = {"version": version, "attempt": attempt, "tables": paths}
    if extra is not None:
        manifest.update(extra(paths))
    body = json.dumps(manifest, sort_keys=True)
    fs, final, jvm = _fs(spark, manifest_path(root, version))
    tmp = jvm.org.apache.hadoop.fs.Path(f"{manifest_path(root, version)}.{attempt}.tmp")
    fs.mkdirs(final.getParent())
    out = fs.create(tmp, False)
    out.write(bytearray(body.encode("utf-8")))
    out.close()
    if base is not None and latest_version(spark, root)["version"] != base:
        raise NewerVersion(f"{root} has a newer version than {base}")
    if not fs.rename(tmp, final):
        if base is not None:
            raise NewerVersion(f"{root} already has version {version}")
        if not fs.exists(final):
            raise RuntimeError(f"could not publish {final}")
        return read_manifest(spark, root, version)["tables"]
    return paths


def latest_version(spark: SparkSession, root: str) -> dict | None:
    """The newest published manifest (versions sort by name), or None."""
    fs, p, jvm = _fs(spark, f"{root.rstrip('/')}/manifests")
    if not fs.exists(p):
        return None
    names = sorted(str(s.getPath().getName()) for s in fs.listStatus(p)
                   if str(s.getPath().getName()).endswith(".json"))
    if not names:
        return None
    return json.loads(_read_text(spark, f"{root.rstrip('/')}/manifests/{names[-1]}"))


def read_published(spark: SparkSession, root: str, table: str, version: str | None = None) -> DataFrame:
    """Read one table of the newest (or the named) published version."""
    if version is None:
        man = latest_version(spark, root)
        if man is None:
            raise FileNotFoundError(f"nothing published under {root}")
    else:
        if not is_published(spark, root, version):
            raise FileNotFoundError(f"version {version} is not published under {root}")
        man = read_manifest(spark, root, version)
    return read_paths(spark, table, man["tables"][table])


def read_paths(spark: SparkSession, table: str, paths: str | list[str]) -> DataFrame:
    """A table of a manifest: one folder, or the files and folders that make it up."""
    if isinstance(paths, str):
        return spark.read.parquet(paths)
    reader = spark.read.option("recursiveFileLookup", True)
    return (reader.schema(SCHEMAS[table]) if table in SCHEMAS else reader).parquet(*paths)


def all_versions(spark: SparkSession, root: str) -> list[dict]:
    """Every published manifest under ``root``, oldest first."""
    fs, p, jvm = _fs(spark, f"{root.rstrip('/')}/manifests")
    if not fs.exists(p):
        return []
    names = sorted(str(s.getPath().getName()) for s in fs.listStatus(p)
                   if str(s.getPath().getName()).endswith(".json"))
    return [json.loads(_read_text(spark, f"{root.rstrip('/')}/manifests/{n}")) for n in names]


def published_paths(spark: SparkSession, root: str, table: str) -> list[str]:
    """The folders of ``table`` in every published version, oldest first."""
    return [m["tables"][table] for m in all_versions(spark, root) if table in m["tables"]]


def files_version(spark: SparkSession, path: str) -> str:
    """A version name that changes whenever a file under ``path`` is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)  # contents are not read
    marks = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("mark"))
    total = marks.agg(F.sum("mark")).first()[0]
    return f"files{total or 0:+f}"
