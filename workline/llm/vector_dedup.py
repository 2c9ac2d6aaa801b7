"""Near-duplicate embeddings by hashing for Euclidean distance, with exact checks.

Unit vectors are projected on random directions, shifted and cut into steps of a fixed
width (a p-stable hash).  Several such numbers make a bucket; several tables of buckets
make it all but certain that close vectors meet.  Vectors of one bucket are compared
exactly, in cells of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.llm.components import components
from workline.llm.storage import stored

#: Width of a step of the projections of unit vectors.
WIDTH = 2.0
#: Unrelated vectors wanted in a bucket; the number of projections grows with the collection accordingly.
BUCKET = 256
#: Probability that a pair exactly at the threshold meets in no table.
LOSS = 0.002
#: Vectors of a cell; larger buckets are compared as pairs of blocks of this size.
CELL = 2_000
#: Vectors compared with the rest of their cell in one step.
ROWS = 256
SEED = 97


def _agreement(distance: float) -> float:
    """Probability that one projection puts two points at this distance into the same step."""
    r = WIDTH / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def hash_tables(n: int, cosine: float) -> tuple[int, int]:
    """Projections of a table and number of tables for ``n`` vectors."""
    width = max(1, math.ceil(math.log(max(n, 1) / BUCKET) / -math.log(_agreement(math.sqrt(2))))) if n > BUCKET else 1
    meet = _agreement(math.sqrt(2 - 2 * cosine)) ** width
    return width, max(1, math.ceil(math.log(LOSS) / math.log(1 - meet)))


def _buckets(width: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, tuple] = {}
        for batch in batches:
            keys, units = [], []
            for vector in batch.column("embedding"):
                x = np.array(vector.values, np.float64)
                x = x / np.abs(x).max()
                x /= math.sqrt(x @ x)
                if len(x) not in planes:  # vectors of another length have hashes of their own
                    rng = np.random.default_rng((SEED, len(x)))
                    planes[len(x)] = rng.standard_normal((tables * width, len(x))), rng.uniform(0, WIDTH, tables * width)
                a, b = planes[len(x)]
                steps = np.floor((a @ x + b) / WIDTH).astype(np.int64).reshape(tables, width)
                key = np.arange(tables, dtype=np.int64) * 1_000_003 + len(x)
                for k in range(width):
                    key = (key ^ steps[:, k]) * -7046029254386353131
                    key ^= key >> 29
                keys.append(key)
                units.append(x.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("first_id"), batch.column("n"), pa.array(units, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["first_id", "n", "unit", "keys"])

    return run


def cell_links(units: np.ndarray, weights: np.ndarray, keys: np.ndarray, table: int, blocks: np.ndarray,
               cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the copies it links with for the first time in this table, and the first vector of its group."""
    m = len(units)
    links, root = np.zeros(m, np.int64), np.arange(m)
    two_blocks = blocks.min() != blocks.max()
    for at in range(0, m, ROWS):
        near = units[at : at + ROWS] @ units.T >= cosine
        near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        if two_blocks:
            near &= blocks[at : at + ROWS, None] != blocks[None, :]
        for k in np.flatnonzero(near.any(axis=1)):
            i, with_ = at + k, np.flatnonzero(near[k])
            new = ~(keys[with_, :table] == keys[i, :table]).any(axis=1)
            links[i] = weights[with_[new]].sum()
            groups = np.unique(root[with_])
            if len(groups) > 1 or groups[0] != root[i]:
                groups = np.append(groups, root[i])
                root[np.isin(root, groups)] = groups.min()
    return links, root


def _compare(cosine: float):
    def found(rows: list[tuple]) -> Iterator[tuple]:
        if len(rows) > 1:
            _, ids, n, units, keys, tables, blocks = zip(*rows)
            links, root = cell_links(np.stack([np.frombuffer(u) for u in units]), np.array(n), np.array(keys), tables[0],
                                     np.array(blocks), cosine)
            for k in np.flatnonzero((links > 0) | (root != np.arange(len(root)))):
                yield ids[k], ids[root[k]], int(links[k])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("cell", "first_id", "n", "unit", "keys", "slot", "block"))):
                if rows and row[0] != rows[0][0]:
                    out += found(rows)
                    rows = []
                rows.append(row)
            yield _table(out)
        yield _table(list(found(rows)))

    return run


def _table(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], ["a", "b", "links"])


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors link when their cosine, in double precision, is at least ``cosine``.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable and ``kept`` marks the vector that stands for its group.
    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, nor do vectors of different lengths.  Equal vectors are compared once.
    """
    value = F.col("embedding").cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists(value, lambda x: x != 0), F.lit(False))
    same = ["h1", "h2"]
    seen = vectors.select(F.col("vec_id").cast("long"), F.when(usable, value).alias("embedding")).withColumns(
        {"h1": F.when(usable, F.xxhash64("embedding")), "h2": F.when(usable, F.xxhash64("embedding", F.lit(1)))})
    first = stored(seen.where("h1 is not null and vec_id is not null").groupBy(same)
                   .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n"), F.any_value("embedding").alias("embedding")), "vectors")
    width, tables = hash_tables(first.count(), cosine)
    hashed = stored(first.select("first_id", "n", "embedding").mapInArrow(
        _buckets(width, tables), "first_id long, n long, unit binary, keys array<long>"), "buckets")

    dealt = hashed.select("first_id", F.posexplode("keys").alias("slot", "key"))
    sizes = (dealt.groupBy("slot", "key").agg(F.count("*").alias("m")).where("m > 1")
             .select("slot", "key", F.ceil(F.col("m") / CELL).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("first_id", "slot"), F.col("blocks")).cast("int")
    cells = (dealt.join(sizes, ["slot", "key"]).withColumn("block", block)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("first_id", "slot", "block", F.xxhash64("slot", "key", F.least("block", "with"), F.greatest("block", "with")).alias("cell")))
    links = stored(hashed.join(cells, "first_id").repartition("cell").sortWithinPartitions("cell", "first_id")
                   .mapInArrow(_compare(cosine), "a long, b long, links long"), "vector-links")
    counted = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    grouped = (first.select(*same, "first_id", "n").join(counted, "first_id", "left")
               .join(components(links.select("a", "b")).withColumnRenamed("id", "first_id"), "first_id", "left")
               .select(*same, (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component_id", "first_id").alias("component_id")))
    return (seen.drop("embedding").join(grouped, same, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group all embeddings whose cosine is 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
