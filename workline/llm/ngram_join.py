"""Documents linked by the Jaccard similarity of their word shingles, and their groups.

1. Documents with the same shingle set become one.
2. Min-hash keys leave out documents that share too few shingles with anybody.  Two
   sets of similarity s agree in each key with probability s, so the number of keys
   needed for a loss below ``LOSS`` per link is known beforehand.
3. The rest are dealt by key to search cells of bounded size.  Each cell holds the
   inverted lists of its documents and answers a T-occurrence query for each: short
   lists are merged and counted, the longest are only probed by binary search for
   the documents that can still reach the required overlap (DivideSkip).
4. Links become groups in Spark; only a spanning set of links leaves a cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workline.llm.components import components
from workline.llm.storage import stored
from workline.llm.words import mixed, shingles

#: Min-hash keys of each document.
KEYS = 24
#: Probability at most with which a link exactly at the threshold may be lost at one step.
LOSS = 1e-7
#: Documents of a search cell; larger groups are searched as pairs of blocks of this size.
CELL = 2_500
#: Weight of a probe against a merge step when lists are split into short and long.
PROBE_WEIGHT = 1.0


def _keys_needed(similarity: float) -> int:
    """Keys of which two sets of this similarity share at least one."""
    return min(KEYS, math.ceil(math.log(LOSS) / math.log(max(1 - similarity, 1e-9))))


def _shared_least(similarity: float) -> int:
    """Of all ``KEYS`` keys, how many two sets of this similarity share at least."""
    tail = 0.0
    for shared in range(KEYS + 1):
        tail += math.comb(KEYS, shared) * similarity**shared * (1 - similarity) ** (KEYS - shared)
        if tail > LOSS:
            return max(1, shared)
    return KEYS


def _sketches(words: int):
    odd = mixed(np.arange(1, KEYS + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, s, bounds in shingles(batch.column("text"), words):
                n = np.diff(bounds)
                some = n > 0
                at = bounds[:-1][some]
                low, high = np.zeros(b - a, np.uint64), np.zeros(b - a, np.uint64)
                keys = np.empty((len(at), KEYS), np.uint64)
                if len(at):
                    low[some] = np.add.reduceat(s, at)
                    high[some] = np.add.reduceat(mixed(s), at)
                    for k in range(KEYS):
                        keys[:, k] = np.minimum.reduceat(s * odd[k], at)
                ends = np.concatenate([[0], np.cumsum(some) * KEYS]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.array(n, pa.int64()), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(mixed(keys + odd).view(np.int64).ravel()))],
                    ["doc_id", "n_shingles", "low", "high", "keys"])

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, s, bounds in shingles(batch.column("text"), words):
                held = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.array(8 * bounds, pa.int32()).buffers()[1], pa.py_buffer(s)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], batch.column("cells")[a:b], held],
                                                 ["doc_id", "cells", "shingles"])

    return run


def occurrence_links(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> list[int]:
    """For each set the first member of its group within this cell, by T-occurrence search.

    ``blocks`` names each set's block; if there are two, only sets of different
    blocks are compared.  Sets i and j link when 100 * overlap >= percent * union.
    """
    m = len(sets)
    root = np.arange(m)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(m), sizes)
    values, list_of = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(list_of, kind="stable")
    entries = owner[order]
    places = list_of[order] * m + entries  # sorted: list by list, owners rising
    lengths = np.bincount(list_of, minlength=len(values))
    starts = np.cumsum(lengths) - lengths
    ends = np.cumsum(sizes)
    two_blocks = blocks.min() != blocks.max()
    for q in range(1, m):
        lists = list_of[ends[q] - sizes[q] : ends[q]]
        lists = lists[lengths[lists] > 1]
        required = -(-percent * sizes[q] // 100)
        if len(lists) < required:
            continue
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        n_long = min(required - 1, int(required / (PROBE_WEIGHT * math.log2(lengths[lists[-1]]) + 1)))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        span = lengths[short]
        at = np.arange(span.sum()) + np.repeat(starts[short] - np.cumsum(span) + span, span)
        found = np.bincount(entries[at], minlength=m)
        left = np.flatnonzero(found[:q] >= required - n_long)
        left = left[(root[left] != root[q]) & (100 * np.minimum(sizes[left], sizes[q]) >= percent * np.maximum(sizes[left], sizes[q]))]
        if two_blocks:
            left = left[blocks[left] != blocks[q]]
        overlap = found[left]
        for k in range(0, n_long, 8):
            if not len(left):
                break
            probe = (long[k : k + 8, None] * m + left[None, :]).ravel()
            hit = places[np.minimum(np.searchsorted(places, probe), len(places) - 1)] == probe
            overlap = overlap + hit.reshape(-1, len(left)).sum(axis=0)
            able = overlap + max(0, n_long - k - 8) >= required
            left, overlap = left[able], overlap[able]
        for j in left[100 * overlap >= percent * (sizes[left] + sizes[q] - overlap)]:
            a, b = root[j], root[q]
            if a != b:
                root[root == max(a, b)] = min(a, b)
    return root.tolist()


def _search(percent: int):
    def links(ids: list, blocks: list, held: list) -> Iterator[tuple[int, int]]:
        if len(ids) > 1:
            sets = [np.frombuffer(s, np.uint64) for s in held]
            for k, r in enumerate(occurrence_links(sets, np.array(blocks), percent)):
                if r != k:
                    yield ids[k], ids[r]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, blocks, held = None, [], [], []
        for batch in batches:
            out = []
            for new, doc, block, s in zip(*(batch.column(c).to_pylist() for c in ("cell", "doc_id", "block", "shingles"))):
                if new != cell:
                    out += links(ids, blocks, held)
                    cell, ids, blocks, held = new, [], [], []
                ids.append(doc)
                blocks.append(block)
                held.append(s)
            yield _pairs(out)
        yield _pairs(list(links(ids, blocks, held)))

    return run


def _pairs(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)], ["a", "b"])


def near_copy_groups(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    ``doc_id`` reachable by links, itself included.  Null and blank texts have no
    shingles and link with nothing; repeated rows are repeated in the result; other
    columns of ``docs`` are ignored.  Rows with a null ``doc_id`` keep a null
    ``component_id`` and link with nothing.
    """
    similarity = percent / 100
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    seen = stored(docs.mapInArrow(_sketches(words), "doc_id long, n_shingles long, low long, high long, keys array<long>"),
                  "sketches")
    same = ["n_shingles", "low", "high"]
    full = seen.where("n_shingles > 0 and doc_id is not null")
    first = stored(full.groupBy(same).agg(F.min(F.struct("doc_id", "keys")).alias("f"))
                   .select(*same, F.col("f.doc_id").alias("first_id"), "f.keys"), "distinct-sets")

    keyed = first.select("first_id", F.posexplode("keys").alias("slot", "key"))
    common = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    able = (keyed.join(common, "key").groupBy("first_id")
            .agg(F.count("*").alias("n"),
                 F.array_compact(F.collect_list(F.when(F.col("slot") < _keys_needed(similarity), F.col("key")))).alias("keys"))
            .where(F.col("n") >= _shared_least(similarity)).select("first_id", "keys"))
    able = stored(able, "able")

    dealt = able.select("first_id", F.explode("keys").alias("key"))
    member = F.xxhash64("first_id")
    groups = (dealt.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(member).alias("x"),
                                       F.bit_xor(F.xxhash64(member, F.lit(1))).alias("y"))
              .where("n > 1").groupBy("n", "x", "y").agg(F.min("key").alias("key"))  # the same documents meet once
              .select("key", F.ceil(F.col("n") / CELL).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("first_id", F.lit(7)), F.col("blocks")).cast("int")
    cells = (dealt.join(groups, "key").withColumn("block", block)
             .select("first_id", F.explode(F.transform(
                 F.sequence(F.lit(0), F.col("blocks") - 1),
                 lambda k: F.struct(F.xxhash64("key", F.least("block", k), F.greatest("block", k)).alias("cell"),
                                    F.col("block").alias("block")))).alias("cell"))
             .groupBy(F.col("first_id").alias("doc_id")).agg(F.collect_list("cell").alias("cells")))
    # The list grows with the collection, so it is merged at every size rather than broadcast at some.
    held = docs.join(stored(cells, "cells").hint("merge"), "doc_id").mapInArrow(
        _sets(words), "doc_id long, cells array<struct<cell:long,block:int>>, shingles binary")
    found = (held.select("doc_id", "shingles", F.inline("cells")).repartition("cell").sortWithinPartitions("cell", "doc_id")
             .mapInArrow(_search(percent), "a long, b long"))
    linked = components(found).withColumnRenamed("id", "first_id")
    grouped = (first.select(*same, "first_id").join(linked, "first_id", "left")
               .select(*same, F.coalesce("component_id", "first_id").alias("component_id")))
    return (seen.drop("keys").join(grouped, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Of rows that share a ``doc_id`` one stays; rows without ``doc_id`` all stay.
    """
    groups = near_copy_groups(docs, words, percent)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    once = Window.partitionBy("_kept").orderBy(F.xxhash64("text"))
    named = (docs.join(kept.hint("merge"), F.col("doc_id") == F.col("_kept")).withColumn("_row", F.row_number().over(once))
             .where("_row = 1").drop("_kept", "_row"))
    return named.unionByName(docs.where("doc_id is null"))


def near_copy_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose sets of three-word shingles are at least 90 % alike."""
    return near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
