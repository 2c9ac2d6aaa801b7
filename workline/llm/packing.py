"""Packing documents into training sequences of fixed length.

Best fit, longest pieces first: bins are held in order of their free room, and the
search goes up from the first bin with room enough until one is compatible.  Each bin
carries a bitmap of the sources and one of the groups of copies in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.llm.ngram_join import near_copy_groups
from workline.llm.storage import stored
from workline.llm.words import word_counts

#: Words of a sequence.
CAPACITY = 2048
#: Pieces packed together; every share of the collection is packed on its own.
SHARE = 20_000
#: Bins looked at in one step of the search.
STEP = 512


def _bits(values: pd.Series) -> np.ndarray:
    """One of 64 bits for each value; values that share a bit are kept apart without need, never put together wrongly."""
    return np.uint64(1) << (pd.factorize(values, use_na_sentinel=False)[0] % 64).astype(np.uint64)


def _tightest(sources: np.ndarray, copies: np.ndarray, start: int, end: int, source: np.uint64, copy: np.uint64) -> int:
    """First bin from ``start`` on that holds neither bit, or -1."""
    for at in range(start, end, STEP):
        to = min(at + STEP, end)
        free = ((sources[at:to] & source) | (copies[at:to] & copy)) == 0
        if free.any():
            return at + int(free.argmax())
    return -1


def best_fit(sizes: np.ndarray, sources: np.ndarray, copies: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place within it of each piece; sizes must not exceed ``capacity``.

    Copies never share a bin.  Pieces of one source share one only if no bin without
    that source has room.  ``sources`` and ``copies`` are bitmaps.
    """
    n = len(sizes)
    bins, places = np.empty(n, np.int64), np.empty(n, np.int64)
    room, number = np.empty(n + 1, np.int64), np.empty(n + 1, np.int64)  # both in order of room
    held_sources, held_copies = np.empty(n + 1, np.uint64), np.empty(n + 1, np.uint64)
    columns = (room, number, held_sources, held_copies)
    count = opened = 0
    for k in np.argsort(-sizes, kind="stable"):
        size, source, copy = sizes[k], sources[k], copies[k]
        first = int(np.searchsorted(room[:count], size))
        at = _tightest(held_sources, held_copies, first, count, source, copy)
        if at < 0:
            at = _tightest(held_sources, held_copies, first, count, np.uint64(0), copy)
        if at < 0:
            left, bin_no, s, c = capacity, opened, np.uint64(0), np.uint64(0)
            opened += 1
        else:
            left, bin_no, s, c = room[at], number[at], held_sources[at], held_copies[at]
            for column in columns:
                column[at : count - 1] = column[at + 1 : count]
            count -= 1
        bins[k], places[k] = bin_no, capacity - left
        if left > size:
            to = int(np.searchsorted(room[:count], left - size))
            for column, value in zip(columns, (left - size, bin_no, s | source, c | copy)):
                column[to + 1 : count + 1] = column[to:count]
                column[to] = value
            count += 1
    return bins, places


def _sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the number of words in place of the text."""
    for batch in batches:
        yield batch.drop_columns("text").append_column("size", pa.array(word_counts(batch.column("text"))))


def packed_sequences(docs: DataFrame, copies: Column | None = None, capacity: int = CAPACITY, groups: DataFrame | None = None) -> DataFrame:
    """One row per piece: ``doc_id, piece, first_word, n_words, sequence_id, place``.

    A text longer than ``capacity`` words is cut into full pieces and a rest; pieces of
    one document count as copies of each other.  ``copies`` names the group of copies of
    a row; by default rows with the same text form one.  ``groups (copies, component_id)``
    joins such groups into larger ones.  Texts without words take no room and have no row.
    Null sources count as one source, repeated rows as copies.
    """
    group = F.xxhash64("text") if copies is None else copies
    texts = docs.select("doc_id", F.col("source").cast("string").alias("source"), group.alias("copies"), F.col("text").cast("string"))
    sized = texts.mapInArrow(_sized, texts.drop("text").schema.add("size", "long")).where("size > 0")
    if groups is not None:  # joined here, where texts are already measured and need not move
        sized = sized.join(groups, "copies", "left").withColumn("copies", F.coalesce("component_id", "copies"))
    pieces = stored(sized.select("doc_id", "source", "copies", "size", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("size") - 1) / capacity).cast("long"))).alias("piece"))
        .select("doc_id", "source", "copies", "piece", (F.col("piece") * capacity).alias("first_word"),
                F.least(F.lit(capacity).cast("long"), F.col("size") - F.col("piece") * capacity).alias("n_words")), "pieces")
    shares = max(1, -(-pieces.count() // SHARE))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        repeated = rows["copies"].duplicated(keep=False).to_numpy()
        held = np.where(repeated, _bits(rows["copies"].where(repeated)), np.uint64(0))
        bins, place = best_fit(rows["n_words"].to_numpy(), _bits(rows["source"]), held, capacity)
        return rows[["doc_id", "piece", "first_word", "n_words"]].assign(
            sequence_id=bins + (rows["share"].to_numpy(np.int64) << 32), place=place)

    return (pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
            .groupBy("share").applyInPandas(pack, "doc_id long, piece long, first_word long, n_words long, sequence_id long, place long"))


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 2048 words, exact and near copies apart."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    key = F.xxhash64("doc_id", "text")  # ids may be missing, or shared by different texts
    groups = near_copy_groups(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("copies"), "component_id").distinct()
    return packed_sequences(docs, key, groups=groups)
