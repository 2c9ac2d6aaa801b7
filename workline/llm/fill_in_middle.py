"""Fill-in-the-middle training texts, cut and reordered in compressed form.

A text is kept as a row of independent Zstandard frames, each with the number of lines and
characters up to its end.  To cut a text at a line, only the frame that holds the cut is
decompressed; all others change places as they are.  Frames that follow one another are
again a valid Zstandard file, so the new text can be read by any tool, and it is hashed
frame by frame, without ever being held as a whole.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.llm.storage import stored

#: Bytes of text after which a frame ends with its line.
FRAME = 64 * 1024
#: Texts handed on at once.
ROWS = 512
FRAMES = "array<struct<lines:long,chars:long,data:binary>>"
FRAME_TYPE = pa.list_(pa.struct([("lines", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))
LINE = re.compile(rb"[^\n]*\n|[^\n]+")

compress, decompress = zstandard.ZstdCompressor().compress, zstandard.ZstdDecompressor().decompress
#: Frames of the marks before the first part, the last part and the middle.
PREFIX, SUFFIX, MIDDLE = compress(b"<P>"), compress(b"<S>"), compress(b"<M>")


def _chars(part: bytes) -> int:
    return len(part.decode("utf-8", "replace"))




def framed(text: bytes, size: int = FRAME) -> list[dict]:
    """Frames of whole lines of a UTF-8 text: ``lines`` and ``chars`` up to the end of each, and its ``data``."""
    out, at, lines, chars = [], 0, 0, 0
    while at < len(text):
        end = text.find(b"\n", at + size - 1) + 1 or len(text)
        part = text[at:end]
        lines += part.count(b"\n") + (not part.endswith(b"\n"))
        chars += _chars(part)
        out.append({"lines": lines, "chars": chars, "data": compress(part)})
        at = end
    return out


def lines_between(frames: list[dict], start: int, end: int) -> tuple[list[bytes], int]:
    """Frames of the lines after ``start`` up to ``end``, and their characters; only frames that are cut are opened."""
    out, total = [], 0
    k = bisect_right(frames, start, key=lambda f: f["lines"])
    lines, chars = (frames[k - 1]["lines"], frames[k - 1]["chars"]) if k else (0, 0)
    while lines < end:
        frame = frames[k]
        if start <= lines and frame["lines"] <= end:
            out.append(frame["data"])
            total += frame["chars"] - chars
        else:
            part = b"".join(LINE.findall(decompress(frame["data"]))[max(start - lines, 0) : end - lines])
            out.append(compress(part))
            total += _chars(part)
        lines, chars, k = frame["lines"], frame["chars"], k + 1
    return out, total


def rearranged(frames: list[dict], draws: str, rate: int, suffix_first: int) -> tuple[str, int | None, int | None, list[bytes]]:
    """Form of the new text, characters of its first part and of its middle, and its frames.

    ``draws`` are hexadecimal digits: eight for each cut, for whether to cut, and for the form.
    """
    h1, h2, h3, h4 = (int(draws[k : k + 8], 16) for k in range(0, 32, 8))
    if not frames or h3 % 100 >= rate:
        return "plain", None, None, [f["data"] for f in frames]
    n = frames[-1]["lines"]
    start, end = sorted((h1 % (n + 1), h2 % (n + 1)))
    (prefix, before), (middle, inside), (suffix, _) = (lines_between(frames, a, b) for a, b in ((0, start), (start, end), (end, n)))
    if h4 % 100 < suffix_first:
        return "spm", before, inside, [SUFFIX, *suffix, PREFIX, *prefix, MIDDLE, *middle]
    return "psm", before, inside, [PREFIX, *prefix, SUFFIX, *suffix, MIDDLE, *middle]


def original_order(frames: list[bytes], form: str) -> list[bytes]:
    """Frames of the text that was rearranged: the parts after the marks, in their old order."""
    if form == "plain":
        return frames
    parts: dict[bytes, list[bytes]] = {PREFIX: [], MIDDLE: [], SUFFIX: []}
    for frame in frames:
        if frame in parts:
            part = parts[frame]
        else:
            part.append(frame)
    return [frame for part in parts.values() for frame in part]


def digest(frames: list[bytes]) -> str:
    """SHA-256 of the text that the frames hold, read one frame at a time."""
    whole = hashlib.sha256()
    for frame in frames:
        whole.update(decompress(frame))
    return whole.hexdigest()


def framed_texts(docs: DataFrame, size: int = FRAME) -> DataFrame:
    """``doc_id, marked, frames`` for every row; a null or empty text has no frames, ``marked`` texts hold one of the marks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                frames = [framed(text.as_py(), size) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("marked"), pa.array(frames, FRAME_TYPE)], ["doc_id", "marked", "frames"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = F.contains(text, F.lit("<P>")) | F.contains(text, F.lit("<S>")) | F.contains(text, F.lit("<M>"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), marked.alias("marked"), text.cast("binary").alias("text")).mapInArrow(
        run, f"doc_id long, marked boolean, frames {FRAMES}")


def filled_in_middle(texts: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """One row per row of ``framed_texts``: ``doc_id, n, form, prefix_chars, middle_chars, frames``.

    ``rate`` percent of the texts are cut at two line ends drawn from ``seed`` and ``doc_id``,
    so reruns agree.  Of these, ``suffix_first`` percent take the form ``spm`` (last part, first
    part, middle), the others ``psm``.  Texts that are empty or hold a mark stay ``plain``, with
    null counts.  ``n`` counts lines; ``frames`` are those of the new text.  Rows that share a
    ``doc_id``, or have none, are drawn alike; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, n, rows = batch.column("doc_id"), [], []
            for doc_id, marked, frames in zip(ids.to_pylist(), batch.column("marked").to_pylist(), batch.column("frames")):
                frames = frames.as_py()
                draws = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
                n.append(frames[-1]["lines"] if frames else 0)
                rows.append(rearranged(frames, draws, 0 if marked else rate, suffix_first))
            form, prefix, middle, new = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([ids, pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                                              pa.array(middle, pa.int64()), pa.array(new, pa.list_(pa.binary()))],
                                             ["doc_id", "n", "form", "prefix_chars", "middle_chars", "frames"])

    return texts.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, frames array<binary>")


def with_digests(texts: DataFrame) -> DataFrame:
    """``filled_in_middle`` rows with the digests of the new text and of the old one, rebuilt from it, in place of the frames."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frames, forms = batch.column("frames").to_pylist(), batch.column("form").to_pylist()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(map(digest, frames), pa.string()),
                                              pa.array(map(digest, map(original_order, frames, forms)), pa.string())],
                                             ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"])

    return texts.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")


def filled_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange all documents for fill-in-the-middle training, and check that each can be rebuilt."""
    return with_digests(filled_in_middle(stored(framed_texts(spark.read.parquet(f"{folder}/documents.parquet")), "text-frames")))
