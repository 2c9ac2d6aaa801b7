"""Words and word shingles of whole texts, as 64-bit hashes that are equal on every machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Spark SQL pattern of one blank: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK = r"[\x20\x09-\x0D]"
#: The same characters, as Spark SQL's trim functions take them.
EDGE = " \t\n\v\f\r"
#: Spark SQL pattern of one word: a longest run of other characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text hashed in one step, so that its arrays stay near the processor.
STEP = 1 << 19
#: Bytes of the longest words that are hashed eight bytes at a time, all words of a step together.
LONG = 64
#: By number of bytes: the bits that these take of the eight read.
_TAKEN = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of a multiplicative hash)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and their bounds in it; a null has none."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    held = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if bounds[-1] > bounds[0] else np.empty(0, np.uint8)
    return held, bounds.astype(np.int64) - bounds[0]


def _edges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and where it ends; words end at the blanks of ``BLANK`` and with their text."""
    inside = (data != 32) & (data - np.uint8(9) > 4)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cut = bounds[(bounds > 0) & (bounds < len(data))]
    first[cut] = inside[cut]
    last[cut - 1] = inside[cut - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _steps(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``STEP`` bytes, or of one longer text."""
    a = 0
    while a < len(bounds) - 1:
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + STEP, "right")) - 1)
        yield a, b
        a = b


def word_counts(texts: pa.Array) -> np.ndarray:
    """Number of words of each text; a null has none."""
    data, bounds = _bytes(texts)
    counts = np.empty(len(texts), np.int64)
    for a, b in _steps(bounds):
        inner = bounds[a : b + 1] - bounds[a]
        counts[a:b] = np.diff(np.searchsorted(_edges(data[bounds[a] : bounds[b]], inner)[0], inner))
    return counts


def _word_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each word, A-Z lower-cased."""
    lower = np.zeros(len(data) + 8, np.uint8)
    np.bitwise_or(data, (data - np.uint8(65) < 26).view(np.uint8) << 5, out=lower[: len(data)])
    eight = np.ndarray(len(data) + 1, "<u8", lower, strides=(1,))  # the eight bytes from each place on
    size = end - first
    h = mixed(size.astype(np.uint64))
    rows = np.flatnonzero(size <= LONG)
    for k in range(0, LONG, 8):
        rows = rows[size[rows] > k]
        if not len(rows):
            break
        h[rows] = mixed(h[rows] + (eight[first[rows] + k] & _TAKEN[np.minimum(size[rows] - k, 8)]))
    for k in np.flatnonzero(size > LONG):
        h[k] = xxhash.xxh3_64_intdigest(lower[first[k] : end[k]])
    return h


def shingles(texts: pa.Array, n: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Sorted distinct hashes of the ``n``-word shingles of each text, A-Z lower-cased, some texts at a time.

    Yields ``a, b, hashes, bounds``: the hashes of texts a to b - 1 in one array, and
    the bounds of each text's own in it.  A text with fewer words has its whole
    sequence as its only shingle; a text without words (or a null) has none.
    """
    data, all_bounds = _bytes(texts)
    for a, b in _steps(all_bounds):
        held, bounds = data[all_bounds[a] : all_bounds[b]], all_bounds[a : b + 1] - all_bounds[a]
        first, end = _edges(held, bounds)
        h = _word_hashes(held, first, end)
        words = np.searchsorted(first, bounds)  # bounds of each text's words
        count = np.diff(words)
        bounds = np.concatenate([[0], np.cumsum(np.where(count > 0, np.maximum(count - n + 1, 1), 0))])
        out = np.empty(bounds[-1], np.uint64)
        for width in range(1, n + 1):
            of = np.flatnonzero(count == width if width < n else count >= n)
            each = np.diff(bounds)[of]
            to = np.arange(each.sum()) + np.repeat(bounds[of] - np.cumsum(each) + each, each)
            at = to + np.repeat(words[of] - bounds[of], each)
            mix = np.full(len(at), width, np.uint64)
            for k in range(width):
                mix = mixed(mix + h[at + k])
            out[to] = mix
        for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
            out[start:stop].sort()
        new = np.ones(len(out), bool)
        new[1:] = out[1:] != out[:-1]
        new[bounds[bounds < len(out)]] = True
        yield a, b, out[new], np.concatenate([[0], np.cumsum(new)])[bounds]
