"""Words and shingles of many texts at a time, against plain versions, on made-up random texts."""

import random
import re
import sys

import pyarrow as pa
import pytest

from workline.llm import ngram_join, words


def made_up_texts() -> list:
    rng = random.Random(1)
    parts = ["a", "B", "É", "ß", "\x00", "\x1c", "\x85", "Y" * 8, "日本" * 9, "x" * 70, *" \t\n\x0b\x0c\r", "  "]
    return [None, "", " "] + ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(1500)]


@pytest.mark.parametrize("step", [4, 1_000, words.STEP])
@pytest.mark.parametrize("n", [1, 3, 5])
def test_shingles_and_counts(monkeypatch, step, n):
    monkeypatch.setattr(words, "STEP", step)
    texts = made_up_texts()
    for array in (pa.array(texts), pa.array(["cut off", *texts, "this too"])[1:-1]):
        assert words.word_counts(array).tolist() == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
        hashes_of, set_of, done = {}, {}, 0
        for a, b, hashes, bounds in words.shingles(array, n):
            assert a == done
            done = b
            for text, start, stop in zip(texts[a:b], bounds, bounds[1:]):
                w = (text or "").encode().lower().split()
                plain = frozenset(tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))) if w else frozenset()
                found = hashes[start:stop].tolist()
                assert found == sorted(set(found)) and len(found) == len(plain)
                assert hashes_of.setdefault(plain, found) == found and set_of.setdefault(tuple(found), plain) == plain
        assert done == len(texts)


def test_texts_are_hashed_together():
    """Sketching takes few calls a text, whatever its words; hashing text by text takes dozens."""
    batch = pa.record_batch({"doc_id": list(range(2000)), "text": [f"text {k} has these made-up words" for k in range(2000)]})
    calls = 0

    def count(frame, event, arg):
        nonlocal calls
        calls += event in ("call", "c_call")

    before = sys.getprofile()
    sys.setprofile(count)
    try:
        sketched = list(ngram_join._sketches(3)(iter([batch])))
    finally:
        sys.setprofile(before)
    assert sum(part.num_rows for part in sketched) == 2000
    assert calls < 3 * 2000
