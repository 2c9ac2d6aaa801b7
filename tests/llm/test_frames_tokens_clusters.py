"""Fill-in-the-middle texts, token counts and centroid clusters against plain versions, on made-up rows."""

import glob
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from workline.llm import centroids, fill_in_middle
from workline.llm.token_counts import counter, token_counts

DOCS = "doc_id long, text string, n_tokens string"


def made_up_texts() -> list:
    rng = random.Random(8)
    line = lambda: "".join(rng.choice("ab é\U0001f600") for _ in range(rng.randrange(9)))
    texts = ["\n".join(line() for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    return texts + [None, "", "\n", "\n\n", "no end", "end\n", "holds <S> itself", "x" * 300_000, "long line\n" * 30_000]


def filled_by_hand(doc_id, text) -> tuple:
    text = text or ""
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(h[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(lines), "plain", None, None, sha(text), sha(text)
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h4 % 100 < 50 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return doc_id, len(lines), form, len(p), len(m), sha(out), sha(text)


@pytest.mark.parametrize("size", [1, 30, fill_in_middle.FRAME])
def test_texts_filled_in_the_middle(spark, size):
    rows = [*enumerate(made_up_texts()), (None, "a\nb\nc"), (3, "another\ntext"), (3, "another\ntext")]
    rows = rows if size > 1 else [r for r in rows if len(r[1] or "") < 1000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], DOCS)
    found = fill_in_middle.with_digests(fill_in_middle.filled_in_middle(fill_in_middle.framed_texts(docs, size)))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted((filled_by_hand(*r) for r in rows), key=repr)
    assert fill_in_middle.framed_texts(docs.limit(0)).count() == 0


def test_only_cut_frames_are_opened(monkeypatch):
    text = b"".join(b"line %d\n" % k for k in range(1000))
    frames, opened = fill_in_middle.framed(text, 100), []
    real = fill_in_middle.decompress
    monkeypatch.setattr(fill_in_middle, "decompress", lambda data: opened.append(data) or real(data))
    part, chars = fill_in_middle.lines_between(frames, 101, 800)
    assert len(opened) <= 2 and b"".join(map(real, part)) == b"".join(b"line %d\n" % k for k in range(101, 800))
    assert chars == sum(map(len, map(real, part)))


def library_counts(name: str, texts: list[str]) -> list[int]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        return [len(SentencePieceProcessor(model_file=path).encode(t)) for t in texts]
    return [len(Tokenizer.from_file(path).encode(t, add_special_tokens=False)) for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_those_of_the_library(name):
    rng = random.Random(3)
    parts = ["a", "Word", "it's", "12", " ", "  ", "\n", "\t", "'", "<|endoftext|>", " ", "　", "\x1c", "\x85", "é", "_", "...", "́", "²", "١", "\U0001f600"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(60)] + ["", " ", "word " * 5000]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        assert counter(file.read(), os.path.splitext(name)[1])(texts) == library_counts(name, texts)


def test_only_texts_missing_in_the_cache_are_counted(spark, tmp_path):
    tokenizer, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), f"{tmp_path}/cache"
    texts = ["one text", "one text", None, "", "zwei Wörter", "w " * 600]
    docs = spark.createDataFrame([(k if k else None, t, "x") for k, t in enumerate(texts)] + [(1, "one text", "x")], DOCS)
    expected = sorted(((k or None, len((t or "").encode()), n, n > 512) for (k, t), n in
                       zip([*enumerate(texts), (1, "one text")], library_counts("byte_bpe_50k.json", [t or "" for t in texts + ["one text"]]))), key=repr)
    assert sorted(map(tuple, token_counts(docs, tokenizer, cache).collect()), key=repr) == expected
    assert spark.read.parquet(cache).count() == 4
    # Counts changed by hand show that they are looked up; a text stored twice counts once.
    spark.read.parquet(cache).withColumn("n_tokens", F.lit(1000)).write.partitionBy("tokenizer").parquet(f"{tmp_path}/changed")
    spark.read.parquet(f"{tmp_path}/changed").coalesce(1).write.mode("append").partitionBy("tokenizer").parquet(f"{tmp_path}/changed")
    more = docs.unionAll(spark.createDataFrame([(9, "a new text", "x")], DOCS))
    found = {(r.doc_id, r.n_tokens) for r in token_counts(more, tokenizer, f"{tmp_path}/changed").collect()}
    assert found == {(None, 1000), (1, 1000), (2, 1000), (3, 1000), (4, 1000), (5, 1000), (9, 3)}
    assert spark.read.parquet(f"{tmp_path}/changed").count() == 9
    assert token_counts(docs.limit(0), tokenizer, cache).count() == 0
    assert glob.glob(f"{cache}/tokenizer=*")


def clusters_by_hand(rows, k, rounds, width):
    """All distances in Python's integers."""
    kept = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows if v and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    draw = lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1])
    centres = [v for _, v in sorted(kept, key=draw)[:k]]
    place = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))
    for _ in range(rounds):
        where = [place(v)[1] for _, v in kept]
        for j in set(where):
            held = [v for (_, v), w in zip(kept, where) if w == j]
            centres[j] = [sum(x) // len(held) for x in zip(*held)]
    found = [(i, *reversed(place(v))) for i, v in kept]
    return [(i, j, d, sum(e for _, g, e in found if g == j), sum(e for *_, e in found), hashlib.sha256(",".join(map(str, centres[j])).encode()).hexdigest()) for i, j, d in found]


def test_clusters_match_comparing_all_centroids(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((30, 8))[rng.integers(0, 30, 400)] * 0.2 + rng.standard_normal((400, 8)) * 0.05
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(k, [float(k % 2)] * 8) for k in range(400, 420)]  # ties
    rows += [(5, x[5].tolist()), (None, [0.1] * 8), (500, None), (501, []), (502, [0.1] * 7), (503, [None] + [0.1] * 7), (504, [float("nan")] * 8), (505, [float("inf")] * 8)]
    vectors = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<double>, cluster string")
    for leading in (1, 3, 8):
        found = centroids.clustered_vectors(vectors, 12, 5, 8, leading=leading)
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(clusters_by_hand(rows, 12, 5, 8), key=repr)
    few = centroids.clustered_vectors(vectors.where("vec_id < 3"), 12, 5, 8)
    assert sorted(r.distance for r in few.collect()) == [0, 0, 0]
    assert centroids.clustered_vectors(vectors.limit(0)).count() == 0
