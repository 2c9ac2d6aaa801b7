"""Token counts of texts, with a cache of counts by digest.

The SHA-256 of a text and that of the tokenizer name a count for good.  A run looks its
texts up in the cache, gives only the different texts that are missing there to the
tokenizer, and appends their counts.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.llm.storage import stored
from workline.session import scratch_root

#: Tokens above which a document is marked.
LIMIT = 512
#: Pieces of text whose counts a worker remembers before it starts over.
REMEMBERED = 500_000
#: Texts given to the tokenizer at once.
TEXTS = 256
#: A space before a visible character: byte-level tokenizers always start a new token there.
BEFORE_WORD = re.compile(r" (?=[!-~\w])")
#: Byte-level tokenizers write bytes as visible characters: those that are none in Latin-1 as the characters from 256 on.
BYTES = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}
CACHE = "tokenizer string, content binary, n_tokens long"


class PieceCounts(dict):
    """Token count of each piece of text, computed once for those that keep coming back."""

    def __init__(self, count: Callable[[str], int]):
        super().__init__()
        self.count = count

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[piece] = self.count(piece)
        return value


def _splits_at_spaces(tokenizer) -> bool:
    """Whether a text's count is the sum of its pieces' counts (byte level, and added tokens leave blanks alone)."""
    from tokenizers import pre_tokenizers

    first = tokenizer.pre_tokenizer
    return (tokenizer.normalizer is None and isinstance(first, pre_tokenizers.ByteLevel) and first.use_regex and not first.add_prefix_space
            and not any(t.lstrip or t.rstrip or t.single_word or " " in t.content for t in tokenizer.get_added_tokens_decoder().values()))


@lru_cache(maxsize=1)  # kept by the worker process from task to task
def counter(model: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """Function that counts the tokens of texts, for the content of a ``.json`` or ``.model`` file.

    No tokens are added at the ends, nothing is cut or padded, and the names of special
    tokens inside a text are treated as the tokenizer's library does by default.
    """
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    if kind != ".json":
        raise ValueError(f"no tokenizer library for {kind!r} files: use .json or .model")
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _splits_at_spaces(tokenizer):
        return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    model_of = tokenizer.model

    def count_piece(piece: str) -> int:
        word = piece.rstrip(punctuation)
        if word.removeprefix(" ").isalpha() and not any(a in piece for a in added):
            # Letters, then marks: two units for certain, so the slow search for units can be left out.
            return sum(len(model_of.tokenize(unit.encode().decode("latin-1").translate(BYTES))) for unit in (word, piece[len(word) :]) if unit)
        return len(tokenizer.encode(piece, add_special_tokens=False))

    known = PieceCounts(lambda piece: count_piece(" " + piece))

    def count(text: str) -> int:
        first, *others = BEFORE_WORD.split(text)
        return count_piece(first) + sum(map(known.__getitem__, others))

    return lambda texts: [count(text) if text else 0 for text in texts]


def _counted(shared, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(shared.value, kind)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                texts = [t.as_py().decode("utf-8", "replace") for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("content"), pa.array(count(texts), pa.int64())], ["content", "n_tokens"])

    return run


def token_counts(docs: DataFrame, tokenizer: str, cache: str, limit: int = LIMIT, same: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is a file that the driver can read; tasks get its content from there.
    ``cache`` is a shared folder, made if absent; runs may share it, also at the same time.
    ``same`` gives texts that the tokenizer cannot tell apart one form (say ``F.lower`` for
    one that lower-cases), so that they are counted once.

    A null text counts as empty.  Repeated rows, and rows that share a ``doc_id``, are
    each counted by their own text; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    # Where texts are copies, the row with the lowest number is the one that goes to the tokenizer.
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "doc_id", "text", F.unhex(F.sha2(same(F.col("text")), 256)).alias("content"), F.coalesce("doc_id", F.lit(0)).alias("number"))
    keys = stored(docs.select("doc_id", "content", "number", F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")

    spark.createDataFrame([], CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache)
    # Runs at the same time may both have added a text.
    known = (spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
             .groupBy("content").agg(F.min("n_tokens").alias("n_tokens")))
    contents = stored(keys.groupBy("content").agg(F.min("number").alias("number")).join(known, "content", "left"), "text-contents")
    missing = contents.where("n_tokens is null").select("content", "number")
    new = stored(docs.join(missing, ["content", "number"], "left_semi").select("content", F.col("text").cast("binary").alias("text"))
                 .mapInArrow(_counted(spark.sparkContext.broadcast(model), os.path.splitext(tokenizer)[1]), "content binary, n_tokens long")
                 .dropDuplicates(["content"]), "new-token-counts")
    new.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    counts = contents.where("n_tokens is not null").select("content", "n_tokens").unionAll(new)
    return keys.join(counts, "content").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts_job(spark: SparkSession, folder: str, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """Token counts of all documents.

    The default tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR``
    names.  Without a ``cache`` the run starts with an empty one of its own.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache = cache or f"{scratch_root(spark)}/token-cache-{uuid.uuid4().hex}"
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, cache)
