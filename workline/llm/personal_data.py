"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Over the whole
collection it is then counted which words share texts with the same value again and again.
A word reveals a value if most of the texts that use it hold the value; such words are
marked wherever these texts use them, so that removing the value alone does not leave it
guessable.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.llm.storage import stored
from workline.llm.words import BLANK

KINDS = ("email", "ip", "card", "phone")
#: Words on either side that tell one place from another.
AROUND = 3
#: Different places at which a word and a value must occur together; copied passages count once.
PLACES = 3
#: Least share of the different texts with a word that hold the value.
DISCLOSURE = 0.5
#: Bitmaps in which places are counted: three places look like fewer with a chance of about 5e-6.
MAPS = 4
#: Slots for hashes of words that are looked for; a task holds at most so many numbers.
SLOTS = 1 << 18
#: Rows that a task hands on at once.
ROWS = 50_000
#: Characters that do not belong to a word when they stand at its ends.
EDGES = ".,;:!?\"'()[]{}<>*#$%&|=+-/\\"

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits is taken whole or not at all, which keeps long runs cheap.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Around each @: the domain after it, then the longest local part since the last match."""
    done, at = 0, text.find("@")
    while at >= 0:
        m = DOMAIN.match(text, at + 1)
        if m:
            start = at
            while start > done and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                yield start, m.end()
                done = m.end()
        at = text.find("@", max(at + 1, done))


def _is_card(value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    return 13 <= len(digits) <= 19 and sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(reversed(digits))) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` in code points, by kind and place; matches of one kind do not overlap."""
    out = [("email", *span) for span in _emails(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in CARD.finditer(text) if len(m[0]) >= 13 and _is_card(m[0])]
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = pa.list_(pa.struct([("value", pa.int64()), ("n", pa.int64())]))
    for batch in batches:
        texts = [t.as_py() or "" for t in batch.column("text")]
        found = [personal_spans(t) for t in texts]
        said = [",".join(f"{k}:{s}:{e}" for k, s, e in f) for f in found]
        values = [Counter(_hash(f"{k} {t[s:e]}") for k, s, e in f) for t, f in zip(texts, found)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array([sum(x[0] == kind for x in f) for f in found], pa.int64()) for kind in KINDS),
             pa.array([hashlib.sha256(s.encode()).hexdigest() for s in said]), pa.array(said, pa.string()),
             pa.array([t if f else None for t, f in zip(texts, found)], pa.string()), pa.array([_hash(t) if f else None for t, f in zip(texts, found)], pa.int64()),
             pa.array([[{"value": v, "n": n} for v, n in c.items()] for c in values], held)],
            ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "base", "text", "copy", "held"])


def _uses(text: str) -> tuple[list[tuple[str, int, int]], list[str], dict[str, list[tuple[int, int, int]]]]:
    """Spans of the values in place order, the words of the text, and where each word stands outside the values.

    A use of a word is its number among the words of the text, and its span.
    """
    spans = sorted(personal_spans(text), key=lambda x: x[1:])
    words = [(m.start(), m.end(), m[0]) for m in WORDS.finditer(text)]
    ends, covered = [e for _, e, _ in words], set()
    for _, start, end in spans:
        k = bisect_left(ends, start + 1)
        while k < len(words) and words[k][0] < end:
            covered.add(k)
            k += 1
    uses: dict[str, list[tuple[int, int, int]]] = {}
    for k, (start, _, raw) in enumerate(words):
        word = raw.strip(EDGES)
        if k not in covered and any(c.isalpha() for c in word):
            left = start + len(raw) - len(raw.lstrip(EDGES))
            uses.setdefault(word.lower(), []).append((k, left, left + len(word)))
    return [(k, bisect_left(ends, s + 1), bisect_left(ends, e)) for k, s, e in ((f"{kind} {text[s:e]}", s, e) for kind, s, e in spans)], [w for *_, w in words], uses


def _together(text: str, values: set[int]) -> Iterator[tuple[int, str, list[int]]]:
    """Each of ``values`` with each word of its text, and the places of both.

    The first occurrence of the word goes with the first of the value, and so on, so that
    neither is counted twice.
    """
    spans, words, uses = _uses(text)
    around = lambda first, last: " ".join(words[max(0, first - AROUND) : first] + words[last + 1 : last + 1 + AROUND])
    at: dict[int, list[str]] = {}
    for said, first, last in spans:
        if (value := _hash(said)) in values:
            at.setdefault(value, []).append(around(first, last))
    most = max(map(len, at.values()), default=0)
    for word, used in uses.items():
        beside = [around(k, k) for k, *_ in used[:most]]
        for value, places in at.items():
            yield value, word, [_hash(f"{a}\n{b}") for a, b in zip(beside, places)]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["value", "word", *(f"map{k}" for k in range(MAPS))]
    kinds = [pa.int64(), pa.string(), *[pa.int64()] * MAPS]
    out: list[tuple] = []
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
    for batch in batches:
        for text, values in zip(batch.column("text"), batch.column("values")):
            for value, word, places in _together(text.as_py(), set(values.as_py())):
                maps = [0] * MAPS
                for place in places:
                    for k in range(MAPS):
                        place, bit = divmod(place, 63)
                        maps[k] |= 1 << bit
                out.append((value, word, *maps))
                if len(out) >= ROWS:  # also within a text that holds very many values
                    yield pack()
                    out = []
    if out:
        yield pack()


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For batches of ``row, text, words``: the spans of these words, as they are listed."""
    for batch in batches:
        said = []
        for text, words in zip(batch.column("text"), batch.column("words")):
            uses = _uses(text.as_py())[2]
            spans = sorted((a, b) for word in set(words.as_py()) for _, a, b in uses.get(word, ()))
            said.append(",".join(f"word:{a}:{b}" for a, b in spans))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(said, pa.string())], ["row", "words"])


def _texts_with(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``word, copy`` for every use of a ``wanted`` word in the collection.

    Words whose hash falls on none of the slots that wanted words take are left out before
    anything is shuffled; the slots are few enough for every task to hold them.
    """
    slot = F.pmod(F.xxhash64("word"), F.lit(SLOTS))
    used = (docs.select(F.xxhash64("text").alias("copy"), F.explode(F.split(F.lower("text"), f"{BLANK}+")).alias("word"))
            .select("copy", F.btrim("word", F.lit(EDGES)).alias("word")))
    return (used.withColumn("slot", slot).join(F.broadcast(wanted.select(slot.alias("slot")).distinct()), "slot", "left_semi")
            .join(wanted, "word", "left_semi").select("word", "copy"))


def revealing_words(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``value, word`` of the words that reveal a value.

    ``texts (text, values)`` has the different texts with values that occur often
    enough.  The different texts with a word are counted over the whole collection.
    """
    places = F.greatest(*(F.bit_count(F.bit_or(f"map{k}")) for k in range(MAPS)))
    pairs = texts.select("text", "values").mapInArrow(_pairs, "value long, word string, " + ", ".join(f"map{k} long" for k in range(MAPS)))
    often = stored(pairs.groupBy("value", "word").agg(F.count("*").alias("shared"), places.alias("places"))
                   .where(F.col("places") >= PLACES).select("value", "word", "shared"), "often-together")
    most = stored(often.groupBy("word").agg(F.max("shared").alias("most")), "words-often-together")
    # An estimate, wrong by 5 % as a rule, first leaves out words that are far too common to be counted exactly.
    rare = stored(_texts_with(docs, most).groupBy("word").agg(F.approx_count_distinct("copy", 0.05).alias("about")).join(most, "word")
                  .where(F.col("most") * 1.5 >= DISCLOSURE * F.col("about")).select("word"), "rare-words")
    exact = _texts_with(docs, rare).groupBy("word").agg(F.count_distinct("copy").alias("texts"))
    return often.join(exact, "word").where(F.col("shared") >= DISCLOSURE * F.col("texts")).select("value", "word")


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: counts of each kind, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end`` of all finds by kind and start, joined by commas,
    revealing words last as kind ``word``; ``base_sha256`` is the hash of that list
    without them.  A null text counts as empty.  Rows that share a ``doc_id`` are judged
    each by its own text.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    seen = stored(docs.mapInArrow(_scan, f"doc_id long, {counts}, base_sha256 string, base string, text string, copy long, "
                                         "held array<struct<value:long,n:long>>").withColumn("row", F.monotonically_increasing_id()), "personal-data")
    held = seen.where("text is not null").select("row", "copy", F.inline("held"))
    often = (held.groupBy("value", "copy").agg(F.max("n").alias("n")).groupBy("value").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= PLACES).select("value"))
    values = held.join(stored(often, "often-values"), "value").groupBy("row").agg(F.collect_list("value").alias("values"))
    texts = stored(seen.select("row", "copy", "text").join(stored(values, "values"), "row"), "texts-with-values")
    different = texts.join(texts.groupBy("copy").agg(F.min("row").alias("row")).select("row"), "row", "left_semi")
    words = (held.join(stored(revealing_words(docs, different), "revealing"), "value").groupBy("row").agg(F.collect_set("word").alias("words")))
    marked = texts.select("row", "text").join(words, "row").mapInArrow(_marked, "row long, words string")
    return (seen.drop("text", "copy", "held").join(stored(marked, "marked"), "row", "left")
            .select("doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256",
                    F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), F.when(F.col("words") != "", F.col("words"))).alias("spans")))


def sanitised(text: str, spans: str) -> str:
    """``text`` with values replaced by their kind and revealing words taken out."""
    found = sorted((int(s), int(e), kind) for kind, s, e in (x.split(":") for x in spans.split(",") if x))
    out, at = [], 0
    for start, end, kind in found:
        if start >= at:
            out += [text[at:start], "" if kind == "word" else f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with the words that reveal it."""
    return personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
