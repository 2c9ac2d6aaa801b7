"""Operators on documents against plain versions of the same rules, on made-up random texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from workline.llm.line_dedup import without_boilerplate
from workline.llm.mixing import MOST, TOTAL, WEIGHTS, mixed_sources
from workline.llm.personal_data import personal_spans
from workline.llm.quality_rules import text_measures

BLANKS = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts_by_hand(text) -> tuple:
    words = WORD.findall(text or "")
    windows = defaultdict(list)
    for k in range(len(words) - 7):
        windows[tuple(words[k:k + 8])].append(k)
    repeated = {k + j for places in windows.values() if len(places) > 1 for k in places for j in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("seed", range(3))
def test_quality_counts(spark, seed):
    rng = random.Random(seed)
    words = ["a", "b", "É", "ß#", "$%&", " ", "😀", "\x85", "<x>", "　", "é", "\x1c"]
    texts = [None, "", BLANKS, "a" * 5000, "a " * 3000]
    for _ in range(400):
        few = rng.sample(words, rng.randint(1, 4))
        texts.append("".join(rng.choice(few) + rng.choice([" ", " ", " ", "\n", "\t", "  ", "\r\n", "\x0b"]) for _ in range(rng.randrange(60))))
    found = text_measures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts_by_hand(texts[r.doc_id]), repr(texts[r.doc_id])


def test_lines_that_many_sites_share(spark):
    rng = random.Random(1)
    line = lambda: rng.choice(["", " ", "\t"]) + rng.choice([f"Line {rng.randrange(40)}", f"LINE {rng.randrange(40)}", "", " "]) + rng.choice(["", " ", "\r"])
    docs = [(k, "\n".join(line() for _ in range(rng.randrange(8))) if k % 17 else None, rng.choice(["a", "b", "c", "d", "e", "f", "g", None])) for k in range(150)]
    key = lambda text: text.strip(BLANKS).lower()
    sites, keeper = defaultdict(set), {}
    for k, text, site in docs:
        for part in (text or "").split("\n"):
            if key(part):
                sites[key(part)] |= {site} - {None}
                keeper.setdefault(key(part), k)
    stays = lambda k, part: not key(part) or len(sites[key(part)]) < 6 or keeper[key(part)] == k
    wanted = {k: text if text is None else "\n".join(part for part in text.split("\n") if stays(k, part)) for k, text, _ in docs}
    found = without_boilerplate(spark.createDataFrame(docs, "doc_id long, text string, source string"), min_sites=6).collect()
    assert {r.doc_id: r.text for r in found} == wanted
    assert any(wanted[k] != text for k, text, _ in docs) and any(0 < len(s) < 6 for s in sites.values())


@pytest.mark.parametrize("seed", range(3))
def test_targets_by_filling_source_after_source(spark, seed):
    rng = random.Random(seed)
    names = ["B", "a", "é", "z", "Z", "\U0001F600", "￮", None]
    docs = [(k, rng.choice(names[:2] if k % 3 else names), "w " * rng.randrange(30)) for k in range(300)]
    sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len(text.split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[k % len(WEIGHTS)] for k, s in enumerate(order)}
    target, left = {}, TOTAL * sum(sizes.values())
    while True:
        share = left / sum(weight[s] for s in order if s not in target)
        full = [s for s in order if s not in target and weight[s] * share > MOST * sizes[s]]
        if not full:
            break
        target |= {s: MOST * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
    target = {s: weight[s] * share for s in order if s not in target} | target
    found = mixed_sources(spark.createDataFrame(docs, "doc_id long, source string, text string")).collect()
    taken = Counter()
    for r in found:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source] and 0 <= r.taken <= MOST * r.size
        taken[r.source] += r.taken
    assert len(found) == len(docs) and all(abs(taken[s] - target[s]) <= 30 for s in order)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if k % 2 else 1) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def spans_by_hand(text: str) -> list:
    digits = lambda value: re.sub("[^0-9]", "", value)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)}
    return [(kind, m.start(), m.end()) for kind, (pattern, holds) in rules.items() for m in re.finditer(pattern, text) if holds(m[0])]


def test_personal_data_patterns_on_random_texts():
    rng = random.Random(2)
    found = Counter()
    for _ in range(60_000):
        signs = rng.choice(["a1@.-", "0123456789 -", "12.", "+0123456789 ().-", "aé1@.+ ٣-5", "0 1-2.3@b+4\n"])
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(45)))
        wanted = spans_by_hand(text)
        assert [tuple(s) for s in personal_spans(text)] == wanted, repr(text)
        found.update(kind for kind, *_ in wanted)
    assert min(found[kind] for kind in ("email", "ip", "card", "phone")) > 100
