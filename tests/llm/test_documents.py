"""Operators on documents, on small made-up rows with nulls, empty and repeated texts."""

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from workline.llm.components import components
from workline.llm.license_scan import DICE, TEMPLATES, Templates, found_licenses, known_wordings, scanned_licenses
from workline.llm.line_dedup import without_boilerplate
from workline.llm.mixing import mixed_documents, mixed_sources
from workline.llm.ngram_join import near_copy_groups, occurrence_links, without_near_copies
from workline.llm.packing import packed_sequences, packed_sequences_job
from workline.llm.personal_data import ROWS, _hash, _pairs, personal_data, personal_spans, sanitised
from workline.llm.quality_rules import admissible_rejections, good_documents, quality_verdicts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts() -> list:
    """Random words; copies with a few words changed; odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice((5, 60, 200)))]
        for changes in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts + [None, "", " \n\t ", "one", "ONE", "two words", "a b c", "\u00c9t\u00e9 \u00e9t\u00e9 x", "\u00e9t\u00e9 \u00e9t\u00e9 x"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, ("en", "de", None)[k % 3], f"s{k % 7}" if k % 10 else None, len(t or "")) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("kept")).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def groups_by_hand(texts, words, percent):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), group[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_copy_groups_match_comparing_all_pairs(docs, words, percent):
    found = sorted(map(tuple, near_copy_groups(docs, words, percent).collect()))
    assert found == groups_by_hand(made_up_texts(), words, percent)


def test_blocks_of_a_large_cell_compare_only_across():
    sets = [np.arange(k % 2, 100, dtype=np.uint64) for k in range(6)]
    assert occurrence_links(sets, np.array([0] * 6), 90) == [0] * 6
    assert occurrence_links(sets[:2], np.array([0, 1]), 90) == [0, 0]
    assert occurrence_links(sets[:3], np.array([0, 0, 1]), 90) == [0, 0, 0]


def test_one_document_of_each_group_stays(docs, nothing):
    kept = without_near_copies(docs.unionAll(docs.limit(3)), 3, 90)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for _, _, g in groups_by_hand(made_up_texts(), 3, 90)})
    assert without_near_copies(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(map(tuple, components(links).collect()))
    assert found == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def test_bound_is_the_binomial_tail(spark):
    def by_hand(n, share, error):
        total, k = 0.0, -1
        for i in range(n + 1):
            total += math.comb(n, i) * share**i * (1 - share) ** (n - i)
            if total > error:
                return k
            k = i
    cases = [(10, 0.1, 0.05), (60, 0.05, 0.05), (500, 0.02, 0.01), (3000, 0.01, 0.001)]
    for n, share, error in cases:
        got = spark.range(1).select(admissible_rejections(F.lit(n).cast("long"), share, F.lit(error))).first()[0]
        assert got == by_hand(n, share, error)


def test_cutoffs_spare_good_documents_and_catch_bad_ones(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for k in range(3000):  # made up: bad texts carry a symbol on every word
        bad = k % 5 == 0
        rows.append((k, " ".join("".join(rng.choice("abcdefghijkl") for _ in range(6)) + "#" * bad for _ in range(30)), "en", "s", 0))
        labels.append((k, int(not bad)))
    docs, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels[:2000], "doc_id long, quality int")
    verdicts = {r.doc_id: r.kept for r in quality_verdicts(docs, labels).collect()}
    assert verdicts == {k: k % 5 != 0 for k in range(3000)}
    assert good_documents(docs.withColumn("n_words", F.lit("x")), labels).columns == [*docs.columns, "n_words"]


def test_text_counts(spark, docs, nothing):
    text = "a b c d e f g h  i\na b c d e f g h\n\nx <|> y\nx <|> y"  # eight words repeat, and one line
    rows = spark.createDataFrame([(1, text, None, None, 0), (2, None, "en", "s", 0)], SCHEMA)
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    first, second = quality_verdicts(rows, labels).orderBy("doc_id").collect()
    assert tuple(first)[1:8] == (23, 27, 6, 1, 16, True, False)
    assert tuple(second)[1:8] == (0, 0, 0, 0, 0, True, False)
    assert quality_verdicts(nothing, labels).count() == 0


def test_shared_lines_stay_once(spark, nothing):
    rows = [(k, f"Own line {k}\n Accept all cookies \n\nlast {k}", "en", f"s{k}", 0) for k in range(30)]
    rows += [(40, None, "en", "s1", 0), (41, "accept all cookies", "en", "s1", 0), (None, "Accept all cookies", "en", "s2", 0)]
    rows += [(50 + k, "few sites", "en", f"s{k % 5}", 0) for k in range(20)]
    found = {r.doc_id: (r.text, r.n_removed_lines) for r in without_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0] == (rows[0][1], 0)
    assert found[7] == ("Own line 7\n\nlast 7", 1)
    assert found[40] == (None, 0) and found[41] == ("", 1) and found[None] == ("Accept all cookies", 0)
    assert all(found[50 + k] == ("few sites", 0) for k in range(20))
    assert without_boilerplate(nothing).count() == 0


def test_shared_lines_with_other_blanks_at_their_ends(spark):
    ends = ("", "\t", "\r", " ", "\f", "\v")
    rows = [(k, f"\tSubscribe now{ends[k % 6]}\nown {k}", "en", f"s{k}", 0) for k in range(10)]
    found = {r.doc_id: r.text for r in without_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {k: f"own {k}" if k else rows[0][1] for k in range(10)}


def test_mix_meets_its_targets(docs, nothing):
    rows = mixed_sources(docs).collect()
    assert [tuple(r) for r in sorted(rows, key=lambda r: r.doc_id)] == [tuple(r) for r in sorted(mixed_sources(docs).collect(), key=lambda r: r.doc_id)]
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 2 and target[s] <= 2 * size[s] + 1e-6 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sorted(target, key=lambda s: (s is None, s)))}
    open_ = {round(target[s] / weight[s], 6) for s in target if target[s] < 2 * size[s] - 1e-6}
    assert len(open_) <= 1  # sources below their limit share by weight
    assert mixed_documents(docs).columns == docs.columns
    assert mixed_sources(nothing).count() == 0


def test_packing_keeps_every_word_and_parts_copies(docs, nothing):
    rows = packed_sequences(docs, capacity=150).collect()
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    words, bins = defaultdict(int), defaultdict(list)
    for r in rows:
        words[r.doc_id] += r.n_words
        bins[r.sequence_id].append(r)
    assert words == {k: len(t.split()) for k, t in text.items() if t.split()}
    for held in bins.values():
        at = 0
        for r in sorted(held, key=lambda r: r.place):
            assert r.place == at
            at += r.n_words
        assert at <= 150
        texts = [text[r.doc_id] for r in held]
        assert len(set(texts)) == len(texts)
    assert packed_sequences(nothing).count() == 0


def test_near_copies_are_packed_apart(spark, tmp_path):
    words = [f"w{k}" for k in range(200)]
    texts = [" ".join(words), " ".join(words[:-1] + ["other"]), " ".join(words), "a text of its own"]
    rows = [(k if k != 2 else None, t, "en", f"s{k}", len(t)) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = packed_sequences_job(spark, str(tmp_path)).collect()
    assert len(found) == 4
    assert len({r.sequence_id for r in found if r.n_words == 200}) == 3


def test_texts_that_share_an_id_are_packed_once(spark, tmp_path):
    rows = [(1, "one text", "en", "a", 0), (1, "quite another text", "en", "b", 0), (2, "a third", "en", "c", 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted((r.doc_id, r.n_words) for r in packed_sequences_job(spark, str(tmp_path)).collect()) == [(1, 2), (1, 3), (2, 2)]


def test_many_values_in_one_text_are_handed_on_in_parts():
    # Made-up addresses for the test.
    text = " ".join(f"word{k} a{k}@b.org" for k in range(1000))
    values = [_hash(f"email a{k}@b.org") for k in range(1000)]
    batch = pa.RecordBatch.from_pydict({"text": [text], "values": [values]})
    sizes = [len(b) for b in _pairs(iter([batch]))]
    assert sum(sizes) == 1_000_000 and max(sizes) == ROWS


def test_personal_data_patterns():
    # Made-up values for the test.
    text = "x a.b@c.org, 10.0.0.1 and 999.1.1.1; card 4111 1111 1111 1111 or +1 (555) 010-9999."
    assert [(k, text[s:e]) for k, s, e in personal_spans(text)] == [
        ("email", "a.b@c.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert personal_spans("1" * 200_000 + "@" * 1000) == []


def test_words_that_reveal_a_value(spark, nothing):
    # Made up: one address, always near the same rare name, in different surroundings.
    rows = [(k, f"w{k} v{k} Zorblax, u{k} a@b.org t{k} s{k}", "en", "s", 0) for k in range(4)] + [(9, None, "en", "s", 0), (10, "plain text", "en", "s", 0)]
    found = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0].spans == "email:18:25,word:6:13" and found[0].n_email == 1
    assert found[0].base_sha256 == hashlib.sha256(b"email:18:25").hexdigest()
    assert sanitised(rows[0][1], found[0].spans) == "w0 v0 , u0 [email] t0 s0"
    assert found[9].spans == found[10].spans == ""
    assert personal_data(nothing).count() == 0


def test_revealing_words_in_copied_and_long_texts(spark):
    # Made up: names and addresses invented for the test.
    filler = lambda k, n: " ".join(f"f{k}x{i}" for i in range(n))
    places = " ".join(f"{filler(k, 9)} Quonzel q@b.org {filler(k + 5, 9)}" for k in range(3))
    letters = [f"Dear Zorblax, {filler(k, 30)} yours Zorblax {filler(k + 50, 30)} z@b.org" for k in range(10, 14)]
    texts = [places] * 9 + letters + [f"dear reader yours {k}" for k in range(9)]
    found = personal_data(spark.createDataFrame([(k, t, "en", "s", 0) for k, t in enumerate(texts)], SCHEMA)).collect()
    marked = {r.doc_id: [texts[r.doc_id][int(a) : int(b)] for kind, a, b in (x.split(":") for x in r.spans.split(",") if x) if kind == "word"] for r in found}
    assert [marked[k] for k in range(len(texts))] == [["Quonzel"] * 3] * 9 + [["Zorblax"] * 2] * 4 + [[]] * 9


def test_licences(spark, nothing):
    rows = [(1, "Some text.\nReleased under the *MIT* License!\nMore text.", "en", "s", 0), (2, TEMPLATES["isc"][0].replace("software", "software\n"), "en", "s", 0),
            (3, "The licence of the house was under the mat.", "en", "s", 0), (4, None, "en", "s", 0), (5, "", "en", "s", 0)]
    found = {r.doc_id: (r.licenses, [(x.start, x.end) for x in r.found]) for r in scanned_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1] == (["mit"], [(11, 44)])
    assert found[2][0] == ["isc"]
    assert found[3] == found[4] == found[5] == ([], [])
    assert scanned_licenses(nothing).count() == 0


def test_licences_within_longer_lines():
    known = Templates(known_wordings(), DICE)
    names = lambda text: [x["license"] for x in found_licenses(text, known)]
    text = "Copyright 2020 Acme. All rights reserved. And so on"
    assert [(x["license"], text[x["start"] : x["end"]]) for x in found_licenses(text, known)] == [("all-rights-reserved", "All rights reserved.")]
    assert names("Copyright 2020 Acme. Licensed under the MIT License.") == ["mit"]
    assert names("All rights reserved. " * 3) == ["all-rights-reserved"] * 3
    assert names("Use it under the GNU rules or with all the rights you reserved.") == []
    for name, texts in known_wordings().items():
        for wording in texts:
            line = "Some words before it " + " ".join(wording.split()) + " and some more after it"
            assert names(line) == [name]


def test_pipeline_keeps_the_columns_of_documents(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, root), re.sub(r"\W", "-", name))
        assert docs.columns == columns and docs.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, root).count() > 0
