"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Each rule compares one measure of a text with a cutoff of the document's language.
Cutoffs are chosen on labelled documents: one is admissible if an exact binomial
bound shows, at the wanted confidence, that it rejects no more than a set share of
good documents.  All measures and bounds are Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workline.llm.storage import stored
from workline.llm.words import BLANK, WORD

#: Largest share of a language's good documents that all rules together may reject.
FALSE_REJECTION = 0.04
#: Probability that this is exceeded in any language.
ERROR = 0.05
#: Window of words whose repetition within a text counts.
REPEAT_WINDOW = 8
#: Measures are compared as whole steps of a thousandth, up to this many.
STEPS = 1000
#: Rules: measure in thousandths (high values are suspicious).
RULES = ("symbol_rate", "repeat_rate", "dup_line_rate", "capital_rate", "mark_rate")


def _bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _with_next(values: Column, gap: int, merge: Callable[[Column, Column], Column]) -> Column:
    """``merge`` of each element of an array and the one ``gap`` places on."""
    return _bound(values, lambda v: _bound(F.greatest(F.size(v) - gap, F.lit(0)), lambda n: F.zip_with(
        F.slice(v, 1, n), F.slice(v, gap + 1, n), merge)))


def _repeated_words(text: Column) -> Column:
    """Words covered by windows of eight words that occur twice or more; single spaces part the words of ``text``."""
    hashes = F.transform(F.split(text, " "), lambda w: F.xxhash64(w))
    for gap in (1, 2, 4):  # hashes of two, four and eight words
        hashes = _with_next(hashes, gap, lambda a, b: F.xxhash64(a, b))

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        # Neighbours in hash order hold equal windows; both places of each such pair count.
        twice = F.flatten(F.filter(_with_next(placed, 1, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
                                   lambda x: x.isNotNull()))
        gaps = _with_next(F.sort_array(F.array_distinct(twice)), 1, lambda a, b: F.least(b - a, F.lit(REPEAT_WINDOW)))
        return F.aggregate(gaps, F.lit(REPEAT_WINDOW), lambda total, g: total + g)

    return _bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0))).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of its texts; a null text counts as empty.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``, and the measures of ``RULES`` in thousandths.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    count = lambda characters: F.length(F.regexp_replace("_rare", f"[^{characters}]++", "")).cast("long")
    share = lambda part, whole: F.least(F.lit(STEPS), F.floor(STEPS * F.col(part) / F.greatest(F.col(whole), F.lit(1)))).cast("int")
    return (docs.withColumns({"_spaced": F.trim(F.regexp_replace(text, f"{BLANK}{{2,}}+|[\\x09-\\x0D]", " ")),
                              "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))})
            .withColumn("_rare", F.regexp_replace("_spaced", "[a-zß-ÿ .,]++", ""))  # little is left to count characters in
            .withColumn("word_chars", F.length(F.replace("_spaced", F.lit(" "), F.lit(""))).cast("long"))
            .withColumns({
                "n_words": F.when(F.col("_spaced") == "", 0).otherwise(F.length("_spaced") - F.col("word_chars") + 1).cast("long"),
                "n_symbols": count("#*$%&|<>"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeated_words(F.col("_spaced")),
                "n_capitals": count("A-ZÀ-Þ"),
                "n_marks": count("!?\\^~="),
            }).drop("_spaced", "_rare", "_lines")
            .withColumns({
                "symbol_rate": share("n_symbols", "word_chars"),
                "repeat_rate": share("n_repeat_words", "n_words"),
                "dup_line_rate": share("n_dup_lines", "n_lines"),
                "capital_rate": share("n_capitals", "word_chars"),
                "mark_rate": share("n_marks", "word_chars"),
            }).drop("n_lines", "n_capitals", "n_marks"))


def admissible_rejections(n: Column, share: float, error: Column) -> Column:
    """Most rejections among ``n`` good documents that still prove a rate below ``share``; -1 if none do.

    It is the largest k with P(Binomial(n, share) <= k) <= error, summed exactly in logarithms.
    """
    odds = F.log(F.lit(share / (1 - share)))
    start = F.struct((n * F.log(F.lit(1 - share))).alias("term"), (n * F.log(F.lit(1 - share))).alias("total"), F.lit(-1).cast("long").alias("k"))

    def step(state: Column, k: Column) -> Column:
        known = F.when(state["total"] <= F.log(error), k - 1).otherwise(state["k"])
        term = state["term"] + F.log((n - k + 1) / k) + odds
        top = F.greatest(state["total"], term)
        return F.struct(term.alias("term"), (top + F.log(F.exp(state["total"] - top) + F.exp(term - top))).alias("total"),
                        known.cast("long").alias("k"))

    return F.aggregate(F.sequence(F.lit(1).cast("long"), F.ceil(n * share).cast("long") + 1), start, step)["k"]


def risk_controlled_cutoffs(measured: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION,
                            error: float = ERROR) -> DataFrame:
    """``stratum, rule, cutoff``: reject a document whose measure exceeds the cutoff.

    ``measured`` has ``doc_id``, ``stratum`` and the measures; ``labels`` has ``doc_id``
    and ``quality`` (1 good, 0 bad; others are ignored).  The allowed share and the
    error are split over rules, the error also over strata.  Cutoffs of one rule are
    nested, so walking from the loosest to the tightest needs no further correction.
    Of the admissible cutoffs the one that rejects most bad documents net of good ones
    is taken, the loosest on ties; a stratum with too few good documents gets none.
    """
    marked = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .join(measured.select("doc_id", "stratum", *RULES), "doc_id"))
    tall = marked.select("stratum", "quality", F.explode(F.array(*(
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("value")) for r in RULES))).alias("m")).select("stratum", "quality", "m.*")
    steps = tall.groupBy("stratum", "rule", "value").agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    group = Window.partitionBy("stratum", "rule")  # at most STEPS + 1 rows each
    falling = group.orderBy(F.desc("value"))
    above = falling.rowsBetween(Window.unboundedPreceding, -1)
    strata = steps.agg(F.count_distinct("stratum").alias("strata"))
    tested = (steps.crossJoin(F.broadcast(strata))  # one row
              .withColumns({"lost": F.coalesce(F.sum("good").over(above), F.lit(0)), "caught": F.coalesce(F.sum("bad").over(above), F.lit(0)),
                            "n": F.sum("good").over(group),
                            # Anywhere up to the next value seen, the labelled documents fare alike: stay halfway.
                            "cutoff": F.floor((F.col("value") + F.coalesce(F.lag("value").over(falling), F.col("value"))) / 2)}))
    bound = (tested.select("stratum", "rule", "n", "strata").distinct()
             .withColumn("allowed", admissible_rejections(F.col("n"), false_rejection / len(RULES),
                                                          F.lit(error / len(RULES)) / F.col("strata"))))
    best = (tested.join(bound.select("stratum", "rule", "allowed"), ["rule", "stratum"]).where("lost <= allowed and caught > lost")
            .groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct(F.col("caught") - F.col("lost"), "value")).alias("cutoff")))
    return best


def _stratum(docs: DataFrame, name: str) -> Column:
    return F.coalesce(docs[name].cast("string"), F.lit(""))


def _cutoff_maps(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``stratum, cutoffs``: the cutoffs of each stratum by rule."""
    entry = F.struct("rule", "cutoff")
    return stored(risk_controlled_cutoffs(measured, labels).groupBy("stratum")
                  .agg(F.map_from_entries(F.collect_list(entry)).alias("cutoffs")), "cutoffs")  # one entry a rule


def _judged(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``."""
    beyond = F.lit(False)
    for rule in RULES:
        beyond = beyond | F.coalesce(F.col(rule) > F.col("cutoffs")[rule], F.lit(False))
    return (measured.join(cutoffs, "stratum", "left")
            .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & ~beyond))


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row per row of ``docs``: its ``doc_id``, counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 20 words or with over 30 % of their words in
    repeated windows; ``kept`` is false for those and for documents beyond a cutoff of
    their stratum.  A null stratum is one of its own.  Repeated rows are judged alike.
    An unlabelled collection has no cutoffs, so that only the base rules apply.
    """
    measured = stored(text_measures(docs.select("doc_id", "text", _stratum(docs, stratum).alias("stratum"))).drop("text"), "measures")
    return _judged(measured, _cutoff_maps(measured, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *RULES)


def good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with all their columns.

    Texts are measured once for the cutoffs and again while they are filtered, so that
    no text has to be shuffled.
    """
    row = F.struct(*(docs[c] for c in docs.columns)).alias("_row")
    named = docs.select("doc_id", "text", _stratum(docs, stratum).alias("stratum"))
    cutoffs = _cutoff_maps(stored(text_measures(named).drop("text"), "measures"), labels)
    judged = _judged(text_measures(docs.select("text", _stratum(docs, stratum).alias("stratum"), row)), cutoffs)
    # A filter on the verdict itself would move below the measures and compute them a second time.
    return (judged.select(F.explode_outer(F.when(F.col("kept"), F.array("_row"))).alias("_row"))
            .where("_row is not null").select("_row.*"))


def quality_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by rules whose cutoffs are certified on the labelled ones."""
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
