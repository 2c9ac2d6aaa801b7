"""Removal of boilerplate lines: lines that many different sites carry.

How many sites carry a line is first estimated with HyperLogLog sketches, which the
aggregation merges per line hash.  Only lines whose estimate lies near the limit get an
exact distinct count.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.llm.storage import stored
from workline.llm.words import EDGE, WORD

#: A line on this many sites or more is boilerplate.
MIN_SITES = 6
#: Relative standard error of the sketches.
SKETCH_ERROR = 0.1
#: Estimates within this factor of the limit, over ten standard errors, are counted exactly.
NEAR = 2.0


def _hash(line: Column) -> Column:
    """Hash of a line, blanks at its ends and case aside."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(EDGE))))


def _hashes(text: Column) -> Column:
    """Hash of each line; null for lines without a word."""
    return F.transform(F.split(text, "\n"), lambda x: F.when(x.rlike(WORD), _hash(x)))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line, keeper`` for each line hash that at least ``min_sites`` sites carry.

    ``lines`` has ``doc_id, site, line``; a null site is no site.  ``keeper`` is the
    smallest document with the line.
    """
    # A line that one site repeats on very many pages is a single row from here on.
    places = stored(lines.groupBy("line", "site").agg(F.min("doc_id").alias("keeper")), "line-sites")
    spread = stored(places.groupBy("line").agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"), F.min("keeper").alias("keeper"))
                    .where(F.col("sites") >= min_sites / NEAR), "line-spread")
    near = spread.where(F.col("sites") < min_sites * NEAR)
    exact = (places.join(near.select("line"), "line").groupBy("line").agg(F.count("site").alias("sites"))
             .where(F.col("sites") >= min_sites))
    return stored(spread.where(F.col("sites") >= min_sites * NEAR).select("line", "keeper")
                  .unionAll(near.join(exact.select("line"), "line").select("line", "keeper")), "boilerplate")


def without_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``n_removed_lines``.

    The smallest ``doc_id`` that carries a boilerplate line keeps it, so no text is lost
    from the collection.  Every row stays, one made up of boilerplate with an empty text.
    Blank lines stay; null texts and rows without ``doc_id`` are unchanged.  Rows that
    share a ``doc_id`` lose the same lines.  Other columns pass through; one that is
    already named ``n_removed_lines`` is replaced.
    """
    lines = stored(docs.where("doc_id is not null").select("doc_id", F.col(site).cast("string").alias("site"),
                                                           F.explode(_hashes(F.col("text"))).alias("line"))
                   .where("line is not null"), "lines")
    removed = (lines.join(boilerplate_lines(lines, min_sites), "line").where("doc_id <> keeper").groupBy("doc_id")
               .agg(F.collect_set("line").alias("lines")))
    listed = stored(removed.select(F.col("doc_id").alias("_cut_doc"), F.col("lines").alias("_cut_lines")), "removed-lines")
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.coalesce(
        F.array_contains("_cut_lines", _hash(x)), F.lit(False)))
    joined = docs.drop("n_removed_lines").join(listed.hint("merge"), F.col("doc_id") == F.col("_cut_doc"), "left")
    return (joined.withColumn("_cut_kept", F.when(F.col("_cut_doc").isNotNull(), kept))
            .withColumn("n_removed_lines", F.coalesce(F.size(F.split("text", "\n")) - F.size("_cut_kept"), F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("_cut_kept").isNotNull(), F.array_join("_cut_kept", "\n")).otherwise(F.col("text")))
            .drop("_cut_doc", "_cut_lines", "_cut_kept"))


def without_boilerplate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that six or more sources share."""
    return without_boilerplate(spark.read.parquet(f"{folder}/documents.parquet"))
