"""From raw documents to packed training sequences, one written table after another.

Run it on a cluster with ``corpus_pipeline.run(spark, folder)``.  Each stage reads what
the one before it wrote, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.llm.line_dedup import without_boilerplate
from workline.llm.mixing import mixed_documents
from workline.llm.ngram_join import without_near_copies
from workline.llm.packing import packed_sequences
from workline.llm.quality_rules import good_documents
from workline.llm.storage import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the certified rules reject."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many sources share; ``n_chars`` follows the text."""
    return without_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of fixed length."""
    return packed_sequences(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_boilerplate_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
