"""From raw documents to packed training sequences.

Each stage reads what the one before it kept.  Quality rules come first because
they are cheapest for later stages, exact copies go before near copies, and the
mix of sources is set once their true sizes are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changestream.llm.exact_copies import drop_copies
from changestream.llm.near_copies import keep_one_of_each
from changestream.llm.packing import pack_documents
from changestream.llm.quality import keep_good
from changestream.llm.source_mix import mix_sources
from changestream.session import fresh_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word sequences."""
    return keep_one_of_each(docs, size=5, similarity=80)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All sources at equal weight, repeated or thinned out as that takes."""
    return mix_sources(docs).select("row.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; the result of each is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
