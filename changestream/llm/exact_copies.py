"""Exact deduplication by sorting content.

Normalised texts are range-partitioned by sampled splitters and sorted, so
equal texts lie next to each other and are compared whole with their
neighbours.  The sort key ends in a salt of the document id, which lets the
splitters cut through a text with very many copies; the runs that such a text
is cut into are joined up by digest, at most ``SALTS`` of them for any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changestream.llm.scale import cut_lineage

SALTS = 64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _sorted_runs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows in content order: ``row``, ``id``, ``digest``, ``salt`` and ``place`` in the run."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    normal = lower_ascii(F.col("_text"))
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text.alias("_text")).select(
        "row",
        "id",
        "_text",
        F.substring(normal, 1, 16).alias("head"),
        F.xxhash64(normal).alias("hash"),
        F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int").alias("salt"),
    )
    ranged = keyed.repartitionByRange("head", "hash", "salt").withColumn("normal", normal)
    run = Window.partitionBy("head", "hash", "salt", "normal").orderBy(F.col("id").desc_nulls_last())
    return ranged.withColumn("place", F.row_number().over(run)).select(
        "row", "id", F.sha2("normal", 256).alias("digest"), "salt", "place"
    )


def _kept_by_run(runs: DataFrame) -> DataFrame:
    """For each run of a text: the id that stays and the size of the whole group."""
    text = Window.partitionBy("digest")
    return (
        runs.groupBy("digest", "salt")
        .agg(F.max("id").alias("top"), F.count("*").alias("size"))
        .select(
            "digest",
            "salt",
            F.max("top").over(text).alias("keep_id"),
            F.sum("size").over(text).alias("group_size"),
        )
    )


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that its group of equal texts keeps.

    Texts are equal when they are identical after lower-casing A to Z; a null
    text counts as empty.  The largest id of a group stays.  Of rows that
    repeat that id exactly one is kept; a null id stays only if its group has
    no other.  Returns the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.
    """
    rows = cut_lineage(_sorted_runs(docs, id_col, text_col).drop("row"))
    return rows.join(_kept_by_run(rows), ["digest", "salt"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        ((F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one for each text, with their own columns."""
    tops = _sorted_runs(docs, id_col, text_col).filter("place = 1")
    text = Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last())
    return tops.withColumn("place", F.row_number().over(text)).filter("place = 1").select("row.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies over all documents."""
    return label_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
