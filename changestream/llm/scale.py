"""Helpers that keep corpus jobs even: guarded broadcasts and row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.session import checkpoint_root

#: A lookup table of at most this many rows is broadcast.
BROADCAST_ROWS = 100_000
#: A group of rows is numbered in this many independent blocks.
BLOCKS = 1024


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the files."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, spread: Column, salts: int = 64) -> DataFrame:
    """Inner join of ``rows`` with a ``lookup`` that has one row for each ``key``.

    A lookup of at most ``BROADCAST_ROWS`` rows is broadcast.  A larger one is
    repeated for each of ``salts`` salts, so that the rows of a frequent key
    are dealt by a hash of ``spread`` over as many tasks.  ``lookup`` should be
    cheap to read twice.
    """
    if lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key)
    salted = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    return dealt.join(salted, [key, "_salt"]).drop("_salt")


def number_rows(rows: DataFrame, group: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in no special order.

    Rows are dealt into blocks by a hash of ``order``; each block is numbered on
    its own and starts where the blocks before it end, so a group that holds
    most rows is still numbered by many tasks.
    """
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(BLOCKS)).cast("int"))
    keys = [*group, "_block"]
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        dealt.withColumn("_inside", inside)
        .join(starts, keys)
        .withColumn(name, F.col("_start") + F.col("_inside") - 1)
        .drop("_block", "_inside", "_start")
    )
