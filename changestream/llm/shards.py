"""Sharding by jump consistent hashing.

A key moves through a sequence of shards that depends on the key alone and
stays at the last one below the number of shards.  Adding a shard therefore
moves rows into the new shard only, about one in ``n`` of them, and no table
of ring positions is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm.scale import number_rows

#: Jumps tried at first.  A key makes about ln(n) jumps; the rare key that makes more goes on.
FIRST_JUMPS = 32


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key`` among ``shards``, from 0; null keys share one shard."""

    def jump(state: Column, _: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + F.lit(1)) / F.lit(float(2**53))
        further = F.least(F.floor((state["next"] + 1) / uniform), F.lit(shards).cast("long"))
        moved = F.struct(state["next"].alias("at"), further.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    first = F.aggregate(F.sequence(F.lit(1), F.lit(min(FIRST_JUMPS, shards))), start, jump)
    rest = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), first, jump)
    return F.when(first["next"] >= shards, first["at"]).otherwise(rest["at"]).cast("int")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in a shard by its id.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1, a null text has
    none), ``text_crc32`` (null text: that of an empty one), ``law``, ``shard``,
    ``slot`` (the place in the shard, gapless from 0) and ``grown_shard``, the
    shard once there is one more.  Rows that repeat an id share its shard and
    get slots of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col(id_col), shards).alias("shard"),
        jump_shard(F.col(id_col), shards + 1).alias("grown_shard"),
    )
    order = [F.col("id"), F.col("text_crc32")]
    return number_rows(placed, ["shard"], order, "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id") -> None:
    """Write the documents as Parquet with a folder ``shard=i`` for each shard.

    Several tasks write each folder, so a shard may be larger than a task can hold.
    """
    placed = docs.withColumn("shard", jump_shard(F.col(id_col), shards))
    placed.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards."""
    return assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), 16)
