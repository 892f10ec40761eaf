"""Topic bookkeeping: read positions, lag, partition health, keyed placement.

Committed positions come from a log of commits (``group_id, topic,
partition, committed_offset, committed_at``); a group's position on a
partition is its latest commit, ties broken by the larger offset.  Rewinds
are valid positions.  Topic names compare exactly.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changestream.names import CHANGE_TOPIC

DEFAULT_BUCKET = 1 << 16


def committed_positions(commits: DataFrame, topic: str = CHANGE_TOPIC,
                        group: str | None = None) -> DataFrame:
    """``group_id, partition, committed_offset, committed_at``: latest commit per
    group and partition.  The aggregate is a partial ``max`` of a struct, so a
    group committing millions of times never gathers its commits in one task."""
    rows = commits.filter(F.col("topic") == F.lit(topic))
    if group is not None:
        rows = rows.filter(F.col("group_id") == F.lit(group))
    latest = F.max(F.struct(F.col("committed_at").alias("t"), F.col("committed_offset").alias("o")))
    return (rows.groupBy("group_id", "partition").agg(latest.alias("_c"))
            .select("group_id", "partition", F.col("_c.o").alias("committed_offset"),
                    F.col("_c.t").alias("committed_at")))


def log_end(records: DataFrame) -> DataFrame:
    """``partition, log_end``: the next offset to be written (largest + 1)."""
    return records.groupBy("partition").agg((F.max("offset") + 1).alias("log_end"))


def consumer_lag(records: DataFrame, commits: DataFrame, topic: str = CHANGE_TOPIC) -> DataFrame:
    """``group_id, partition, committed_offset, log_end, lag`` for partitions with both."""
    pos = committed_positions(commits, topic)
    return (pos.join(log_end(records), "partition")
            .select("group_id", "partition", "committed_offset", "log_end",
                    (F.col("log_end") - F.col("committed_offset")).alias("lag")))


def start_positions(records: DataFrame, commits: DataFrame, group: str, topic: str = CHANGE_TOPIC) -> DataFrame:
    """``partition, committed_offset`` where a group starts: its latest commit, else the partition's end."""
    ends = log_end(records)
    return (committed_positions(commits, topic, group).join(ends, "partition", "full")
            .select("partition", F.coalesce("committed_offset", "log_end").alias("committed_offset")))


def resume_from(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after each partition's position; partitions without one give
    nothing.  ``positions`` has ``partition, committed_offset``: one row per
    topic partition, a table bounded by the partition count.  It is broadcast
    whatever its estimated size, because dealing the records out by partition
    would send each topic partition to one task."""
    start = positions.select("partition", F.col("committed_offset").alias("_start"))
    return (records.join(F.broadcast(start), "partition")
            .filter(F.col("offset") >= F.col("_start"))
            .drop("_start"))


def resume_or_earliest(records: DataFrame, positions: DataFrame | None) -> DataFrame:
    """Records from stored positions; partitions without one start at the earliest offset."""
    if positions is None:
        return records
    start = positions.select("partition", F.col("committed_offset").alias("_start"))
    return (records.join(F.broadcast(start), "partition", "left")
            .filter(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
            .drop("_start"))


def next_positions(records: DataFrame, group: str, topic_name: str = CHANGE_TOPIC) -> DataFrame:
    """Commit rows for a group that has read ``records``: per partition, largest offset + 1."""
    return (records.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset"))
            .select(F.lit(group).alias("group_id"), F.lit(topic_name).alias("topic"), "partition",
                    "committed_offset", F.current_timestamp().alias("committed_at"),
                    F.lit(None).cast("string").alias("metadata")))


def kafka_starting_offsets(positions: DataFrame, topic_name: str) -> str:
    """``startingOffsets`` JSON for Spark's Kafka source from ``partition,
    committed_offset`` rows, e.g. ``{"change.recent":{"0":42,"1":7}}``.

    Positions are one row per topic partition, so collecting them is bounded by
    the partition count; the connector needs them as text on the driver.
    """
    rows = positions.select("partition", "committed_offset").collect()
    return json.dumps({topic_name: {str(r.partition): int(r.committed_offset) for r in rows}},
                      separators=(",", ":"), sort_keys=True)


def read_or_save_positions(spark, path: str, compute) -> DataFrame:
    """Positions saved at ``path``; computed by ``compute()`` and saved on the first run."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        compute().write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)


def partition_summary(records: DataFrame) -> DataFrame:
    """Per partition: records, distinct offsets, offset range, gaps, repeats, time range.

    Distinct offsets are counted exactly: offsets are first reduced per
    ``(partition, offset)`` (a partial aggregate), then summed per partition.
    """
    per_offset = (records.groupBy("partition", "offset")
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_t0"),
                       F.max("timestamp").alias("_t1")))
    s = per_offset.groupBy("partition").agg(
        F.sum("_n").alias("records"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("_t0").alias("first_time"),
        F.max("_t1").alias("last_time"),
    )
    return s.select(
        "partition", F.col("records").cast("long").alias("records"), "distinct_offsets",
        "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")).alias("gaps"),
        (F.col("records") - F.col("distinct_offsets")).cast("long").alias("repeated"),
        "first_time", "last_time",
    )


def delivery_report(records: DataFrame) -> DataFrame:
    """``key, records, partitions``: records per key and distinct partitions reached.

    Reduced per ``(key, partition)`` first, so a hot key is pre-summed per task
    and its distinct partitions are at most the topic's partition count.
    """
    per_pair = records.groupBy("key", "partition").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy("key").agg(F.sum("_n").cast("long").alias("records"),
                                       F.count(F.lit(1)).alias("partitions"))


def key_partition(key: F.Column, n: int, fallback: F.Column) -> F.Column:
    """Partition of a keyed record: a hash of the key modulo ``n``; records
    without a key are spread by ``fallback`` (for example their input position)."""
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(n))).otherwise(
        F.pmod(F.xxhash64(fallback), F.lit(n))).cast("int")


def assign_offsets(rows: DataFrame, seq_cols: list[str], bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Give each row a dense ``offset`` within its ``partition``, growing with the
    input sequence ``seq_cols`` (lexicographic; the last column numeric).

    Offsets are a count of earlier rows in the same partition.  A hot partition
    is split by input position into buckets of ``bucket_size``: rows are counted
    per (partition, bucket), the counts of earlier buckets are summed over that
    small table, and each bucket numbers its own rows.  No task numbers more
    than one bucket.
    """
    *lead, last = seq_cols
    bucket_cols = [F.col(c) for c in lead] + [F.floor(F.col(last) / F.lit(bucket_size)).cast("long")]
    b = rows.withColumn("_b", F.struct(*bucket_cols))
    counts = b.groupBy("partition", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("partition").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("partition", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("partition", "_b").orderBy(*seq_cols)
    return (b.join(base, ["partition", "_b"])
            .withColumn("offset", (F.col("_base") + F.row_number().over(inside) - 1).cast("long"))
            .drop("_b", "_base"))
