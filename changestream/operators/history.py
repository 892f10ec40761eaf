"""A keyed topic as a table of periods in which each key kept one value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keyed_history(messages: DataFrame, bucket: str = "hour") -> DataFrame:
    """``key, value, valid_from, valid_to`` (excluded, null while the value holds).

    A key's records are ordered by time, then offset, then partition; of several at
    one time the last counts.  A repeated value starts no new period, and a null
    value ends one without starting another.  Records without a key are ignored.

    A key may hold a third of all records, so its history is not put in order as a whole.
    Records are compared within each ``bucket`` of time, and only a bucket's
    last value and first change are compared with those of the key's other buckets.
    """
    last = F.max(F.struct("offset", "partition", "value")).alias("last")
    rows = (messages.filter(F.col("key").isNotNull()).groupBy("key", "timestamp").agg(last)
            .select("key", F.date_trunc(bucket, "timestamp").alias("bucket"), "timestamp",
                    F.struct(F.col("last.value").alias("value")).alias("v")))
    inside = Window.partitionBy("key", "bucket").orderBy("timestamp")
    across = Window.partitionBy("key").orderBy("bucket")

    ends = rows.groupBy("key", "bucket").agg(F.max(F.struct("timestamp", "v")).alias("end"))
    ends = ends.select("key", "bucket", F.lag("end.v").over(across).alias("before"))
    compared = rows.join(ends, ["key", "bucket"]).withColumn("before", F.coalesce(F.lag("v").over(inside), "before"))
    # A first record without a value ends nothing, so it counts as no change.
    changed = ~F.col("before.value").eqNullSafe(F.col("v.value"))
    changes = compared.filter(changed).select("key", "bucket", "timestamp", "v.value")

    starts = changes.groupBy("key", "bucket").agg(F.min("timestamp").alias("start"))
    starts = starts.select("key", "bucket", F.lead("start").over(across).alias("after"))
    until = F.coalesce(F.lead("timestamp").over(inside), "after")
    return (changes.join(starts, ["key", "bucket"]).withColumn("valid_to", until).filter(F.col("value").isNotNull())
            .select("key", "value", F.col("timestamp").alias("valid_from"), "valid_to"))
