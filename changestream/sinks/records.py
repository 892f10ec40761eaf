"""Publishing to record tables, and the changelog sinks of the statistics.

A record table is the Parquet form of a topic.  Writes are Snappy-compressed
and go through Spark's committer, so a failed write fails the job and leaves
no half-visible output.  ``kafka_options`` gives the equivalent settings for
Spark's Kafka sink where that connector is installed.

Changelogs are written per micro-batch into ``batch_id=<n>`` folders in
overwrite mode: a re-run of a batch replaces its own output and nothing
else.  Readers take the latest record per key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.functions import codec
from changestream.operators import topic
from changestream.names import FEED_BATCH_BYTES, FEED_COMPRESSION, FEED_LINGER_MS


def kafka_options(bootstrap_servers: str, topic_name: str) -> dict[str, str]:
    """Options for ``df.write.format("kafka")`` matching the feed producer."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic_name,
        "kafka.linger.ms": str(FEED_LINGER_MS),
        "kafka.batch.size": str(FEED_BATCH_BYTES),
        "kafka.compression.type": FEED_COMPRESSION,
    }


def broker_messages(updates: DataFrame) -> DataFrame:
    """Messages as a broker takes them: ``key`` as bytes (text in UTF-8) and ``value`` as text."""
    key = F.col("key") if isinstance(updates.schema["key"].dataType, T.BinaryType) else codec.to_bytes("key")
    return updates.select(key.alias("key"), F.col("value").cast("string").alias("value"))


def broker_sink(options: dict[str, str], source: str = "kafka"):
    """A ``foreachBatch`` function that sends each batch of updates to a message broker.

    ``options`` are those of :func:`kafka_options`; Spark's connector must be on the
    classpath.  A batch may be sent again after a failure.  Its messages carry totals,
    so readers that keep the last one per key are not misled.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        broker_messages(batch).write.format(source).options(**options).mode("append").save()
    return sink


def publish_to_kafka(records: DataFrame, bootstrap_servers: str, topic_name: str) -> None:
    """Send ``key, value`` records to a Kafka topic with the feed producer's settings.

    Needs Spark's Kafka connector; records without a key are sent unkeyed, and
    the broker assigns partition, offset and timestamp.
    """
    (records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
     .write.format("kafka").options(**kafka_options(bootstrap_servers, topic_name)).save())


def write_records(records: DataFrame, path: str, mode: str = "append") -> str:
    """Write envelope rows to a record table, Snappy-compressed."""
    records.write.mode(mode).option("compression", FEED_COMPRESSION).parquet(path)
    return path


def next_offsets(spark: SparkSession, path: str) -> Column:
    """The first free offset of the row's ``partition`` in a record table, 0 where it is new.

    Gathers one number per topic partition.
    """
    try:
        ends = spark.read.parquet(path).groupBy("partition").agg(F.max("offset").alias("last")).collect()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        ends = []
    if not ends:
        return F.lit(0)
    known = F.create_map(*[F.lit(x) for row in ends for x in (row["partition"], row["last"] + 1)])
    return F.coalesce(known[F.col("partition")], F.lit(0))


def publish_unkeyed(values: DataFrame, path: str, partitions: int = 1) -> str:
    """Append values with null keys.

    Like a sticky partitioner, each write task sends its whole batch to one
    topic partition; offsets are unique ids from the task and its row number
    after the partition's last one, and the timestamp is the publish time.  No
    shuffle is needed.
    """
    rows = values.select(
        F.lit(None).cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    rows = rows.withColumn("offset", F.col("offset") + next_offsets(values.sparkSession, path))
    return write_records(rows, path)


def place_keyed(messages: DataFrame, seq_cols: list[str], partitions: int) -> DataFrame:
    """Keyed records placed on ``partitions``: equal non-null keys share a partition,
    null keys are spread by input position; offsets are dense per partition and
    grow with the input sequence ``seq_cols``."""
    fallback = F.concat_ws(":", *[F.col(c).cast("string") for c in seq_cols])
    placed = messages.withColumn("partition", topic.key_partition(F.col("key"), partitions, fallback))
    return topic.assign_offsets(placed, seq_cols)


def publish_keyed(messages: DataFrame, path: str, seq_cols: list[str], partitions: int) -> str:
    """Append keyed records (``key, value`` plus the sequence columns) to a record table."""
    placed = place_keyed(messages, seq_cols, partitions)
    offset = F.col("offset") + next_offsets(messages.sparkSession, path)
    rows = placed.select("key", "value", "partition", offset.alias("offset"), F.current_timestamp().alias("timestamp"))
    return write_records(rows, path)


def publish_once(records: DataFrame, path: str, batch_id: int) -> None:
    """Add a stream's batch to a record table that others may be following.

    The batch is written beside the table and then moved into it as a whole, so
    readers see all of it or nothing.  A batch that is already there, because the
    stream failed right after the move, is left as it is.  Follow the table
    with the pattern ``<path>/*``.
    """
    spark = records.sparkSession
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target, staged = file(f"{path}/batch_id={batch_id}"), f"{path}-staged/batch_id={batch_id}"
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    write_records(records, staged, mode="overwrite")
    files.mkdirs(target.getParent())
    if not files.rename(file(staged), target):
        raise OSError(f"cannot move {staged} to {target}")


def stamp(records: DataFrame, time_col: str | None = None) -> DataFrame:
    """Set ``timestamp`` from ``time_col`` when given, else the publish time."""
    ts = F.col(time_col).cast("timestamp") if time_col else F.current_timestamp()
    return records.withColumn("timestamp", ts)


def changelog_rows(updates: DataFrame, batch_id: int, partitions: int = 8) -> DataFrame:
    """Envelope rows for one batch of changelog updates (``key, value``).

    The partition is a hash of the key.  The offset is ``batch_id * 2**32`` plus a
    dense number within the partition, so later batches always have larger
    offsets.  Numbering goes through :func:`topic.assign_offsets` over a hash of
    the key, which splits a partition into buckets: a backfill of a long history
    never numbers a whole partition in one task.
    """
    keyed = (updates
             .withColumn("partition", topic.key_partition(F.col("key"), partitions, F.col("key")))
             .withColumn("_h", F.pmod(F.xxhash64(F.col("key")), F.lit(1 << 31))))
    numbered = topic.assign_offsets(keyed, ["_h"], bucket_size=1 << 16)
    return numbered.select("key", "value", "partition",
                           (F.lit(batch_id).cast("long") * F.lit(1 << 32) + F.col("offset")).alias("offset"),
                           F.current_timestamp().alias("timestamp"))


def write_changelog(updates: DataFrame, path: str, batch_id: int, partitions: int = 8) -> None:
    """Write one batch of updates to ``path/batch_id=<n>``, replacing only that batch."""
    (changelog_rows(updates, batch_id, partitions)
     .write.mode("overwrite").option("compression", FEED_COMPRESSION)
     .parquet(f"{path}/batch_id={batch_id}"))


def publish_totals(totals: DataFrame, path: str, partitions: int = 8) -> None:
    """Write the final totals of a batch job as the first batch of a changelog.

    Numbering reads its input twice, so the totals, one row per key, are written
    beside the changelog first and the records behind them are read only once.
    """
    staged = f"{path}-totals"
    totals.write.parquet(staged)
    write_changelog(totals.sparkSession.read.schema(totals.schema).parquet(staged), path, 0, partitions)


def append_corrections(updates: DataFrame, path: str, partitions: int = 8) -> None:
    """Add messages behind the last batch of a changelog and ahead of the next one.

    They replace that batch's totals for readers, and later batches replace them.
    Run this while no stream writes the changelog: a batch that a stream repeats after a
    failure would remove the corrections behind it.
    """
    last = read_changelog(updates.sparkSession, path).agg(F.max("batch_id")).first()[0] or 0
    rows = changelog_rows(updates, last, partitions).withColumn("offset", F.col("offset") + F.lit(1 << 31))
    rows.write.mode("append").option("compression", FEED_COMPRESSION).parquet(f"{path}/batch_id={last}")


def changelog_sink(path: str, partitions: int = 8):
    """A ``foreachBatch`` function writing each batch of updates to a changelog table."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        # Numbering reads the updates twice; persisting runs the batch's stateful
        # plan once, so state is updated exactly once per batch.  The count runs
        # every partition of that plan (all state is committed) and lets a batch
        # with no updates, such as a watermark-only batch, skip the write.
        updates = batch.persist()
        try:
            if updates.count() > 0:
                write_changelog(updates, path, batch_id, partitions)
        finally:
            updates.unpersist()
    return sink


def read_changelog(spark: SparkSession, path: str, key_type: T.DataType = T.StringType()) -> DataFrame:
    """All changelog records of a table (every batch)."""
    schema = T.StructType([
        T.StructField("key", key_type), T.StructField("value", T.StringType()),
        T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()), T.StructField("batch_id", T.LongType()),
    ])
    return spark.read.schema(schema).parquet(path)


def latest_per_key(changelog: DataFrame) -> DataFrame:
    """``key, value``: the record with the largest offset per key, unless it has no value,
    which deletes the key."""
    best = F.max(F.struct(F.col("offset").alias("o"), F.col("value").alias("v")))
    return changelog.groupBy("key").agg(best.alias("_b")).select("key", F.col("_b.v").alias("value")).filter(F.col("value").isNotNull())
