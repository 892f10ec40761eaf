"""The statistics as Structured Streaming queries with changelog sinks.

Each statistic is one streaming query with its own checkpoint, so its
totals survive a restart and resume after the last committed batch.  Every
batch publishes the new total of each group it touched, never a delta, and no
suppression waits for windows to close.  Updates are messages ``key, value`` and
go to any sink: a function of a batch of messages and its id.  A path stands for
a changelog table (see :mod:`changestream.sinks.records`, also for brokers).

Late records of the windowed statistics are handled by one of two policies:

* ``exact`` -- the zero-grace rule per topic partition in offset order (see
  :mod:`changestream.streaming.windows`).
* ``watermark`` -- Spark's global event-time watermark with zero delay.  It
  needs no table of its own, but it moves only between micro-batches, so it may
  count records the exact rule would drop.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changestream.functions import codec, payload, timewin
from changestream.names import BOT_FIELD, SITE_FIELD
from changestream.operators import stats
from changestream.sinks import records as sinks
from changestream.streaming.windows import Sink, WindowedCounts


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` to finish; re-raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def state_partitions(spark, requested: int | None = None) -> int:
    """State partitions for a new statistic: as requested, else the session's shuffle partitions."""
    return requested or int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def _state_settings(spark, partitions: int):
    """Start a query with its state in RocksDB, in ``partitions`` partitions.  A query keeps the
    values it started with in its checkpoint, so the session's own are restored at once."""
    before = {name: spark.conf.get(name) for name in (_SHUFFLE_PARTITIONS, _STATE_STORE)}
    spark.conf.set(_SHUFFLE_PARTITIONS, str(partitions))
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _as_sink(sink: str | Sink) -> Sink:
    return sinks.changelog_sink(sink) if isinstance(sink, str) else sink


def _start(writer: DataStreamWriter, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    """Start a query under a name of its own, so runs of one statistic can be active side by side."""
    writer = writer.option("checkpointLocation", checkpoint).queryName(f"{name}-{uuid.uuid4().hex[:8]}")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_changelog(updates: DataFrame, sink: str | Sink, checkpoint: str, name: str,
                    available_now: bool = True, state_parts: int | None = None) -> StreamingQuery:
    """Start an update-mode query that sends ``key, value`` updates to a sink.

    ``state_parts`` sets its state partitions on first start (see
    :func:`state_partitions`); a restart keeps the number recorded in the checkpoint.
    """
    spark = updates.sparkSession
    writer = updates.writeStream.outputMode("update").foreachBatch(_as_sink(sink))
    with _state_settings(spark, state_partitions(spark, state_parts)):
        return _start(writer, checkpoint, name, available_now)


def read_state(spark, checkpoint: str, operator_id: int = 0) -> DataFrame:
    """The durable state of a statistic's checkpoint, as of its last committed batch:
    ``key``, ``value`` (structs of the grouping keys and the aggregate buffer) and
    ``partition_id``.  This is what a restarted query resumes from."""
    return (spark.read.format("statestore").option("operatorId", str(operator_id)).load(checkpoint))


def bot_state(spark, checkpoint: str) -> DataFrame:
    """``label, count`` held in the state of a bot-total checkpoint."""
    return read_state(spark, checkpoint).select(F.col("key.label").alias("label"),
                                                F.col("value.count").alias("count"))


# --- bot totals -------------------------------------------------------------

def bot_updates(stream: DataFrame, strict: bool = False) -> DataFrame:
    """Update rows ``key, value`` of the bot totals, from records or from :func:`parsed_events`:
    label and ``{"<label>":n}``."""
    counts = stream.groupBy("label").count() if "label" in stream.columns else stats.bot_counts(stream, strict)
    return counts.select(F.col("label").alias("key"), codec.label_count_json().alias("value"))


def bot_totals_from_changelog(latest: DataFrame) -> DataFrame:
    """``label, count, value`` from the latest changelog record per label."""
    count = F.from_json(F.col("value"), "map<string,bigint>")[F.col("key")]
    return latest.select(F.col("key").alias("label"), count.alias("count"), "value")


# --- website and time-series statistics ---------------------------------------

def website_messages(counts: DataFrame) -> DataFrame:
    """Messages from ``key, window_start_ms, count``: binary key (site, window start) and
    ``{"website","count"}``; no value where the count is 0."""
    value = codec.website_count_json(F.col("key"), F.col("count"))
    return counts.select(codec.windowed_key("key", "window_start_ms").alias("key"),
                         F.when(F.col("count") > 0, value).alias("value"))


def timeseries_messages(counts: DataFrame, size=stats.TIMESERIES_WINDOW) -> DataFrame:
    """Messages from ``key, window_start_ms, count``: binary key (``key-to-group``, window start)
    and the time-series JSON; no value where the count is 0."""
    start, width = F.col("window_start_ms"), F.lit(timewin.size_ms(size)).cast("long")
    value = codec.timeseries_json(timewin.iso_from_ms(start), timewin.iso_from_ms(start + width), width, F.col("count"))
    return counts.select(codec.windowed_key("key", "window_start_ms").alias("key"),
                         F.when(F.col("count") > 0, value).alias("value"))


def watermark_window_counts(keyed: DataFrame, size, delay: str = "0 seconds") -> DataFrame:
    """``key, window_start_ms, count`` with late records dropped by the global watermark."""
    w = F.window("timestamp", timewin.spark_interval(size))
    return (keyed.withWatermark("timestamp", delay).groupBy("key", w.alias("w")).count()
            .select("key", F.unix_millis("w.start").alias("window_start_ms"), "count"))


def _start_windowed(keyed: DataFrame, size, messages, sink: str | Sink, checkpoint: str, name: str, late: str,
                    available_now: bool, state_parts: int | None) -> StreamingQuery:
    keyed = keyed.select("partition", "offset", "timestamp", "key")
    if late == "watermark":
        updates = messages(watermark_window_counts(keyed, size))
        return start_changelog(updates, sink, checkpoint, name, available_now, state_parts)
    if late != "exact":
        raise ValueError(f"unknown late policy {late!r}")
    send = _as_sink(sink)
    counts = WindowedCounts(keyed.sparkSession, f"{checkpoint}-windows", size,
                            lambda totals, batch_id: send(messages(totals), batch_id))
    return _start(keyed.writeStream.foreachBatch(counts), checkpoint, name, available_now)


def start_website_stats(stream: DataFrame, sink: str | Sink, checkpoint: str, name: str = "website-stats",
                        late: str = "exact", strict: bool = False, available_now: bool = True,
                        state_parts: int | None = None) -> StreamingQuery:
    """Running counts per website and minute, from records or from :func:`parsed_events`."""
    sites = stream if "website" in stream.columns else stats.with_website(stream, strict)
    return _start_windowed(sites.withColumn("key", F.col("website")), stats.WEBSITE_WINDOW, website_messages,
                           sink, checkpoint, name, late, available_now, state_parts)


def start_timeseries_stats(stream: DataFrame, sink: str | Sink, checkpoint: str, name: str = "timeseries-stats",
                           late: str = "exact", available_now: bool = True,
                           state_parts: int | None = None) -> StreamingQuery:
    """Running counts of all records per ten seconds; values are never read."""
    return _start_windowed(stream.withColumn("key", F.lit(stats.TIMESERIES_KEY)), stats.TIMESERIES_WINDOW,
                           timeseries_messages, sink, checkpoint, name, late, available_now, state_parts)


# --- one parse for all statistics ------------------------------------------------

EVENTS = "partition int, offset long, timestamp timestamp, label string, website string"


def parsed_events(stream: DataFrame, strict: bool = False) -> DataFrame:
    """What the statistics need of each record (``EVENTS``), from one parse of its value."""
    fields = {"label": (payload.label_of, BOT_FIELD), "website": (payload.website_of, SITE_FIELD)}
    return payload.with_fields(stream, fields, strict=strict).select("partition", "offset", "timestamp", "label", "website")


def start_events(stream: DataFrame, path: str, checkpoint: str, strict: bool = False,
                 available_now: bool = True) -> StreamingQuery:
    """Keep a table of :func:`parsed_events`, each record exactly once, for the statistics to follow."""
    writer = parsed_events(stream, strict).writeStream.format("parquet").option("path", path)
    return _start(writer, checkpoint, "parsed-events", available_now)


def split_windowed_key(key: F.Column) -> tuple[F.Column, F.Column]:
    """The text key and window start (epoch ms) of a binary windowed key."""
    n = F.length(key)
    text = codec.to_text(F.substr(key, F.lit(1), n - 8))
    start = F.conv(F.hex(F.substr(key, n - 7, F.lit(8))), 16, 10).cast("long")
    return text, start
