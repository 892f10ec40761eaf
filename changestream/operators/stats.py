"""The three running statistics over the change topic, as DataFrame operators.

* bot totals: records per label (``bot``, ``non-bot``, ``parse-error``), all time;
* website counts: records per website per one-minute tumbling window;
* time series: all records per ten-second tumbling window, values never read.

Each operator takes a record DataFrame (batch or stream) and returns the
counts.  Counting is a plain ``groupBy().count()``: Spark plans it as a
partial aggregate before the shuffle and a final one after it, so a hot
group (one site with a third of all events, or the single time-series key)
is pre-summed in every map task and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions import codec, payload, timewin

from changestream.names import BOT_FIELD, SITE_FIELD, TIMESERIES_KEY
from changestream.names import TIMESERIES_WINDOW_MS as TIMESERIES_WINDOW
from changestream.names import WEBSITE_WINDOW_MS as WEBSITE_WINDOW


def with_label(records: DataFrame, strict: bool = False, name: str = BOT_FIELD) -> DataFrame:
    """Add ``label`` (bot / non-bot / parse-error) from the payload's bot field."""
    return payload.with_field(records, "label", payload.label_of, name, strict=strict)


def with_website(records: DataFrame, strict: bool = False, name: str = SITE_FIELD) -> DataFrame:
    """Add ``website``: server_name as text, or parse-error."""
    return payload.with_field(records, "website", payload.website_of, name, strict=strict)


def bot_counts(records: DataFrame, strict: bool = False) -> DataFrame:
    """``label, count``: records per label over all time, repeats counted."""
    return with_label(records.select("value"), strict).groupBy("label").count()


def website_counts(records: DataFrame, size=WEBSITE_WINDOW, strict: bool = False) -> DataFrame:
    """``website, window_start_ms, count`` per website and tumbling window."""
    keyed = with_website(records.select("value", "timestamp"), strict)
    return (keyed
            .groupBy("website", timewin.window_start_ms("timestamp", size).alias("window_start_ms"))
            .count())


def window_counts(records: DataFrame, size=TIMESERIES_WINDOW) -> DataFrame:
    """``window_start_ms, event_count``: all records per tumbling window (only the
    timestamp column is read)."""
    return (records.select("timestamp")
            .groupBy(timewin.window_start_ms("timestamp", size).alias("window_start_ms"))
            .agg(F.count(F.lit(1)).alias("event_count")))


def timeseries_rows(counts: DataFrame, size=TIMESERIES_WINDOW, keep_start: bool = False) -> DataFrame:
    """``start_time, end_time, window_size, event_count`` from window counts
    (``window_start_ms`` first when ``keep_start``)."""
    width = timewin.size_ms(size)
    return counts.select(
        *(["window_start_ms"] if keep_start else []),
        timewin.iso_from_ms(F.col("window_start_ms")).alias("start_time"),
        timewin.iso_from_ms(F.col("window_start_ms") + F.lit(width)).alias("end_time"),
        F.lit(width).cast("long").alias("window_size"),
        F.col("event_count").cast("long").alias("event_count"),
    )


def event_timeseries(records: DataFrame, size=TIMESERIES_WINDOW) -> DataFrame:
    """Global counts per ten-second window with ISO bounds and size in ms."""
    return timeseries_rows(window_counts(records, size), size)


def window_bounds(records: DataFrame, size=TIMESERIES_WINDOW) -> DataFrame:
    """``window_start_ms, start_time, end_time, window_size`` for windows holding records."""
    width = timewin.size_ms(size)
    starts = records.select(timewin.window_start_ms("timestamp", size).alias("window_start_ms")).distinct()
    return starts.select(
        "window_start_ms",
        timewin.iso_from_ms(F.col("window_start_ms")).alias("start_time"),
        timewin.iso_from_ms(F.col("window_start_ms") + F.lit(width)).alias("end_time"),
        F.lit(width).cast("long").alias("window_size"),
    )


def tumbling_windows(records: DataFrame, size=WEBSITE_WINDOW) -> DataFrame:
    """``partition, offset, window_start_ms, window_end_ms`` for every record."""
    width = timewin.size_ms(size)
    start = timewin.window_start_ms("timestamp", size)
    return records.select("partition", "offset", start.alias("window_start_ms"),
                          (start + F.lit(width)).alias("window_end_ms"))


def bot_counts_json(counts: DataFrame) -> DataFrame:
    """Bot totals as changelog records: ``key`` the label, ``value`` ``{"<label>":<count>}``."""
    return counts.select(F.col("label").alias("key"), codec.label_count_json().alias("value"))


def website_counts_json(counts: DataFrame) -> DataFrame:
    """Website counts with the JSON value ``{"website":..,"count":..}``."""
    return counts.select("website", "window_start_ms", codec.website_count_json().alias("value"))


def timeseries_json(counts: DataFrame, size=TIMESERIES_WINDOW) -> DataFrame:
    """Time-series counts as ``window_start_ms`` and the JSON value."""
    rows = timeseries_rows(counts, size, keep_start=True)
    return rows.select("window_start_ms", codec.timeseries_json().alias("value"))


def key_by_constant(records: DataFrame, key: str = TIMESERIES_KEY) -> DataFrame:
    """Re-key every record to one constant, whatever its value."""
    return records.select("partition", "offset", F.lit(key).alias("key"), "timestamp")


def key_by_site(records: DataFrame, strict: bool = False) -> DataFrame:
    """Re-key every record by its website (or parse-error); value and time kept."""
    return (with_website(records, strict)
            .select("partition", "offset", F.col("website").alias("key"), "value", "timestamp"))


def bot_share_by_site(records: DataFrame) -> DataFrame:
    """``website, events, bot_events, bot_share`` over all time.

    Unreadable payloads count under the website ``parse-error`` with no bot
    events.  Both fields are read from one parse of each value.
    """
    labelled = payload.with_fields(records.select("value"), {
        "website": (payload.website_of, SITE_FIELD), "label": (payload.label_of, BOT_FIELD)})
    return (labelled.groupBy("website")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum((F.col("label") == F.lit("bot")).cast("long")).alias("bot_events"))
            .withColumn("bot_share", F.col("bot_events") / F.col("events")))


def top_sites_hourly(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` websites with most events in each hour: ``hour_start_ms, rank,
    website, count``; ties go to the website name in order.

    Counting is a partial aggregate per (hour, website); only those counts are
    ranked, one small group of websites per hour.
    """
    counts = website_counts(records, size=3_600_000).withColumnRenamed("window_start_ms", "hour_start_ms")
    order = Window.partitionBy("hour_start_ms").orderBy(F.desc("count"), F.asc("website"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("hour_start_ms", "rank", "website", "count"))
