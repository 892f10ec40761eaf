"""Streaming jobs over a folder of tables, one function per job.

Each job reads ``change_records`` of ``tables_dir`` as a stream with the
declared envelope schema, runs to the end of the available input
(``availableNow``) and returns what its sink holds.  Checkpoint and sink live
in the job's ``work`` folder: a later run with the same folder reads only what
has arrived since.  Without one, a run starts afresh under the session's
checkpoint folder.  :func:`start_fanout` keeps the statistics running until
they are stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changestream import session
from changestream.functions import codec, payload
from changestream.names import BOT_TOPIC, TIMESERIES_TOPIC, WEBSITE_TOPIC
from changestream.operators import lateness, stats, topic
from changestream.plans.batch import TOPIC_TABLES
from changestream.sinks import index as doc_index
from changestream.sinks import records as sinks
from changestream.sources.records import ENVELOPE, read_records, read_table, stream_records, stream_table, table_path
from changestream.streaming import indexer as doc_indexer
from changestream.streaming import stats as sstats

Processor = Callable[[DataFrame], DataFrame]


FILES_PER_TRIGGER = 100


def change_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """The change topic as a stream; each micro-batch takes at most
    ``files_per_trigger`` new files, or all there are with None."""
    session.prepare(spark)
    return stream_table(spark, tables_dir, "change_records", schema=ENVELOPE,
                        files_per_trigger=files_per_trigger)


def stream_scan(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Every record of the topic, copied by a stream into a record table."""
    work = work or session.fresh_dir(spark, "stream_scan")
    query = (change_stream(spark, tables_dir).writeStream.format("parquet")
             .option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    sstats.run_available(query)
    return spark.read.schema(ENVELOPE).parquet(f"{work}/out")


# --- the three statistics as changelogs ------------------------------------------

def run_bot_stats(stream: DataFrame, work: str, strict: bool = False) -> DataFrame:
    """Run the bot-total changelog to the end of input; ``label, count, value``."""
    query = sstats.start_changelog(sstats.bot_updates(stream, strict), f"{work}/{BOT_TOPIC}",
                                   f"{work}/checkpoints/bots", "bot-stats")
    sstats.run_available(query)
    return bot_totals(stream.sparkSession, work)


def bot_totals(spark: SparkSession, work: str) -> DataFrame:
    latest = sinks.latest_per_key(sinks.read_changelog(spark, f"{work}/{BOT_TOPIC}"))
    return sstats.bot_totals_from_changelog(latest)


def bot_stats_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Running bot / non-bot / parse-error totals as a changelog of JSON values."""
    return run_bot_stats(change_stream(spark, tables_dir), work or session.fresh_dir(spark, "bot_stats"))


def count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last update per label of the running bot totals."""
    return bot_stats_stream(spark, tables_dir).select("label", "count")


def changelog_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bot-total changelog read back: latest record per key."""
    return bot_stats_stream(spark, tables_dir).select(F.col("label").alias("key"), "value")


def website_rows(changelog: DataFrame) -> DataFrame:
    """``website, window_start_ms, count, value`` from windowed changelog records."""
    site, start = sstats.split_windowed_key(F.col("key"))
    count = F.get_json_object(F.col("value"), "$.count").cast("long")
    return changelog.select(site.alias("website"), start.alias("window_start_ms"),
                            count.alias("count"), "value")


def timeseries_rows(changelog: DataFrame) -> DataFrame:
    """``key, start_time, end_time, window_size, event_count`` from time-series changelog records."""
    key, _ = sstats.split_windowed_key(F.col("key"))
    v = F.col("value")
    return changelog.select(
        key.alias("key"),
        F.get_json_object(v, "$.start_time").alias("start_time"),
        F.get_json_object(v, "$.end_time").alias("end_time"),
        F.get_json_object(v, "$.window_size").cast("long").alias("window_size"),
        F.get_json_object(v, "$.event_count").cast("long").alias("event_count"),
    )


def _latest_windows(spark: SparkSession, topic_path: str) -> DataFrame:
    return sinks.latest_per_key(sinks.read_changelog(spark, topic_path, T.BinaryType()))


def run_website_stats(stream: DataFrame, work: str, late: str = "exact") -> DataFrame:
    """Run the per-site changelog to the end of input; ``website, window_start_ms, count, value``."""
    query = sstats.start_website_stats(stream, f"{work}/{WEBSITE_TOPIC}", f"{work}/checkpoints/website-stats", late=late)
    sstats.run_available(query)
    return website_rows(_latest_windows(stream.sparkSession, f"{work}/{WEBSITE_TOPIC}"))


def website_stats_stream(spark: SparkSession, tables_dir: str, late: str = "exact",
                         work: str | None = None) -> DataFrame:
    """Per-site minute counts with zero-grace late handling, as a windowed changelog."""
    stream = change_stream(spark, tables_dir, files_per_trigger=None)
    return run_website_stats(stream, work or session.fresh_dir(spark, "website_stats"), late)


def website_counts_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site minute counts whose late records the global watermark drops."""
    return website_stats_stream(spark, tables_dir, late="watermark").select(
        "website", "window_start_ms", "count")


def run_timeseries_stats(stream: DataFrame, work: str, late: str = "exact") -> DataFrame:
    """Run the ten-second changelog to the end of input; the rows of :func:`timeseries_rows`."""
    query = sstats.start_timeseries_stats(stream, f"{work}/{TIMESERIES_TOPIC}", f"{work}/checkpoints/timeseries-stats",
                                          late=late)
    sstats.run_available(query)
    return timeseries_rows(_latest_windows(stream.sparkSession, f"{work}/{TIMESERIES_TOPIC}"))


def timeseries_stats_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Ten-second global counts with zero-grace late handling, as a JSON time series."""
    stream = change_stream(spark, tables_dir, files_per_trigger=None)
    return run_timeseries_stats(stream, work or session.fresh_dir(spark, "timeseries_stats"))


def _start_positions(spark: SparkSession, tables_dir: str, group: str) -> DataFrame:
    records = read_records(spark, table_path(tables_dir, "change_records"))
    return topic.start_positions(records, read_table(spark, tables_dir, "consumer_offsets"), group)


def tail_latest(spark: SparkSession, tables_dir: str, group: str = "doc-indexer",
                work: str | None = None) -> DataFrame:
    """Records from the group's stored positions on; partitions without one start at the end.

    The starting positions are saved once beside the checkpoint; a later run
    with the same ``work`` folder resumes from the checkpoint and the saved
    positions, never from positions recomputed at restart.
    """
    work = work or session.fresh_dir(spark, "tail")
    saved = f"{work}/start_positions"
    positions = topic.read_or_save_positions(
        spark, saved, lambda: _start_positions(spark, tables_dir, group))
    stream = topic.resume_from(change_stream(spark, tables_dir), positions)
    query = (stream.writeStream.format("parquet").option("path", f"{work}/out")
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    sstats.run_available(query)
    return spark.read.schema(ENVELOPE).parquet(f"{work}/out")


# --- fan-out ------------------------------------------------------------------------

STATISTICS = ("bots", "website", "timeseries")


def start_fanout(source: DataFrame, work: str, extra: dict[str, Processor] | None = None,
                 available_now: bool = False, state_parts: int | None = None, strict: bool = False,
                 to: dict[str, sstats.Sink] | None = None) -> tuple[list[StreamingQuery], dict[str, str]]:
    """Feed one source to all three statistics and to any ``extra`` processors.

    The first query reads and parses every record once and keeps a table of what
    the statistics need.  Each statistic follows that table as a query with its
    own checkpoint and topic; processors read the source itself.  ``to`` names other
    sinks than a changelog folder, such as :func:`sinks.broker_sink`.

    Returns the running queries, the one that parses first, and the changelog
    folder of each statistic and processor.  They progress independently until stopped, or
    to the end of the input with ``available_now``; started again on the same
    ``work`` folder, they carry on.  ``state_parts`` sets the state partitions of
    the native aggregations on their first start.
    """
    extra = extra or {}
    topics = {name: f"{work}/topics/{name}" for name in (*STATISTICS, *extra)}
    target = {**topics, **(to or {})}
    saved = {name: f"{work}/checkpoints/{name}" for name in ("events", *topics)}
    parser = sstats.start_events(source, f"{work}/events", saved["events"], strict, available_now)
    if available_now:
        sstats.run_available(parser)
    events = stream_records(source.sparkSession, f"{work}/events", schema=T.StructType.fromDDL(sstats.EVENTS))
    common = {"available_now": available_now, "state_parts": state_parts}
    queries = [
        parser,
        sstats.start_changelog(sstats.bot_updates(events), target["bots"], saved["bots"], "fanout-bots", **common),
        sstats.start_website_stats(events, target["website"], saved["website"], "fanout-website", **common),
        sstats.start_timeseries_stats(events, target["timeseries"], saved["timeseries"], "fanout-timeseries", **common),
    ]
    queries += [sstats.start_changelog(process(source), target[name], saved[name], f"fanout-{name}", **common)
                for name, process in extra.items()]
    return queries, topics


def run_fanout(source: DataFrame, work: str, extra: dict[str, Processor] | None = None) -> dict[str, str]:
    """:func:`start_fanout` to the end of the input; the changelog folder of each processor."""
    queries, topics = start_fanout(source, work, extra, available_now=True)
    for q in queries:
        sstats.run_available(q)
    return topics


def topic_messages(spark: SparkSession, topics: dict[str, str]) -> DataFrame:
    """``statistic, key_hex, value``: the last message per key of the three statistics."""
    parts = []
    for name in STATISTICS:
        key_type = T.StringType() if name == "bots" else T.BinaryType()
        latest = sinks.latest_per_key(sinks.read_changelog(spark, topics[name], key_type))
        key = codec.to_bytes("key") if name == "bots" else F.col("key")
        parts.append(latest.select(F.lit(name).alias("statistic"), codec.hex_upper(key).alias("key_hex"), "value"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def topic_totals(spark: SparkSession, topics: dict[str, str]) -> DataFrame:
    """``statistic, key, window_start_ms, count``: the totals of the three statistics; bot totals have no window."""
    bots = sstats.bot_totals_from_changelog(sinks.latest_per_key(sinks.read_changelog(spark, topics["bots"])))
    website = website_rows(_latest_windows(spark, topics["website"]))
    key, start = sstats.split_windowed_key(F.col("key"))
    series = _latest_windows(spark, topics["timeseries"])
    return (bots.select(F.lit("bots").alias("statistic"), F.col("label").alias("key"),
                        F.lit(None).cast("long").alias("window_start_ms"), "count")
            .unionByName(website.select(F.lit("website").alias("statistic"), F.col("website").alias("key"),
                                        "window_start_ms", "count"))
            .unionByName(series.select(F.lit("timeseries").alias("statistic"), key.alias("key"),
                                       start.alias("window_start_ms"),
                                       F.get_json_object("value", "$.event_count").cast("long").alias("count"))))


def stats_fanout(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """All three statistics fed from one shared input; one row per statistic and group."""
    work = work or session.fresh_dir(spark, "fanout")
    return topic_totals(spark, run_fanout(change_stream(spark, tables_dir), work))


def edits_per_type(stream: DataFrame) -> DataFrame:
    """A user processor: running count of change events per ``type`` field."""
    typed = payload.with_field(stream.select("value"), "type", payload.website_of, "type")
    counts = typed.groupBy("type").count()
    return counts.select(F.col("type").alias("key"), codec.label_count_json("type", "count").alias("value"))


def custom_processor(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """A user's own branch (events per change type) run beside the built-in statistics."""
    work = work or session.fresh_dir(spark, "custom_processor")
    topics = run_fanout(change_stream(spark, tables_dir), work, {"per_type": edits_per_type})
    latest = sinks.latest_per_key(sinks.read_changelog(spark, topics["per_type"]))
    return latest.select(F.col("key").alias("type"),
                         F.from_json("value", "map<string,bigint>")[F.col("key")].alias("count"), "value")


# --- corrections ------------------------------------------------------------------------

def publish_corrections(records: DataFrame, to: dict[str, sstats.Sink]) -> None:
    """Send complete totals of every window that lost late records to the sinks of the
    ``website`` and ``timeseries`` statistics.  ``records`` is the topic so far."""
    sites = stats.with_website(records.select("value", "partition", "offset", "timestamp"))
    keyed = {"website": sites.select("partition", "offset", "timestamp", F.col("website").alias("key")),
             "timeseries": records.select("partition", "offset", "timestamp", F.lit(stats.TIMESERIES_KEY).alias("key"))}
    kinds = {"website": (stats.WEBSITE_WINDOW, sstats.website_messages),
             "timeseries": (stats.TIMESERIES_WINDOW, sstats.timeseries_messages)}
    for name, (size, messages) in kinds.items():
        to[name](messages(lateness.complete_counts(keyed[name], size)), 0)


def stats_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correcting messages that follow the statistics of the whole topic in their changelogs:
    ``statistic, key_hex, value``, one per window that lost late records."""
    session.prepare(spark)
    work = session.fresh_dir(spark, "stats_corrections")
    paths = [table_path(tables_dir, name) for name in TOPIC_TABLES]
    topics = run_fanout(stream_records(spark, f"{tables_dir.rstrip('/')}/{{{','.join(TOPIC_TABLES)}}}[.]parquet"), work)
    sink = {name: partial(_correct, path=topics[name]) for name in ("website", "timeseries")}
    publish_corrections(read_records(spark, *paths), sink)
    parts = [sinks.read_changelog(spark, topics[name], T.BinaryType())
             .filter(F.col("offset") % F.lit(1 << 32) >= F.lit(1 << 31))
             .select(F.lit(name).alias("statistic"), codec.hex_upper("key").alias("key_hex"), "value") for name in sink]
    return parts[0].union(parts[1])


def _correct(updates: DataFrame, batch_id: int, path: str) -> None:
    sinks.append_corrections(updates, path)


# --- document indexer -----------------------------------------------------------------

def _indexer_stream(spark: SparkSession, tables_dir: str, group: str | None, work: str) -> DataFrame:
    """The change stream from the group's start positions, saved once beside the
    checkpoint so that later commits to the log cannot move the start of a run."""
    stream = change_stream(spark, tables_dir)
    if group is None:
        return stream
    positions = topic.read_or_save_positions(
        spark, f"{work}/start_positions",
        lambda: _start_positions(spark, tables_dir, group))
    return topic.resume_from(stream, positions)


def run_indexer(spark: SparkSession, tables_dir: str, group: str | None = "doc-indexer",
                fail_before_commit: set[int] | None = None, work: str | None = None) -> doc_indexer.DocumentIndexer:
    """Upsert the topic into the index, committing after each write; a failed
    batch is retried from the checkpoint once.

    With a ``group`` the stream resumes from that group's committed positions;
    with None it reads the whole topic from the earliest offset.  A later run with
    the same ``work`` folder adds what has arrived since to the same index.
    """
    work = work or session.fresh_dir(spark, "indexer")
    base = table_path(tables_dir, "index_docs")
    doc_index.ensure(spark, base)
    job = doc_indexer.DocumentIndexer(base, f"{work}/index", group=group or "doc-indexer",
                                      fail_before_commit=set(fail_before_commit or ()))
    checkpoint = f"{work}/checkpoint"
    try:
        sstats.run_available(doc_indexer.start(_indexer_stream(spark, tables_dir, group, work), job, checkpoint))
    except (StreamingQueryException, doc_indexer.InjectedFailure):
        if not fail_before_commit:
            raise
        sstats.run_available(doc_indexer.start(_indexer_stream(spark, tables_dir, group, work), job, checkpoint))
    return job


def document_indexer(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The index after the doc-indexer group resumes and upserts the topic."""
    return run_indexer(spark, tables_dir, work=work).index()


def replay_after_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index after the whole topic is upserted, the first batch failing between
    its write and its commit and being replayed."""
    return run_indexer(spark, tables_dir, group=None, fail_before_commit={0}).index()


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records received and documents written per indexer micro-batch."""
    return run_indexer(spark, tables_dir).batch_counts()


# --- backfill ---------------------------------------------------------------------------

def stats_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three statistics rebuilt in one batch from the whole history and written to
    their topics with binary windowed keys; ``topic, key_hex, value`` read back."""
    session.prepare(spark)
    records = read_records(spark, table_path(tables_dir, "change_records"))
    work = session.fresh_dir(spark, "backfill")
    bots = stats.bot_counts_json(stats.bot_counts(records))
    keyed = stats.with_website(records.select("value", "partition", "offset", "timestamp")).drop("value")
    site = (lateness.kept(keyed, stats.WEBSITE_WINDOW).groupBy("website", "window_start_ms").count()
            .select(codec.windowed_key("website", "window_start_ms").alias("key"),
                    codec.website_count_json().alias("value")))
    ts_kept = lateness.kept(records.select("partition", "offset", "timestamp"), stats.TIMESERIES_WINDOW)
    ts_counts = ts_kept.groupBy("window_start_ms").agg(F.count(F.lit(1)).alias("event_count"))
    series = stats.timeseries_json(ts_counts).select(
        codec.windowed_key(F.lit(stats.TIMESERIES_KEY), "window_start_ms").alias("key"), "value")
    sinks.publish_totals(bots, f"{work}/{BOT_TOPIC}")
    sinks.publish_totals(site, f"{work}/{WEBSITE_TOPIC}")
    sinks.publish_totals(series, f"{work}/{TIMESERIES_TOPIC}")
    out = sinks.read_changelog(spark, f"{work}/{BOT_TOPIC}").select(
        F.lit(BOT_TOPIC).alias("topic"), codec.hex_upper(codec.to_bytes("key")).alias("key_hex"), "value")
    for name in (WEBSITE_TOPIC, TIMESERIES_TOPIC):
        out = out.unionByName(sinks.read_changelog(spark, f"{work}/{name}", T.BinaryType()).select(
            F.lit(name).alias("topic"), codec.hex_upper("key").alias("key_hex"), "value"))
    return out
