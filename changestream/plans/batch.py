"""Batch jobs over a folder of tables, one function per job.

Every job takes ``(spark, tables_dir)``: the session and the folder holding
the tables (``change_records``, ``feed_captures``, ``keyed_messages``,
``index_docs``, ``consumer_offsets``), each a Parquet table named
``<name>.parquet``.  Jobs return DataFrames with flat, typed columns; jobs
that publish write their output under the session's checkpoint folder and
return what was written, read back.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream import session
from changestream.functions import codec, payload
from changestream.operators import accounts, documents, editors, events, fields, history, lateness, stats, topic
from changestream.sinks import index as doc_index
from changestream.sinks import records as sinks
from changestream.sources import feed
from changestream.sources.records import read_records, read_table, table_path
from changestream.streaming.runs import IndexerRuns


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_records(spark, table_path(tables_dir, "change_records"))


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records for jobs that parse every value: the scan spread over all cores."""
    return _records(spark, tables_dir)


# --- the three statistics ----------------------------------------------------

def bot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per label (bot / non-bot / parse-error) over all time."""
    return stats.bot_counts(_parsed(spark, tables_dir))


def website_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per website per one-minute window, nothing dropped as late."""
    return stats.website_counts(_parsed(spark, tables_dir))


def event_timeseries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records per ten-second window; values are never read."""
    return stats.event_timeseries(_records(spark, tables_dir))


def website_counts_no_grace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site minute counts after the exact zero-grace late rule."""
    records = _parsed(spark, tables_dir).select("value", "partition", "offset", "timestamp")
    # The short key is derived before the lateness shuffle, so the JSON text never crosses it.
    keyed = stats.with_website(records).drop("value")
    return lateness.kept(keyed, stats.WEBSITE_WINDOW).groupBy("website", "window_start_ms").count()


def event_timeseries_no_grace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-second global counts after the exact zero-grace late rule."""
    records = _records(spark, tables_dir).select("partition", "offset", "timestamp")
    keep = lateness.kept(records, stats.TIMESERIES_WINDOW)
    counts = keep.groupBy("window_start_ms").agg(F.count(F.lit(1)).alias("event_count"))
    return stats.timeseries_rows(counts)


def bot_share_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, bot events and bot share per website."""
    return stats.bot_share_by_site(_parsed(spark, tables_dir))


def top_sites_hourly(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten busiest websites of every hour."""
    return stats.top_sites_hourly(_parsed(spark, tables_dir), k)


def bot_counts_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bot totals as changelog records ``{"<label>":n}``."""
    return stats.bot_counts_json(stats.bot_counts(_parsed(spark, tables_dir)))


def website_counts_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site minute counts with the JSON value; the window is only in the key."""
    return stats.website_counts_json(stats.website_counts(_parsed(spark, tables_dir)))


def event_timeseries_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-second counts with the JSON time-series value."""
    return stats.timeseries_json(stats.window_counts(_records(spark, tables_dir)))


def window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds of every ten-second window that holds records."""
    return stats.window_bounds(_records(spark, tables_dir))


def tumbling_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's one-minute window."""
    return stats.tumbling_windows(_records(spark, tables_dir))


def late_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record flagged when ten-second zero-grace windows drop it."""
    records = _records(spark, tables_dir).select("partition", "offset", "timestamp")
    return lateness.flag_late(records, stats.TIMESERIES_WINDOW).select(
        "partition", "offset", "window_start_ms", "late")


def late_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped and received records per ten-second window with drops."""
    return lateness.late_report(_records(spark, tables_dir), stats.TIMESERIES_WINDOW)


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: records, drops by 10 s and 60 s zero-grace windows, largest delay."""
    return lateness.lateness_profile(_records(spark, tables_dir))


def windowed_changelog_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-site minute counts written with binary windowed keys; read back as hex."""
    counts = stats.website_counts(_parsed(spark, tables_dir))
    updates = counts.select(codec.windowed_key("website", "window_start_ms").alias("key"),
                            codec.website_count_json().alias("value"))
    path = f"{session.fresh_dir(spark, 'windowed_changelog')}/topic"
    sinks.publish_totals(updates, path)
    latest = sinks.latest_per_key(sinks.read_changelog(spark, path, T.BinaryType()))
    return latest.select(codec.hex_upper("key").alias("key_hex"), "value")


# --- payload functions ---------------------------------------------------------

def _per_record(spark: SparkSession, tables_dir: str, name: str, expr) -> DataFrame:
    return _parsed(spark, tables_dir).select("partition", "offset", expr.alias(name))


def parse_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind of each record's top-level JSON value."""
    return _per_record(spark, tables_dir, "json_type", payload.json_type("value"))


def _per_field(spark: SparkSession, tables_dir: str, out: str, derive, name: str,
               readable: bool = False) -> DataFrame:
    records = _parsed(spark, tables_dir).select("partition", "offset", "value")
    return payload.with_field(records, out, derive, name, readable=readable).select("partition", "offset", out)


def extract_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bot field of each event with the boolean coercion rules."""
    return _per_field(spark, tables_dir, "bot", payload.flag_of, "bot")


def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The server_name field of each event with the text coercion rules."""
    return _per_field(spark, tables_dir, "server_name", payload.text_of, "server_name")


def extract_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested meta.id of each event."""
    return _per_field(spark, tables_dir, "id", payload.id_of, "meta.id")


def classify_bot(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Each event labelled bot, non-bot or parse-error (strict: fail on a readable
    value without the field)."""
    records = _parsed(spark, tables_dir).select("partition", "offset", "value")
    return stats.with_label(records, strict).select("partition", "offset", "label")


def payload_status(spark: SparkSession, tables_dir: str, name: str = "bot") -> DataFrame:
    """ok / malformed / missing for one payload field (default bot) of each record."""
    def derive(x, v, _name, _strict):
        return payload.status_of(x, v, F.col("value"))
    return _per_field(spark, tables_dir, "status", derive, name, readable=True)


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records no statistic can read, with the reason, written to their own table."""
    reasons = (_parsed(spark, tables_dir)
               .select("partition", "offset", "value", payload.json_type("value").alias("_kind"))
               .select("partition", "offset", payload.quarantine_reason("value", F.col("_kind")).alias("reason"),
                       "value")
               .withColumn("_unreadable", F.col("reason").isNotNull()))
    rows = payload.keep_where(reasons, "_unreadable")
    path = session.fresh_dir(spark, "quarantine")
    rows.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def key_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record re-keyed by its website."""
    return stats.key_by_site(_parsed(spark, tables_dir))


def key_by_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record re-keyed to the constant key of the global count."""
    return stats.key_by_constant(_records(spark, tables_dir))


# --- documents -----------------------------------------------------------------

def to_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index documents (id, verbatim source) from records with an id."""
    return documents.to_documents(_parsed(spark, tables_dir))


def latest_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest document per id across the whole topic."""
    return documents.latest_by_id(_parsed(spark, tables_dir))


def resent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered at more than one position, with how many distinct bodies."""
    return documents.resent_events(_parsed(spark, tables_dir))


def index_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records without a usable id, written to a rejects table."""
    rows = documents.rejects(_parsed(spark, tables_dir))
    path = session.fresh_dir(spark, "rejects")
    rows.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ensure_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the index if absent; the existing index is left as it is."""
    base = table_path(tables_dir, "index_docs")
    doc_index.ensure(spark, base)
    return doc_index.read_base(spark, base)


def index_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index after upserting every record: the changed documents are written as
    one new version, records without an id to the rejects table beside it."""
    records = documents.annotate(_parsed(spark, tables_dir)).persist()
    base = table_path(tables_dir, "index_docs")
    work = session.fresh_dir(spark, "index")
    try:
        documents.rejects(records).write.mode("overwrite").parquet(f"{work}/rejects/batch_id=0")
        doc_index.upsert_batch(spark, base, f"{work}/versions", records, batch_id=0)
    finally:
        records.unpersist()
    return doc_index.current(spark, base, f"{work}/versions")


def indexer_runs(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The document indexer run once for each file of the topic, as the topic grows; what each run did
    per partition.  A later call with the same ``work`` folder adds further runs."""
    base = table_path(tables_dir, "index_docs")
    doc_index.ensure(spark, base)
    runs = IndexerRuns(spark, base, work or session.fresh_dir(spark, "indexer_runs"))
    commits = read_table(spark, tables_dir, "consumer_offsets")
    for files in range(1, len(TOPIC_TABLES) + 1):
        topic_so_far = read_records(spark, *(table_path(tables_dir, name) for name in TOPIC_TABLES[:files]))
        runs.run(topic_so_far, commits)
    return runs.log()


def index_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upserted index folded into a new base table, read back on its own.

    After an upsert the index is the base plus a delta per batch; compaction
    writes their merge as a new base, which then serves reads with no deltas.
    """
    records = documents.annotate(_parsed(spark, tables_dir))
    base = table_path(tables_dir, "index_docs")
    work = session.fresh_dir(spark, "compaction")
    doc_index.upsert_batch(spark, base, f"{work}/versions", records, batch_id=0)
    new_base = doc_index.compact(spark, base, f"{work}/versions", f"{work}/base")
    return doc_index.read_base(spark, new_base)


def index_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index documents that are not the latest record of their id, and what is wrong with each."""
    return documents.audit(doc_index.read_base(spark, table_path(tables_dir, "index_docs")), _parsed(spark, tables_dir))


# --- typed events ------------------------------------------------------------------

TOPIC_TABLES = ("change_records", "change_records_2", "change_records_3")


def _whole_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change topic over all tables that hold a part of it."""
    session.prepare(spark)
    return read_records(spark, *[table_path(tables_dir, name) for name in TOPIC_TABLES])


def event_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as a typed event table without re-sent copies, stored by day and hour.

    Records without an id are written to a table beside it.  Rows are dealt by
    event time before the write, so a busy hour is shared by several tasks and
    every task writes few folders.
    """
    work = session.fresh_dir(spark, "event_archive")
    records = _whole_topic(spark, tables_dir)
    documents.rejects(records).write.parquet(f"{work}/rejects")
    rows = events.typed_events(records)
    utc = F.timestamp_add("SECOND", F.unix_seconds("event_time"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    dated = rows.withColumn("day", utc.cast("date")).withColumn("hour", F.hour(utc))
    (dated.repartitionByRange("event_time", "event_id")
     .write.partitionBy("day", "hour").parquet(f"{work}/events"))
    return spark.read.schema(dated.schema).parquet(f"{work}/events").drop("day", "hour")


def editor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's working sessions: time span, edits, pages and bytes changed."""
    path = session.fresh_dir(spark, "editor_sessions")
    rows = events.typed_events(_whole_topic(spark, tables_dir)).select(
        "event_time", "site", "type", "title", "user", "old_length", "new_length")
    rows.write.mode("overwrite").parquet(path)
    return events.editor_sessions(spark.read.schema(rows.schema).parquet(path))


def shared_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many editors every two websites share."""
    return editors.shared_editors(_edits(spark, tables_dir, "shared_editors"))


def editor_retention(spark: SparkSession, tables_dir: str, period="1 hour") -> DataFrame:
    """How many new editors of each website come back in later periods."""
    return editors.editor_retention(_edits(spark, tables_dir, "editor_retention"), period)


def _edits(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The edits of the whole topic, written once so that values are parsed once."""
    path = session.fresh_dir(spark, job)
    rows = editors.edits(_whole_topic(spark, tables_dir))
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def undeclared_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every account looks like a bot, learned from the accounts that say they are one."""
    path = session.fresh_dir(spark, "undeclared_bots")
    users = accounts.accounts(_whole_topic(spark, tables_dir))
    users.write.mode("overwrite").parquet(path)
    return accounts.bot_scores(spark.read.schema(users.schema).parquet(path))


def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that change events carry, with its types, how often it occurs and since when."""
    return fields.payload_fields(_whole_topic(spark, tables_dir))


def keyed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which value each key of the keyed topic had at any time."""
    return history.keyed_history(read_records(spark, table_path(tables_dir, "keyed_messages")))


# --- topic bookkeeping -----------------------------------------------------------

def committed_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's position per partition of the change topic."""
    return topic.committed_positions(read_table(spark, tables_dir, "consumer_offsets"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group trails the end of each partition."""
    return topic.consumer_lag(_records(spark, tables_dir), read_table(spark, tables_dir, "consumer_offsets"))


def partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, offsets, gaps, repeats and time range per partition."""
    return topic.partition_summary(_records(spark, tables_dir))


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and partitions reached per key of the keyed topic."""
    return topic.delivery_report(read_table(spark, tables_dir, "keyed_messages"))


def replay(spark: SparkSession, topic_path: str, group: str, work: str,
           topic_name: str = "keyed-topic") -> DataFrame:
    """Read a topic for a consumer group and store the group's position after reading.

    Positions are kept in ``work/commits``; partitions the group has never
    committed are read from their earliest offset.  The records read are
    written to a new ``work/read-<id>`` folder first and the commit follows, so
    a failure between the two re-reads rather than skips; nothing already in
    ``work`` is replaced.
    """
    records = read_records(spark, topic_path)
    commits_path = f"{work}/commits"
    try:
        stored = topic.committed_positions(spark.read.parquet(commits_path), topic_name, group)
    except AnalysisException:
        stored = None
    read = topic.resume_or_earliest(records, stored).select("key", "value", "partition", "offset")
    target = f"{work}/read-{uuid.uuid4().hex}"
    read.write.mode("errorifexists").parquet(target)
    done = spark.read.parquet(target)
    topic.next_positions(done, group, topic_name).write.mode("append").parquet(commits_path)
    return done


def replay_earliest(spark: SparkSession, tables_dir: str, group: str = "replay-console") -> DataFrame:
    """Every record of the keyed topic: a group with no stored position starts at the
    earliest offset, and its position is stored after reading."""
    return replay(spark, table_path(tables_dir, "keyed_messages"), group, session.fresh_dir(spark, "replay"))


def format_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and values from the demo templates over each record's offset."""
    msgs = read_table(spark, tables_dir, "keyed_messages")
    return msgs.select("partition", "offset",
                       codec.fill_template("id_%s", "offset").alias("new_key"),
                       codec.fill_template("sample value %s", "offset").alias("new_value"))


def _keyed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "keyed_messages").select(
        "key", "value", F.col("partition").alias("in_partition"), F.col("offset").alias("in_offset"))


def publish_keyed(spark: SparkSession, tables_dir: str, partitions: int = 12) -> DataFrame:
    """Keyed messages published so that equal keys share a partition."""
    path = session.fresh_dir(spark, "keyed_topic")
    sinks.publish_keyed(_keyed_messages(spark, tables_dir), path, ["in_partition", "in_offset"], partitions)
    return read_records(spark, path).select("key", "value", "partition", "offset")


def keyed_producer(spark: SparkSession, tables_dir: str, partitions: int = 12, work: str | None = None) -> DataFrame:
    """Keyed publish to ``work/topic``, with a report of the partition that each key reached
    in ``work/deliveries`` (``key, partition, records``, counted in what was written)."""
    work = work or session.fresh_dir(spark, "keyed_producer")
    sinks.publish_keyed(_keyed_messages(spark, tables_dir), f"{work}/topic", ["in_partition", "in_offset"], partitions)
    written = read_records(spark, f"{work}/topic").select("key", "value", "partition", "offset")
    deliveries = written.groupBy("key", "partition").agg(F.count(F.lit(1)).alias("records"))
    deliveries.write.mode("overwrite").parquet(f"{work}/deliveries")
    return written


def publish_unkeyed(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """Change-event values appended with null keys, Snappy-compressed."""
    values = _records(spark, tables_dir).select("value")
    path = session.fresh_dir(spark, "unkeyed_topic")
    sinks.publish_unkeyed(values, path, partitions)
    return read_records(spark, path)


# --- captured feeds -----------------------------------------------------------------

def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per complete event frame of each capture file."""
    captures = read_table(spark, tables_dir, "feed_captures").select("capture_id", "body")
    return feed.frame_captures(captures).select("capture_id", F.col("seq").cast("int"), "value")


def record_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Framed events stamped with their capture time."""
    captures = read_table(spark, tables_dir, "feed_captures").select("capture_id", "captured_at", "body")
    framed = feed.frame_captures(captures, keep=("capture_id", "captured_at"))
    return sinks.stamp(framed, "captured_at").select("capture_id", F.col("seq").cast("int"), "timestamp")


def feed_capture_publish(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    """Capture files published as unkeyed change records."""
    captures = read_table(spark, tables_dir, "feed_captures")
    path = session.fresh_dir(spark, "feed_topic")
    sinks.write_records(feed.capture_records(captures, partitions), path)
    return read_records(spark, path)
