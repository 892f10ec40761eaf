import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.names import TIMESERIES_TOPIC
from changestream.operators import stats
from changestream.plans import batch, streams
from changestream.sinks import records as sinks
from changestream.sources.records import ENVELOPE, read_records, stream_records, table_path
from changestream.streaming import stats as sstats

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _split_by_offset(records, folder, n):
    """Write records as n files, each a slice of every partition's offset range, in order."""
    bounds = records.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    chunked = records.join(bounds, "partition").withColumn(
        "chunk", F.floor((F.col("offset") - F.col("lo")) * n / (F.col("hi") - F.col("lo") + 1)))
    for c in range(n):
        (chunked.filter(F.col("chunk") == c).select(*ENVELOPE.fieldNames()).coalesce(1)
         .write.mode("append").parquet(folder))
        time.sleep(0.05)


def _windowed(spark, path):
    return sinks.latest_per_key(sinks.read_changelog(spark, path, T.BinaryType()))


def test_streams_equal_batch_over_several_files(spark, odd_dir, scratch):
    records = read_records(spark, table_path(odd_dir, "change_records"))
    folder = f"{scratch}/input"
    _split_by_offset(records, folder, 4)
    stream = stream_records(spark, folder, files_per_trigger=1)
    work = f"{scratch}/fanout"
    topics = streams.run_fanout(stream, work)

    bots = {r.label: r["count"] for r in sstats.bot_totals_from_changelog(
        sinks.latest_per_key(sinks.read_changelog(spark, topics["bots"]))).collect()}
    assert bots == {r.label: r["count"] for r in stats.bot_counts(records).collect()}

    site = {(r.website, r.window_start_ms): r["count"]
            for r in streams.website_rows(_windowed(spark, topics["website"])).collect()}
    expected_site = {(r.website, r.window_start_ms): r["count"]
                     for r in batch.website_counts_no_grace(spark, odd_dir).collect()}
    assert site == expected_site

    series = {r.start_time: r.event_count
              for r in streams.timeseries_rows(_windowed(spark, topics["timeseries"])).collect()}
    expected_series = {r.start_time: r.event_count
                       for r in batch.event_timeseries_no_grace(spark, odd_dir).collect()}
    assert series == expected_series


def _arrivals(spark, folder):
    # Made-up arrival sequence, one file per batch: seconds after 2024-01-01T00:00:00Z.
    seconds = [[1, 12, 3], [4], [5], [20, 19]]
    offset = 0
    for group in seconds:
        rows = []
        for s in group:
            rows.append((None, "{}", 0, offset, BASE + dt.timedelta(seconds=s)))
            offset += 1
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def test_late_policies_on_a_fixed_sequence(spark, scratch):
    folder = f"{scratch}/arrivals"
    _arrivals(spark, folder)
    for late, expected in [("exact", {0: 1, 10: 1, 20: 1}), ("watermark", {0: 3, 10: 2, 20: 1})]:
        work = f"{scratch}/{late}"
        out = streams.run_timeseries_stats(stream_records(spark, folder, files_per_trigger=1), work, late)
        assert {int(r.start_time[17:19]): r.event_count for r in out.collect()} == expected
        # Totals only grow along the changelog.
        changelog = sinks.read_changelog(spark, f"{work}/{TIMESERIES_TOPIC}", T.BinaryType())
        seen = {}
        for r in streams.timeseries_rows(changelog.orderBy("offset")).collect():
            assert r.event_count >= seen.get(r.start_time, 0)
            seen[r.start_time] = r.event_count


def _exact_series(spark, folder, work, files=1):
    out = streams.run_timeseries_stats(stream_records(spark, folder, files_per_trigger=files), work)
    return {r.start_time: r.event_count for r in out.collect()}


def test_copies_of_a_record_in_two_batches_share_their_fate(spark, scratch):
    for rows in ([(0, 1), (1, 12)], [(1, 12), (2, 30), (3, 5)], [(3, 5), (4, 31)]):
        (spark.createDataFrame([(None, "{}", 0, o, BASE + dt.timedelta(seconds=s)) for o, s in rows], ENVELOPE)
         .coalesce(1).write.mode("append").parquet(f"{scratch}/in"))
        time.sleep(0.05)
    got = _exact_series(spark, f"{scratch}/in", scratch)
    assert {int(start[17:19]): n for start, n in got.items()} == {0: 1, 10: 2, 30: 2}


def test_a_record_that_turns_out_late_is_taken_back(spark, scratch):
    # Made-up records: offset 1 arrives last and ends the window of offset 2.
    for offset, second in ((0, 1), (2, 3), (1, 25)):
        (spark.createDataFrame([(None, "{}", 0, offset, BASE + dt.timedelta(seconds=second))], ENVELOPE)
         .coalesce(1).write.mode("append").parquet(f"{scratch}/in"))
        time.sleep(0.05)
    got = _exact_series(spark, f"{scratch}/in", scratch)
    assert {int(start[17:19]): n for start, n in got.items()} == {0: 1, 20: 1}


@pytest.mark.parametrize("files", [40, None])
def test_shuffled_part_files_count_like_one_file(spark, odd_dir, scratch, files):
    records = read_records(spark, table_path(odd_dir, "change_records"))
    records.repartition(150, F.rand(7)).write.parquet(f"{scratch}/in")
    stream = stream_records(spark, f"{scratch}/in", files_per_trigger=files)
    site = {(r.website, r.window_start_ms): r["count"] for r in streams.run_website_stats(stream, scratch).collect()}
    assert site == {(r.website, r.window_start_ms): r["count"]
                    for r in batch.website_counts_no_grace(spark, odd_dir).collect()}


def test_restart_resumes_from_state(spark, odd_dir, scratch):
    records = read_records(spark, table_path(odd_dir, "change_records"))
    staged = f"{scratch}/staged"
    bounds = records.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    half = records.join(bounds, "partition").withColumn(
        "second", F.col("offset") * 2 > F.col("lo") + F.col("hi"))
    half.filter(~F.col("second")).select(*ENVELOPE.fieldNames()).write.parquet(staged)
    work = f"{scratch}/bots"
    first = streams.run_bot_stats(stream_records(spark, staged), work)
    assert sum(r["count"] for r in first.collect()) < records.count()
    time.sleep(0.05)
    half.filter(F.col("second")).select(*ENVELOPE.fieldNames()).write.mode("append").parquet(staged)
    final = streams.run_bot_stats(stream_records(spark, staged), work)
    expected = {r.label: r["count"] for r in stats.bot_counts(records).collect()}
    assert {r.label: r["count"] for r in final.collect()} == expected
    state = sstats.bot_state(spark, f"{work}/checkpoints/bots")
    assert {r.label: r["count"] for r in state.collect()} == expected


def test_replay_after_failure_equals_clean_run(spark, odd_dir):
    clean = batch.index_upsert(spark, odd_dir)
    replayed = streams.replay_after_failure(spark, odd_dir)
    assert sorted(map(tuple, clean.collect()), key=repr) == sorted(map(tuple, replayed.collect()), key=repr)
    counts = streams.batch_counts(spark, odd_dir).collect()
    assert counts and all(r.received >= r.written for r in counts)


def test_strict_bot_stream_fails(spark, scratch):
    folder = f"{scratch}/strict_in"
    spark.createDataFrame([(None, "{}", 0, 0, BASE)], ENVELOPE).write.parquet(folder)
    with pytest.raises(Exception, match="without field bot"):
        streams.run_bot_stats(stream_records(spark, folder), f"{scratch}/strict", strict=True)


def test_indexer_resumes_from_group_positions(spark, odd_dir):
    from changestream.operators import documents, topic
    from changestream.sources.records import read_table
    pos = topic.committed_positions(read_table(spark, odd_dir, "consumer_offsets"), group="doc-indexer")
    records = topic.resume_from(read_records(spark, table_path(odd_dir, "change_records")), pos)
    index = spark.read.parquet(table_path(odd_dir, "index_docs"))
    expected = documents.upsert(index, records)
    got = streams.document_indexer(spark, odd_dir)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_stream_scan_keeps_every_row(spark, odd_dir):
    got = streams.stream_scan(spark, odd_dir)
    src = read_records(spark, table_path(odd_dir, "change_records"))
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_tail_saves_positions_once(spark, odd_dir, scratch):
    work = f"{scratch}/tail"
    first = streams.tail_latest(spark, odd_dir, work=work).count()
    assert os.path.isdir(f"{work}/start_positions".removeprefix("file:"))
    again = streams.tail_latest(spark, odd_dir, work=work).count()
    assert first == again == batch_tail_count(spark, odd_dir)


def batch_tail_count(spark, odd_dir):
    from changestream.operators import topic
    from changestream.sources.records import read_table
    pos = topic.committed_positions(read_table(spark, odd_dir, "consumer_offsets"), group="doc-indexer")
    return topic.resume_from(read_records(spark, table_path(odd_dir, "change_records")), pos).count()


def test_rerun_batch_overwrites_only_itself(spark, scratch):
    path = f"{scratch}/changelog"
    one = spark.createDataFrame([("bot", '{"bot":1}')], "key string, value string")
    two = spark.createDataFrame([("bot", '{"bot":2}'), ("non-bot", '{"non-bot":5}')], "key string, value string")
    sinks.write_changelog(one, path, 0)
    sinks.write_changelog(two, path, 1)
    sinks.write_changelog(one.selectExpr("key", "'{\"bot\":9}' AS value"), path, 0)
    rows = sorted((r.batch_id, r.key, r.value) for r in sinks.read_changelog(spark, path).collect())
    assert rows == [(0, "bot", '{"bot":9}'), (1, "bot", '{"bot":2}'), (1, "non-bot", '{"non-bot":5}')]
    latest = {r.key: r.value for r in sinks.latest_per_key(sinks.read_changelog(spark, path)).collect()}
    assert latest == {"bot": '{"bot":2}', "non-bot": '{"non-bot":5}'}


def test_exact_website_stream_survives_restart(spark, odd_dir, scratch):
    records = read_records(spark, table_path(odd_dir, "change_records"))
    folder = f"{scratch}/site_input"
    bounds = records.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    chunked = records.join(bounds, "partition").withColumn(
        "chunk", F.floor((F.col("offset") - F.col("lo")) * 4 / (F.col("hi") - F.col("lo") + 1)))
    work = f"{scratch}/site_restart"

    def run():
        return streams.run_website_stats(stream_records(spark, folder, files_per_trigger=1), work)

    for c in range(4):
        chunked.filter(F.col("chunk") == c).select(*ENVELOPE.fieldNames()).coalesce(1) \
            .write.mode("append").parquet(folder)
        time.sleep(0.05)
        if c in (1, 3):
            counts = run()
    got = {(r.website, r.window_start_ms): r["count"] for r in counts.collect()}
    expected = {(r.website, r.window_start_ms): r["count"]
                for r in batch.website_counts_no_grace(spark, odd_dir).collect()}
    assert got == expected


def test_strict_indexer_fails_on_a_record_without_id(spark, scratch):
    from changestream.sinks import index as doc_index
    from changestream.streaming import indexer as doc_indexer
    folder = f"{scratch}/strict_docs"
    # Made-up records for the test: one with an id, one without.
    spark.createDataFrame([(None, '{"meta":{"id":"a"}}', 0, 0, BASE), (None, '{"meta":{}}', 0, 1, BASE)],
                          ENVELOPE).write.parquet(folder)
    base = f"{scratch}/strict_base"
    doc_index.ensure(spark, base)
    job = doc_indexer.DocumentIndexer(base, f"{scratch}/strict_index", strict=True)
    with pytest.raises(Exception, match="usable meta.id"):
        sstats.run_available(doc_indexer.start(stream_records(spark, folder), job, f"{scratch}/strict_ckpt"))


def test_documents_are_counted_as_they_are_written(spark, scratch, monkeypatch):
    from changestream.sinks import index as doc_index
    from changestream.streaming import indexer as doc_indexer
    # Made-up records: two versions of one document, and one without an id.
    rows = [(None, '{"meta":{"id":"a"}}', 0, 0, BASE), (None, '{"meta":{"id":"a"}}', 0, 1, BASE), (None, None, 0, 2, BASE)]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(f"{scratch}/in")
    doc_index.ensure(spark, f"{scratch}/base")
    job = doc_indexer.DocumentIndexer(f"{scratch}/base", f"{scratch}/index")
    upsert = doc_index.upsert_batch

    def without_result(*args):
        upsert(*args)

    monkeypatch.setattr(doc_index, "upsert_batch", without_result)  # so nothing can be read back
    for run in range(2):  # the second finds the same records again, and no document changes
        stream = stream_records(spark, f"{scratch}/in")
        sstats.run_available(doc_indexer.start(stream, job, f"{scratch}/checkpoint_{run}"))
        if run == 0:
            assert [(r.received, r.written) for r in job.batch_counts().collect()] == [(3, 1)]
            job = doc_indexer.DocumentIndexer(f"{scratch}/index/versions/batch_id=0", f"{scratch}/again")
    assert [(r.received, r.written) for r in job.batch_counts().collect()] == [(3, 0)]


def test_statistics_can_go_to_a_broker(spark, odd_dir, scratch):
    sent = {}

    def broker(name):
        def sink(updates, batch_id):
            messages = sinks.broker_messages(updates)
            assert [f.dataType for f in messages.schema] == [T.BinaryType(), T.StringType()]
            sent.setdefault(name, {}).update({bytes(r.key): r.value for r in messages.collect()})
        return sink

    stream = streams.change_stream(spark, odd_dir)
    queries, _ = streams.start_fanout(stream, scratch, available_now=True, to={n: broker(n) for n in streams.STATISTICS})
    for query in queries:
        sstats.run_available(query)
    topics = streams.run_fanout(streams.change_stream(spark, odd_dir), f"{scratch}/tables")
    expected = {(r.statistic, r.key_hex, r.value) for r in streams.topic_messages(spark, topics).collect()}
    assert {(n, key.hex().upper(), value) for n, found in sent.items() for key, value in found.items()} == expected
