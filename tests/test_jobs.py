"""Results of jobs that write tables or run several streams, and jobs stated in SQL."""

import datetime as dt
import json
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import payload_rules as rules
from changestream.operators import stats
from changestream.plans import batch, reference_sql, streams
from changestream.sources.records import read_records, table_path

SQL_JOBS = sorted(path.stem for path in (Path(reference_sql.__file__).parent / "sql").glob("*.sql"))


def _records(spark, folder):
    return read_records(spark, table_path(folder, "change_records")).select("partition", "offset", "value").collect()


def test_rejects_are_the_records_without_an_id(spark, odd_dir):
    expected = Counter(tuple(r) for r in _records(spark, odd_dir) if rules.doc_id(r.value) is None)
    assert expected and Counter(map(tuple, batch.index_rejects(spark, odd_dir).collect())) == expected


def test_quarantine_names_the_reason(spark, odd_dir):
    expected = Counter((r.partition, r.offset, rules.quarantine_reason(r.value), r.value)
                       for r in _records(spark, odd_dir) if rules.quarantine_reason(r.value))
    got = batch.payload_quarantine(spark, odd_dir).select("partition", "offset", "reason", "value").collect()
    assert expected and Counter(map(tuple, got)) == expected


def test_backfill_holds_the_totals_of_all_statistics(spark, odd_dir):
    topics = {}
    for r in streams.stats_backfill(spark, odd_dir).collect():
        topics.setdefault(r.topic, {})[r.key_hex] = json.loads(r.value)
    bots = {bytes.fromhex(key).decode(): value for key, value in topics[streams.BOT_TOPIC].items()}
    assert bots == {r.label: {r.label: r["count"]} for r in batch.bot_counts(spark, odd_dir).collect()}
    site = {(r.website.encode() + r.window_start_ms.to_bytes(8, "big")).hex().upper():
            {"website": r.website, "count": r["count"]} for r in batch.website_counts_no_grace(spark, odd_dir).collect()}
    assert topics[streams.WEBSITE_TOPIC] == site
    series = {r.start_time: r.event_count for r in batch.event_timeseries_no_grace(spark, odd_dir).collect()}
    assert {v["start_time"]: v["event_count"] for v in topics[streams.TIMESERIES_TOPIC].values()} == series


def test_a_users_own_branch_counts_every_record(spark, odd_dir):
    expected = Counter(rules.as_text(rules.get(r.value, "type")) or "parse-error" for r in _records(spark, odd_dir)
                       if rules.as_text(rules.get(r.value, "type")) != "")
    got = {r.type: r["count"] for r in streams.custom_processor(spark, odd_dir).collect() if r.type != ""}
    assert got == dict(expected)


def test_one_batch_has_nothing_late_for_the_watermark(spark, odd_dir):
    records = read_records(spark, table_path(odd_dir, "change_records"))
    got = streams.website_counts_watermark(spark, odd_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, stats.website_counts(records).collect())) != []


def test_second_indexer_run_reads_only_what_arrived(spark, odd_dir, scratch):
    tables, work = f"{scratch}/tables", f"{scratch}/work"
    for name in ("consumer_offsets", "index_docs"):
        spark.read.parquet(table_path(odd_dir, name)).write.parquet(table_path(tables, name))
    received = []
    for name in ("change_records", "change_records_2"):
        read_records(spark, table_path(odd_dir, name)).write.mode("append").parquet(table_path(tables, "change_records"))
        job = streams.run_indexer(spark, tables, work=work)
        received.append(sum(r.received for r in job.batch_counts().collect()))
    # Every partition starts at or before its end, so all later records are read, and once.
    assert received[1] - received[0] == read_records(spark, table_path(odd_dir, "change_records_2")).count()


def _plain(row):
    return tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None)
                 if isinstance(v, dt.datetime) and v.tzinfo is not None else v for v in row)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_returns_what_its_sql_states(spark, data_dir, name):
    tables = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("change_records", "feed_captures", "keyed_messages", "index_docs", "consumer_offsets"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{tables}/{table}.parquet'")
    expected = con.execute(reference_sql.reference_sql(name)).fetchall()
    job = getattr(batch, name, None) or getattr(streams, name)
    got = job(spark, tables).collect()
    assert sorted(map(_plain, got), key=repr) == sorted(map(_plain, expected), key=repr)
