import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from changestream.functions import codec, timewin
from changestream.operators import stats
from changestream.plans import batch
from changestream.plans.reference_sql import reference_sql

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _at(spark, seconds):
    rows = [(BASE + dt.timedelta(seconds=s),) for s in seconds]
    return spark.createDataFrame(rows, "timestamp timestamp")


def test_window_boundaries(spark):
    df = _at(spark, [0, 9.999954, 10])
    got = [r[0] for r in df.select(timewin.window_start_ms("timestamp", "10 seconds")).collect()]
    start = 1704067200000
    assert got == [start, start, start + 10_000]


def test_iso_text_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = _at(spark, [5, 61])
        got = stats.event_timeseries(df.withColumn("x", F.lit(1))).orderBy("start_time").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.start_time, r.end_time, r.window_size, r.event_count) for r in got] == [
        ("2024-01-01T00:00:00Z", "2024-01-01T00:00:10Z", 10000, 1),
        ("2024-01-01T00:01:00Z", "2024-01-01T00:01:10Z", 10000, 1),
    ]


def test_size_parsing():
    assert timewin.size_ms("10 seconds") == 10_000
    assert timewin.size_ms("1 minute") == 60_000
    assert timewin.size_ms(250) == 250
    with pytest.raises(ValueError):
        timewin.size_ms("soon")


def test_windowed_key_layout(spark):
    df = spark.createDataFrame([("en.wikipedia.org", 1704067260000)], "site string, start long")
    got = df.select(codec.hex_upper(codec.windowed_key("site", "start"))).first()[0]
    assert got == "656E2E77696B6970656469612E6F72670000018CC252DE60"


def test_json_values(spark):
    df = spark.createDataFrame([("non-bot", 7)], "label string, count long")
    assert df.select(codec.label_count_json()).first()[0] == '{"non-bot":7}'
    df = spark.createDataFrame([("a.example.org", 2)], "website string, count long")
    assert df.select(codec.website_count_json()).first()[0] == '{"website":"a.example.org","count":2}'


def _duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["change_records", "feed_captures", "keyed_messages", "index_docs", "consumer_offsets"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(v)
    return tuple(out)


JOBS_WITH_SQL = ["event_timeseries", "window_bounds", "tumbling_windows", "key_by_constant",
                 "late_drop", "late_drop_report", "event_timeseries_no_grace",
                 "committed_positions", "consumer_lag", "partition_summary", "delivery_report",
                 "replay_earliest", "format_records", "ensure_index", "feed_ingest", "record_time",
                 "event_timeseries_json"]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, odd_dir, job):
    expected = sorted((_norm(r) for r in _duck(odd_dir).execute(reference_sql(job)).fetchall()), key=repr)
    got = sorted((_norm(r) for r in getattr(batch, job)(spark, odd_dir).collect()), key=repr)
    if job.endswith("_json"):
        expected = sorted(((k, json.loads(v)) for k, v in expected), key=repr)
        got = sorted(((k, json.loads(v)) for k, v in got), key=repr)
    assert got == expected


def test_counts_sum_to_rows(spark, odd_dir):
    n = batch._records(spark, odd_dir).count()
    assert batch.website_counts(spark, odd_dir).agg(F.sum("count")).first()[0] == n
    assert batch.event_timeseries(spark, odd_dir).agg(F.sum("event_count")).first()[0] == n
