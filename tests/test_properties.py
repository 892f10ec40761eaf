"""Property tests over small generated inputs, checked against the plain-Python rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import payload_rules as rules
from changestream.operators import documents, stats
from changestream.sources.records import ENVELOPE

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

# Made-up payloads for the tests: readable, unreadable, repeated fields and odd types.
PAYLOADS = [None, "", "not json", "{'bot':true}", "[]", "42", "null", "{}",
            '{"bot":true,"server_name":"a.example.org","meta":{"id":"x"}}',
            '{"bot":false,"server_name":"b.example.org","meta":{"id":"y"}}',
            '{"bot":" true ","server_name":null,"meta":{"id":7}}',
            '{"bot":1,"bot":0,"meta":{"id":"x"}} trailing',
            '{"bot":"TRUE","server_name":{},"meta":[1]}',
            '{"bot":2,"server_name":"A.example.org ","meta":{"id":"y"}}']

record = st.tuples(st.integers(0, 2), st.integers(0, 40), st.integers(0, 120_000_000),
                   st.sampled_from(PAYLOADS))


def _frame(spark, rows):
    data = [(None, v, p, o, BASE + dt.timedelta(microseconds=us)) for p, o, us, v in rows]
    return spark.createDataFrame(data, ENVELOPE)


def _dedupe_positions(rows):
    """Repeated (partition, offset) rows are copies: keep the first row for each position."""
    seen = {}
    for r in rows:
        seen.setdefault((r[0], r[1]), r)
    out = []
    for r in rows:
        out.append(seen[(r[0], r[1])])
    return out


@SETTINGS
@given(st.lists(record, min_size=1, max_size=40))
def test_bot_counts_sum_to_rows(spark, rows):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    got = {r.label: r["count"] for r in stats.bot_counts(_frame(spark, rows)).collect()}
    expected = {}
    for _, _, _, v in rows:
        expected[rules.label(v)] = expected.get(rules.label(v), 0) + 1
    assert got == expected and sum(got.values()) == len(rows)


@SETTINGS
@given(st.lists(record, min_size=1, max_size=30))
def test_upsert_is_idempotent(spark, rows):
    rows = _dedupe_positions(rows)
    index = spark.createDataFrame([("x", "old", None, None), ("y", "old-y", 0, 20)],
                                  "id string, source string, src_partition int, src_offset long")
    records = _frame(spark, rows)
    once = documents.upsert(index, records)
    twice = documents.upsert(once, records)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


line = st.sampled_from(["data: a", "data:b", "data", "data: {\"x\":", "event: message", "id: 3",
                        ": comment", "", "other"])
ending = st.sampled_from(["\n", "\r\n", "\r"])


def _frames_by_hand(body):
    """Line by line, as an event-stream reader does: a blank line dispatches the
    data gathered so far; an incomplete last line and undispatched data are dropped."""
    text = body.replace("\r\n", "\n").replace("\r", "\n")
    lines = text.split("\n")[:-1]
    out, data = [], []
    for ln in lines:
        if ln == "":
            if data:
                out.append("\n".join(data))
            data = []
        elif ln == "data" or ln.startswith("data:"):
            value = ln[5:]
            data.append(value[1:] if value.startswith(" ") else value)
    return out
