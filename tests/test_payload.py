import pytest
from pyspark.sql import functions as F

import payload_rules as rules
from changestream.functions import payload
from changestream.sources.records import read_records, table_path

# Made-up field values and payloads for the test, covering every coercion branch.
FIELD_CASES = [
    # (JSON of the field, label, server_name text)
    ("true", "bot", "true"),
    ("false", "non-bot", "false"),
    ('"true"', "bot", "true"),
    ('" true "', "bot", " true "),
    ('"TRUE"', "non-bot", "TRUE"),
    ('"yes"', "non-bot", "yes"),
    ('"1"', "non-bot", "1"),
    ("1", "bot", "1"),
    ("-7", "bot", "-7"),
    ("0", "non-bot", "0"),
    ("1.5", "non-bot", "1.5"),
    ("1.0", "non-bot", "1.0"),
    ("1.50", "non-bot", "1.5"),
    ("1e3", "non-bot", "1000.0"),
    ("null", "non-bot", "null"),
    ("{}", "non-bot", ""),
    ("[true]", "non-bot", ""),
    ("12345678901234567890", "bot", "12345678901234567890"),
]


def test_field_coercion(spark):
    rows = [(f'{{"bot":{j},"server_name":{j}}}',) for j, _, _ in FIELD_CASES]
    df = spark.createDataFrame(rows, "value string")
    v = payload.parse("value")
    got = df.select(payload.bot_label(v).alias("l"), payload.website(v).alias("w")).collect()
    assert [(r.l, r.w) for r in got] == [(lab, txt) for _, lab, txt in FIELD_CASES]


RECORD_CASES = [
    # (record value, status, default label)
    ('{"bot":tru', "malformed", "parse-error"),
    ("not json", "malformed", "parse-error"),
    ("{'bot':true}", "malformed", "parse-error"),
    ("{}", "missing", "parse-error"),
    ("[]", "missing", "parse-error"),
    ("42", "missing", "parse-error"),
    ("null", "missing", "parse-error"),
    ("", "missing", "parse-error"),
    (None, "missing", "parse-error"),
    ('{"bot":true} x', "ok", "bot"),
    ('{"bot":false,"bot":true}', "ok", "bot"),
    ('{"bot":null}', "ok", "non-bot"),
]


def test_record_status_and_label(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in RECORD_CASES], "value string")
    got = df.select(payload.status("value").alias("s"),
                    payload.bot_label(payload.parse("value")).alias("l")).collect()
    assert [(r.s, r.l) for r in got] == [(s, lab) for _, s, lab in RECORD_CASES]


@pytest.mark.parametrize("value", ["{}", "[]", "42", "null"])
def test_strict_label_fails_on_readable_value_without_field(spark, value):
    df = spark.createDataFrame([(value,)], "value string")
    with pytest.raises(Exception, match="without field bot"):
        df.select(payload.bot_label(payload.parse("value"), strict=True)).collect()


@pytest.mark.parametrize("value", [None, "", "not json"])
def test_strict_label_keeps_unreadable_as_parse_error(spark, value):
    df = spark.createDataFrame([(value,)], "value string")
    assert df.select(payload.bot_label(payload.parse("value"), strict=True)).first()[0] == "parse-error"


def test_ids(spark):
    cases = [
        ('{"meta":{"id":"a b"}}', "a b"),
        ('{"meta":{"id":5}}', "5"),
        ('{"meta":{"id":true}}', "true"),
        ('{"meta":{"id":null}}', None),
        ('{"meta":{"id":[1]}}', None),
        ('{"meta":{"id":{}}}', None),
        ('{"meta":[1]}', None),
        ('{"meta":{}}', None),
        ("{'meta':{'id':'x'}}", None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in cases], "value string")
    got = [r[0] for r in df.select(payload.document_id(payload.parse("value"))).collect()]
    assert got == [i for _, i in cases]


def test_every_odd_record_matches_the_rules(spark, odd_dir):
    """Brute force: every record of the odd table, Spark expressions against plain Python."""
    records = read_records(spark, table_path(odd_dir, "change_records"))
    v = payload.parse("value")
    rows = records.select(
        "value",
        payload.bot_label(v).alias("label"),
        payload.website(v).alias("website"),
        payload.document_id(v).alias("id"),
        payload.status("value").alias("status"),
        payload.json_type("value").alias("json_type"),
        payload.quarantine_reason("value").alias("reason"),
        payload.bot_flag(v).alias("flag"),
    ).collect()
    assert len(rows) > 2000
    for r in rows:
        expected = (rules.label(r.value), rules.website(r.value), rules.doc_id(r.value),
                    rules.status(r.value), rules.json_type(r.value), rules.quarantine_reason(r.value),
                    rules.as_boolean(rules.get(r.value, "bot")))
        assert (r.label, r.website, r.id, r.status, r.json_type, r.reason, r.flag) == expected, r.value


def test_labels_sum_to_row_count(spark, odd_dir):
    from changestream.operators import stats
    records = read_records(spark, table_path(odd_dir, "change_records"))
    total = stats.bot_counts(records).agg(F.sum("count")).first()[0]
    assert total == records.count()


# Made-up payloads for the test that stress the field-only read: case, NaN, duplicates,
# nesting, blanks, a byte-order mark and a broken field after a good one.
TRICKY = ['{"Bot":true}', '{"BOT":true,"bot":false}', '{"bot":NaN}', '{"bot":Infinity}',
          '{"bot":true,"x":tru}', '﻿{"bot":true}', ' \t{"bot":true}\n', '{"bot":{"a":1,"a":2}}',
          '{"meta":{"id":"a"},"meta":{"id":"b"}}', '{"meta":{"id":"a"},"meta":"x"}', '{"meta":{"id":1.0}}', '{"meta":{"ID":"a"}}', '{"meta":"x"}',
          '{"server_name":"  A  "}', '{"server_name":1e2}', '{"bot":01}', '{"bot":true}//c',
          '{"bot":"true\\u0000"}', '{"server_name":"\\u00e9t\\u00e9"}']


def test_field_reads_agree_with_the_rules(spark):
    df = spark.createDataFrame([(v,) for v in TRICKY], "value string")
    outputs = {"label": (payload.label_of, "bot"), "site": (payload.website_of, "server_name")}
    fast = payload.with_fields(df, outputs)
    full = payload.with_fields(df, outputs, readable=True)
    ids = payload.with_field(df, "id", payload.id_of, "meta.id")
    for got in (fast.collect(), full.collect()):
        for r in got:
            assert (r.label, r.site) == (rules.label(r.value), rules.website(r.value)), r.value
    for r in ids.collect():
        assert r.id == rules.doc_id(r.value), r.value
