"""Typed events, working sessions and the index audit against plain-Python recounts."""

import datetime as dt

import payload_rules as rules
from changestream.operators import documents
from changestream.plans import batch
from changestream.sources.records import read_records, table_path


def _latest(records):
    best = {}
    for r in records.select("value", "partition", "offset").collect():
        event_id = rules.doc_id(r.value)
        if event_id is not None and (event_id not in best or (r.offset, r.partition) > best[event_id][0]):
            best[event_id] = ((r.offset, r.partition), r.value)
    return best


def _topic(spark, folder):
    return read_records(spark, *[table_path(folder, name) for name in batch.TOPIC_TABLES])


def _of(kind, value):
    return value if type(value) is kind else None


def _inner(event, name, key):
    return _of(int, event[name].get(key)) if isinstance(event.get(name), dict) else None


def test_archive_holds_the_latest_record_of_each_id(spark, odd_dir):
    expected = {}
    for event_id, (_, text) in _latest(_topic(spark, odd_dir)).items():
        e = rules.parse(text)
        expected[event_id] = (
            _of(int, e.get("timestamp")), _of(str, e.get("server_name")), _of(str, e.get("type")),
            _of(int, e.get("namespace")), _of(str, e.get("title")), _of(str, e.get("user")),
            _of(str, e.get("comment")), rules.as_boolean(rules.get(text, "bot")), _of(bool, e.get("minor")),
            _inner(e, "length", "old"), _inner(e, "length", "new"),
            _inner(e, "revision", "old"), _inner(e, "revision", "new"))
    rows = batch.event_archive(spark, odd_dir).selectExpr("event_id", "unix_seconds(event_time)", "* except (event_id, event_time)").collect()
    assert len(rows) == len(expected) > 1000
    assert {r[0]: tuple(r[1:]) for r in rows} == expected


def test_sessions_match_a_walk_through_each_users_events(spark, odd_dir):
    by_user = {}
    for _, text in _latest(_topic(spark, odd_dir)).values():
        e = rules.parse(text)
        if _of(str, e.get("user")) is not None and e.get("type") in ("edit", "new") and _of(int, e.get("timestamp")) is not None:
            by_user.setdefault(e["user"], []).append(e)
    expected = {}
    for user, found in by_user.items():
        last = None
        for e in sorted(found, key=lambda e: e["timestamp"]):
            if last is None or e["timestamp"] - last > 3600:
                session = expected[user, e["timestamp"]] = [0, 0, set(), 0]
            last = session[0] = e["timestamp"]
            session[1] += 1
            if isinstance(e.get("server_name"), str) and isinstance(e.get("title"), str):
                session[2].add((e["server_name"], e["title"]))
            new = _inner(e, "length", "new")
            session[3] += 0 if new is None else new - (_inner(e, "length", "old") or 0)
    got = {(r.user, int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp())):
           [int(r.session_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.edits, r.pages, r.bytes_changed]
           for r in batch.editor_sessions(spark, odd_dir).collect()}
    assert got == {key: [end, n, len(pages), size] for key, (end, n, pages, size) in expected.items()}


def test_audit_names_every_fault(spark):
    event = '{{"meta":{{"id":"{}"}}}}'.format
    records = spark.createDataFrame(
        [(event(i), 0, o) for o, i in enumerate(["gone", "same", "old", "ahead", "text", "unplaced"])],
        "value string, partition int, offset long")
    index = spark.createDataFrame(
        [("same", event("same"), 0, 1), ("old", "{}", 0, 0), ("ahead", "{}", 1, 3), ("text", "{}", 0, 4),
         ("unplaced", event("unplaced"), None, 5), ("unknown", "{}", 0, 9)],
        "id string, source string, src_partition int, src_offset long")
    got = {r.id: r.status for r in documents.audit(index, records).collect()}
    assert got == {"gone": "missing", "old": "outdated", "ahead": "ahead", "text": "changed",
                   "unplaced": "no_position", "unknown": "not_in_topic"}


def test_audit_after_an_upsert_finds_only_what_the_topic_never_had(spark, odd_dir):
    records = read_records(spark, table_path(odd_dir, "change_records"))
    index = documents.upsert(spark.read.parquet(table_path(odd_dir, "index_docs")), records)
    assert {r.status for r in documents.audit(index, records).collect()} <= {"not_in_topic", "ahead", "changed"}


def test_producer_reports_the_partition_of_each_key(spark, odd_dir, scratch):
    written = batch.keyed_producer(spark, odd_dir, work=scratch)
    report = spark.read.parquet(f"{scratch}/deliveries").collect()
    assert sum(r.records for r in report) == written.count() > 0
    keys = [r.key for r in report if r.key is not None]
    assert len(keys) == len(set(keys))
