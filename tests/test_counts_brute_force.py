"""End-to-end counts on the odd tables against plain-Python recounts."""

import json
from collections import Counter, defaultdict

import payload_rules as rules
from changestream.plans import batch
from changestream.sources.records import read_records, table_path


def _rows(spark, odd_dir):
    df = read_records(spark, table_path(odd_dir, "change_records"))
    return df.selectExpr("value", "partition", "offset", "unix_micros(timestamp) AS us").collect()


def test_bot_counts(spark, odd_dir):
    expected = Counter(rules.label(r.value) for r in _rows(spark, odd_dir))
    got = {r.label: r["count"] for r in batch.bot_counts(spark, odd_dir).collect()}
    assert got == dict(expected)


def test_website_counts_no_grace(spark, odd_dir):
    rows = _rows(spark, odd_dir)
    by_part = defaultdict(list)
    for r in rows:
        by_part[r.partition].append(r)
    expected = Counter()
    width = 60_000_000
    for items in by_part.values():
        for r in items:
            earlier = [x.us for x in items if x.offset < r.offset]
            end = r.us - r.us % width + width
            if earlier and end <= max(earlier):
                continue
            expected[(rules.website(r.value), (r.us - r.us % width) // 1000)] += 1
    got = {(r.website, r.window_start_ms): r["count"] for r in batch.website_counts_no_grace(spark, odd_dir).collect()}
    assert got == dict(expected)


def test_windowed_changelog_keys(spark, odd_dir):
    counts = Counter()
    for r in _rows(spark, odd_dir):
        start_ms = (r.us - r.us % 60_000_000) // 1000
        counts[(rules.website(r.value), start_ms)] += 1
    expected = {}
    for (site, start), n in counts.items():
        key = site.encode("utf-8") + start.to_bytes(8, "big", signed=True)
        expected[key.hex().upper()] = {"website": site, "count": n}
    got = {r.key_hex: json.loads(r.value) for r in batch.windowed_changelog_sink(spark, odd_dir).collect()}
    assert got == expected


def test_bot_share_by_site(spark, odd_dir):
    events, bots = Counter(), Counter()
    for r in _rows(spark, odd_dir):
        site = rules.website(r.value)
        events[site] += 1
        bots[site] += rules.label(r.value) == "bot"
    got = {r.website: (r.events, r.bot_events) for r in batch.bot_share_by_site(spark, odd_dir).collect()}
    assert got == {s: (events[s], bots[s]) for s in events}


def test_top_sites_hourly(spark, odd_dir):
    counts = Counter()
    for r in _rows(spark, odd_dir):
        counts[((r.us - r.us % 3_600_000_000) // 1000, rules.website(r.value))] += 1
    by_hour = defaultdict(list)
    for (hour, site), n in counts.items():
        by_hour[hour].append((-n, site))
    expected = {(h, i + 1, site, -n) for h, items in by_hour.items()
                for i, (n, site) in enumerate(sorted(items)[:10])}
    got = {(r.hour_start_ms, r.rank, r.website, r["count"]) for r in batch.top_sites_hourly(spark, odd_dir).collect()}
    assert got == expected


def test_per_record_jobs_match_the_rules(spark, odd_dir):
    values = {(r.partition, r.offset): r.value for r in _rows(spark, odd_dir)}
    checks = [
        (batch.extract_boolean, "bot", lambda v: rules.as_boolean(rules.get(v, "bot"))),
        (batch.extract_text, "server_name", lambda v: rules.as_text(rules.get(v, "server_name"))),
        (batch.extract_id, "id", rules.doc_id),
        (batch.classify_bot, "label", rules.label),
        (batch.payload_status, "status", rules.status),
        (batch.parse_payload, "json_type", rules.json_type),
    ]
    for job, column, rule in checks:
        rows = job(spark, odd_dir).collect()
        assert len(rows) == len(_rows(spark, odd_dir))
        for r in rows:
            assert r[column] == rule(values[(r.partition, r.offset)]), (job.__name__, r)
    for r in batch.key_by_site(spark, odd_dir).collect():
        assert r.key == rules.website(r.value)
