"""Bot scores rank accounts that flag themselves above those that never do."""

from collections import defaultdict

import payload_rules as rules
from changestream.operators import accounts
from changestream.plans import batch
from changestream.sources.records import read_records, table_path


def test_scores_rank_declared_bots_first(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    rows = batch.undeclared_bots(spark, tables).collect()
    bots = [r.score for r in rows if r.flagged * 2 > r.events]
    others = [r.score for r in rows if not r.flagged]
    assert len(rows) == len({r.user for r in rows}) and all(0 <= r.score <= 1 for r in rows)
    right = sum((b > o) + 0.5 * (b == o) for b in bots for o in others)
    assert right >= 0.9 * len(bots) * len(others) > 0


def test_events_and_flags_match_a_recount(spark, odd_dir):
    counts = defaultdict(lambda: [0, 0])
    for r in read_records(spark, *[table_path(odd_dir, name) for name in batch.TOPIC_TABLES]).collect():
        event = rules.parse(r.value)
        if isinstance(event, dict) and isinstance(event.get("user"), str):
            counts[event["user"]][0] += 1
            counts[event["user"]][1] += rules.as_boolean(rules.get(r.value, "bot")) is True
    assert {r.user: [r.events, r.flagged] for r in batch.undeclared_bots(spark, odd_dir).collect()} == counts


def test_own_flags_do_not_count_and_small_tables_work(spark):
    schema = "user string, events long, flagged long, minutes long, websites long"
    # Made-up accounts.
    rows = [(f"user{i}" + "bot" * (i % 3 == 0), 5, 5 * (i % 3 == 0), 2, 1) for i in range(60)]
    before = {r.user: r.score for r in accounts.bot_scores(spark.createDataFrame(rows, schema)).collect()}
    rows[1] = ("user1", 5, 5, 2, 1)
    after = {r.user: r.score for r in accounts.bot_scores(spark.createDataFrame(rows, schema)).collect()}
    assert abs(before["user1"] - after["user1"]) < 1e-9 and before != after
    assert [r.score for r in accounts.bot_scores(spark.createDataFrame(rows[:1], schema)).collect()] == [0.5]
    assert accounts.bot_scores(spark.createDataFrame([("", 1, 0, 1, 0), ("x", 1, 0, 1, 0)], schema)).count() == 2
    assert accounts.bot_scores(spark.createDataFrame([], schema)).count() == 0
