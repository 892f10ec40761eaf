from pyspark.sql import functions as F

from changestream.operators import topic
from changestream.plans import batch
from changestream.sinks import records as sinks
from changestream.sources.records import read_records, read_table


def test_demo_records_round_trip(spark, scratch):
    # The demo producer's input: two rounds of id_<j> / sample value <j> for j = 1..10.
    seq = spark.range(20).select(F.col("id").alias("n"), ((F.col("id") % 10) + 1).alias("j"))
    msgs = seq.select(F.format_string("id_%s", F.col("j").cast("string")).alias("key"),
                      F.format_string("sample value %s", F.col("j").cast("string")).alias("value"), "n")
    path = f"{scratch}/demo"
    sinks.publish_keyed(msgs, path, ["n"], partitions=3)
    out = read_records(spark, path)
    report = topic.delivery_report(out).collect()
    assert out.count() == 20
    assert len(report) == 10
    assert all(r.records == 2 and r.partitions == 1 for r in report)


def test_keyed_publish_laws(spark, odd_dir):
    out = batch.publish_keyed(spark, odd_dir, partitions=5)
    src = read_table(spark, odd_dir, "keyed_messages")
    assert out.count() == src.count()
    assert sorted(map(tuple, out.select("key", "value").collect()), key=repr) == \
        sorted(map(tuple, src.select("key", "value").collect()), key=repr)
    per_key = out.filter(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert per_key.filter("n > 1").count() == 0
    assert out.filter((F.col("partition") < 0) | (F.col("partition") >= 5)).count() == 0
    assert out.groupBy("partition", "offset").count().filter("count > 1").count() == 0


def test_offsets_dense_and_in_input_order(spark):
    rows = [(i % 3, i) for i in range(50)]
    df = spark.createDataFrame(rows, "partition int, seq long")
    got = topic.assign_offsets(df, ["seq"], bucket_size=4).collect()
    by_part = {}
    for r in got:
        by_part.setdefault(r.partition, []).append((r.seq, r.offset))
    for items in by_part.values():
        items.sort()
        assert [o for _, o in items] == list(range(len(items)))


def test_decode_round_trip(spark, odd_dir):
    from changestream.functions import codec
    src = read_records(spark, f"{odd_dir}/change_records.parquet")
    out = codec.decode_wire(src.select("partition", "offset", codec.to_bytes("value").alias("data")))
    joined = out.join(src, ["partition", "offset"])
    assert joined.filter(~F.col("value_text").eqNullSafe(F.col("value"))).count() == 0
    assert out.filter(F.col("value_text").isNull() != F.col("value_hex").isNull()).count() == 0


def test_unkeyed_publish_keeps_values(spark, odd_dir):
    out = batch.publish_unkeyed(spark, odd_dir)
    src = read_records(spark, f"{odd_dir}/change_records.parquet")
    assert sorted(r.value or "\0" for r in out.collect()) == sorted(r.value or "\0" for r in src.collect())
    assert out.groupBy("partition", "offset").count().filter("count > 1").count() == 0


def test_replay_stores_position_and_resumes(spark, odd_dir, scratch):
    path = f"{odd_dir}/keyed_messages.parquet"
    first = batch.replay(spark, path, "g", f"{scratch}/r1")
    assert first.count() == read_records(spark, path).count()
    second = batch.replay(spark, path, "g", f"{scratch}/r1")
    assert second.count() == 0
    commits = spark.read.parquet(f"{scratch}/r1/commits")
    assert commits.filter("group_id = 'g'").count() > 0


def test_kafka_starting_offsets(spark, odd_dir):
    commits = read_table(spark, odd_dir, "consumer_offsets")
    pos = topic.committed_positions(commits, group="doc-indexer")
    text = topic.kafka_starting_offsets(pos, "change.recent")
    import json
    parsed = json.loads(text)
    assert parsed["change.recent"] == {str(r.partition): r.committed_offset for r in pos.collect()}


def test_kafka_producer_settings():
    opts = sinks.kafka_options("broker:9092", "change.recent")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "topic": "change.recent",
                    "kafka.linger.ms": "20", "kafka.batch.size": "32768",
                    "kafka.compression.type": "snappy"}
