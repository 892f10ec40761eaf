import zlib

from pyspark.sql import functions as F

from changestream.llm.shards import assign_shards, jump_shard, write_shards


def test_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    for shards in (1, 2, 7, 16, 100):
        moved = keys.select(jump_shard(F.col("id"), shards).alias("a"), jump_shard(F.col("id"), shards + 1).alias("b"))
        counts = moved.selectExpr("count_if(a != b)", "count_if(a != b and b != %d)" % shards, "max(a)", "min(a)").first()
        assert abs(counts[0] - 20_000 / (shards + 1)) < 5 * (20_000 / (shards + 1)) ** 0.5
        assert (counts[1], counts[2], counts[3]) == (0, shards - 1, 0)


def test_slots_are_gapless_and_sizes_are_bytes(spark):
    rows = [(i, "é" * (i % 5)) for i in range(3000)] + [(None, None), (7, None), (7, None)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(9), 16).collect()
    assert len(found) == len(rows)
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sized = {(r.doc_id, r["size"], r.text_crc32) for r in found}
    assert sized == {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows}


def test_empty_table_and_written_shards(spark, scratch):
    schema = "doc_id long, text string, slot string"
    assert assign_shards(spark.createDataFrame([], schema), 4).count() == 0
    docs = spark.createDataFrame([(i, str(i), None) for i in range(50)], schema)
    write_shards(docs, f"{scratch}/shards", 4)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.filter(F.col("shard") == jump_shard(F.col("doc_id"), 4)).count() == 50
