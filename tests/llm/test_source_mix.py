import math

from pyspark.sql import functions as F

from changestream.llm import scale
from changestream.llm.source_mix import mix_sources, poisson_steps

SCHEMA = "doc_id long, text string, source string, rate string"


def test_distribution_function(spark):
    for rate in (0.01, 1.0, 30.0, 900.0):
        steps = spark.range(1).select(poisson_steps(F.lit(rate)).alias("s")).first().s
        p = [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(len(steps))]
        assert all(abs(sum(p[: k + 1]) - s) < 1e-9 for k, s in enumerate(steps))
        assert steps[-1] > 1 - 1e-9


def test_sources_reach_their_weights(spark):
    rows = [(i, "x" * 100, "big" if i % 10 else "small", None) for i in range(20_000)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), {"small": 3.0}).select("row.source", "row.doc_id", "copy")
    sums = dict(mixed.groupBy("source").count().collect())
    assert abs(sums["small"] - 15_000) < 800 and abs(sums["big"] - 5_000) < 400
    assert mixed.distinct().count() == mixed.count()


def test_very_high_rates(spark):
    rows = [(i, "x" * 30_000, "big", None) for i in range(30)] + [(100 + i, "y", "tiny", None) for i in range(9)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), {"big": 1.0, "tiny": 1.0}).groupBy("row.source", "row.doc_id").count()
    counts = [r["count"] for r in mixed.collect() if r.source == "tiny"]
    # Each count has mean 50,000 and a standard deviation of 224.
    assert len(counts) == 9 and all(abs(n - 50_000) < 1_200 for n in counts) and len(set(counts)) > 5


def test_same_mix_beyond_the_broadcast_bound(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "t", str(i % 7), None) for i in range(500)], SCHEMA)
    rows = {tuple(r) for r in mix_sources(docs).select("row.doc_id", "copy").collect()}
    monkeypatch.setattr(scale, "BROADCAST_ROWS", 2)
    assert {tuple(r) for r in mix_sources(docs).select("row.doc_id", "copy").collect()} == rows


def test_odd_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, None, None), (1, "", "a", "r"), (2, None, "a", None), (3, "text", None, None)] * 20
    found = mix_sources(spark.createDataFrame(rows, SCHEMA), epochs=50.0).select("row.*").collect()
    assert {r.source for r in found} == {None} and {r.doc_id for r in found} == {None, 3}
