import math
import random

import pytest
from pyspark.sql import functions as F

from changestream.llm import top_scores as search
from changestream.llm.top_scores import nearest_vectors, top_scores

SCHEMA = "vec_id long, embedding array<double>, id int, shard string"


def brute_force(rows, asks, k=5, scale=256):
    vectors = {}
    for vec_id, vector in rows:
        if vec_id is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(scale * x) for x in vector]
            vectors[vec_id] = max(whole, vectors.get(vec_id, whole))
    found = set()
    for q in filter(asks, vectors):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_all_vectors_match_brute_force(spark, data_dir, name):
    rows = spark.read.parquet(f"{data_dir}/{name}/embeddings.parquet").select("vec_id", "embedding").collect()
    found = nearest_vectors(spark, f"{data_dir}/{name}").collect()
    assert {tuple(r) for r in found} == brute_force(rows, lambda i: i % 50 == 0)
    assert len(found) == len({(r.query_id, r.rank) for r in found})


def test_several_shards_and_blocks_with_ties(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD", 40)
    monkeypatch.setattr(search, "BLOCK", 20)
    monkeypatch.setattr(search, "FIRST", 8)
    draw = random.Random(1)
    # Few different values, many zeros and one vector with very many copies.
    rows = [(i, [draw.choice([0.0, 0.0, 0.0, 1.0, -1.0, 0.5]) for _ in range(12)]) for i in range(300)]
    rows += [(i, [1.0, -1.0] * 6) for i in range(300, 450)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    found = {tuple(r) for r in top_scores(docs, F.col("id") % 3 == 0).collect()}
    assert found == brute_force(rows, lambda i: i % 3 == 0)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, []), (6, [3.0]), (None, [9.0, 9.0])]
    rows += [(7, [1e9, -1e7, 1.0]), (8, [-0.001, 0.001]), (6, [3.0]), (6, [4.0])]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    found = {tuple(r) for r in top_scores(docs, F.lit(True)).collect()}
    assert found == brute_force(rows, lambda i: True) and len(found) == 5 * 4
    assert top_scores(docs.limit(0), F.lit(True)).count() == 0
