"""Exact search for the vectors with the highest inner products, by MaxScore.

Every dimension is a term with a posting list: its value in each vector of a
shard.  A query's terms are ordered by how much they can add to a score.  The
last ones that together cannot lift a vector among the best are non-essential.
A vector is found through the essential lists, and the others are only probed
while its score can still reach the best so far.  The best of all shards are
then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a shard and queries in a block, on average: the rows of one task's matrices.
SHARD, BLOCK = 4096, 4096
#: Vectors of each shard that are scored in full first, for a score to beat.
FIRST = 256
#: Posting lists that are probed between two comparisons with the score to beat.
PROBES = 4

FOUND = "query_id long, vec_id long, score long"


class Shard:
    """Posting lists of some vectors: ``lists[d, i]`` is dimension ``d`` of the vector ``ids[i]``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.lists = ids, np.ascontiguousarray(vectors.T)
        self.least, self.most = self.lists.min(axis=1), self.lists.max(axis=1)

    def to_beat(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """A score that ``k`` vectors reach, for each query; minus infinity where there are too few."""
        ids = self.ids[:FIRST]
        scores = (queries @ self.lists[:, :FIRST]).astype(np.float64)
        scores[query_ids[:, None] == ids] = -np.inf
        return np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(queries), -np.inf)

    def best(self, query_id: int, query: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors among those that reach ``floor``, ties to smaller ids."""
        ends = np.sort([query * self.least, query * self.most], axis=0)
        order = np.argsort(ends[0] - ends[1], kind="stable")
        low, high = ends[:, order]
        # What the terms from each place on can add at most, and how far they can lift the lowest score.
        rest = np.append(np.cumsum(high[::-1])[::-1], 0)
        lift = np.append(np.cumsum((high - low)[::-1])[::-1], 0)
        essential = int(np.count_nonzero(low.sum() + lift[:-1] >= floor))
        terms = order[:essential]
        scores = query[terms] @ self.lists[terms]
        rows = np.flatnonzero((scores + rest[essential] >= floor) & (self.ids != query_id))
        scores = scores[rows]
        for start in range(essential, len(order), PROBES):
            terms = order[start : start + PROBES]
            scores = scores + query[terms] @ self.lists[np.ix_(terms, rows)]
            able = scores + rest[start + len(terms)] >= floor
            rows, scores = rows[able], scores[able]
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[first]], scores[first]


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def whole_vectors(vectors: DataFrame, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of whole numbers, each component ``floor(scale * x)``.

    Rows without id, null vectors and those with a null or non-finite component
    are left out.  Of rows that share an id the largest vector counts.
    """
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform(values, lambda x: F.floor(F.lit(float(scale)) * x))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    return rows.select(F.col(id_col).cast("long").alias("id"), scaled.alias("vector")).groupBy("id").agg(F.max("vector").alias("vector"))


def top_scores(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each query the ``k`` other vectors with the highest inner products.

    ``is_query`` is a condition on ``id``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id.  Components are whole
    numbers (see :func:`whole_vectors`), so scores are exact as long as they fit 64
    bits.  A shorter vector is read as if zeros followed.

    Vectors are dealt into shards and queries into blocks, both of bounded size.
    Each pair of them is one group, so both sides travel several times: queries
    once for each shard, vectors once for each block.
    """
    rows = whole_vectors(vectors, scale, id_col, vector_col)
    size = rows.agg(F.count("*").alias("all"), F.count_if(is_query).alias("queries")).first()
    shards, blocks = -(-size["all"] // SHARD) or 1, -(-size["queries"] // BLOCK) or 1

    def dealt(parts: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    searched = rows.select(dealt(shards, 1).alias("shard"), every(blocks).alias("block"), F.lit(False).alias("asks"), "id", "vector")
    asked = rows.filter(is_query).select(
        every(shards).alias("shard"), dealt(blocks, 2).alias("block"), F.lit(True).alias("asks"), "id", "vector"
    )

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asks = group["asks"].to_numpy()
        ids, lists = group["id"].to_numpy(), pa.concat_arrays(group["vector"].chunks)
        width = max(1, max(lists.value_lengths().to_pylist()))
        values = matrix(lists, width)
        # Sums of products below 2**53 are exact as floating-point numbers, which are much faster.
        if width * float(np.abs(values[asks]).max(initial=0)) * float(np.abs(values[~asks]).max(initial=0)) < 2**53:
            values = values.astype(np.float64)
        found = [(np.zeros(0, np.int64),) * 3]
        if asks.any() and not asks.all():
            shard = Shard(ids[~asks], values[~asks])
            floors = shard.to_beat(ids[asks], values[asks], k)
            for query_id, query, floor in zip(ids[asks], values[asks], floors, strict=True):
                best, scores = shard.best(query_id, query, k, floor)
                found.append((np.full(len(best), query_id), best, scores.astype(np.int64)))
        columns = [np.concatenate(column) for column in zip(*found, strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        searched.union(asked)
        .groupBy("shard", "block")
        .applyInArrow(search, FOUND)
        .withColumn("rank", F.row_number().over(place))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return top_scores(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("id") % 50 == 0)
