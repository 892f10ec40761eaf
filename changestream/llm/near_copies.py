"""Join documents whose sets of word n-grams are nearly equal.

Documents with equal sets are one class from the start.  All n-grams of the
corpus are put in one order, rare ones first, that is counted in buckets.  Two
similar sets must share one of the first n-grams of each, so only sets that do
are brought together in clusters.  A cluster's n-grams are cut into fragments of
their order, the overlap of each pair of sets is counted in every fragment, and
the counts are summed.  Only the links that connect a cluster leave its task,
never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.llm import windows
from changestream.llm.components import components
from changestream.llm.scale import BROADCAST_ROWS, cut_lineage
from changestream.llm.windows import Texts

#: Words in an n-gram, and the least similarity of a link in per cent.
WORDS, SIMILARITY = 4, 85
#: n-grams that one task counts, and the least number of buckets (as a power of two).
BUCKET, LEAST_BITS = 1 << 23, 6
#: Documents of a cluster that are compared with as many others in one task.
BLOCK = 1024
#: n-grams in fewer documents than this are counted pair by pair, others by matrices of FRAGMENT columns.
FREQUENT, FRAGMENT = 12, 2048
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Sets(NamedTuple):
    """Distinct n-gram hashes of many texts, and where those of each text begin and end."""

    grams: np.ndarray
    bounds: np.ndarray


def gram_sets(texts: Texts, size: int) -> Sets:
    """The distinct runs of ``size`` words of each text, lower-cased from A to Z.

    A text with fewer words has one, its whole sequence of words.
    """
    units = windows.words(Texts(LOWER[texts.data], texts.bounds))
    counts = np.diff(units.bounds)
    grams = np.minimum(counts, np.maximum(counts - size + 1, 1))
    text = np.repeat(np.arange(len(counts)), grams)
    first = np.arange(len(text)) + np.repeat(units.bounds[:-1] - np.cumsum(grams) + grams, grams)
    hashes = windows.range_hashes(units.hashes, first, np.minimum(first + size, units.bounds[text + 1]))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return Sets(hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1)))


def set_hashes(sets: Sets) -> np.ndarray:
    """A hash of each whole set; 0 for an empty one."""
    full = np.diff(sets.bounds) > 0
    hashes = np.zeros(len(full), np.uint64)
    hashes[full] = windows.range_hashes(sets.grams, sets.bounds[:-1][full], sets.bounds[1:][full])
    return hashes


def overlaps(sets: Sets) -> np.ndarray:
    """How many n-grams each pair of sets shares, summed over fragments of the n-grams."""
    size = len(sets.bounds) - 1
    text = np.repeat(np.arange(size), np.diff(sets.bounds))
    order = np.argsort(sets.grams, kind="stable")
    grams, text = sets.grams[order], text[order]
    begins = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, int)
    frequency = np.diff(np.append(begins, len(grams)))
    total = np.zeros(size * size, np.int32)
    for times in range(2, FREQUENT):
        members = text[begins[frequency == times][:, None] + np.arange(times)]
        if len(members):
            a, b = np.triu_indices(times, 1)
            for part in np.array_split(members, 1 + members.shape[0] * len(a) // 4_000_000):
                total += np.bincount((part[:, a] * size + part[:, b]).ravel(), minlength=size * size).astype(np.int32)
    total = total.reshape(size, size)
    frequent = np.flatnonzero(frequency >= FREQUENT)
    for at in range(0, len(frequent), FRAGMENT):
        fragment = frequent[at : at + FRAGMENT]
        held = np.zeros((size, len(fragment)), np.float32)
        rows, _ = windows.gather(text, begins[fragment], begins[fragment] + frequency[fragment])
        held[rows, np.repeat(np.arange(len(fragment)), frequency[fragment])] = 1
        total += np.triu(held @ held.T, 1).astype(np.int32)
    return total


def linked(sets: Sets, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set that has links: itself and the first set it is connected with."""
    sizes = np.diff(sets.bounds)
    shared = overlaps(sets)
    a, b = np.nonzero(shared)
    both = shared[a, b].astype(np.int64)
    near = 100 * both >= similarity * (sizes[a] + sizes[b] - both)
    a, b, root = a[near], b[near], np.arange(len(sizes))
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            moved = np.flatnonzero(root != np.arange(len(root)))
            return moved, root[moved]


def _signatures(texts: DataFrame, size: int) -> DataFrame:
    """``id``, ``n_shingles`` and a hash ``same`` of the whole set (null if empty)."""
    schema = T.StructType([texts.schema["id"]]).add("n_shingles", "long").add("same", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data in windows.text_slices(batch, "text"):
                sets = gram_sets(data, size)
                count = np.diff(sets.bounds)
                same = pa.array(set_hashes(sets).view(np.int64), mask=count == 0)
                yield pa.RecordBatch.from_arrays([rows["id"], pa.array(count), same], schema.names)

    return texts.mapInArrow(run, schema)


#: What travels while n-grams are counted.  A slice of texts sends one row to each bucket, with its distinct n-grams
#: and how many of its texts have each, and one row to itself, with the texts in the order of their n-grams.
PARCEL = "place long, slice long, grams binary, held binary, levels binary, texts binary, sets binary, sizes binary"


def parcels(sets: Sets, bits: int) -> list[dict]:
    """The rows of one slice for 2**``bits`` buckets; equal sets take part once."""
    same, first = np.unique(set_hashes(sets), return_index=True)
    sizes = np.diff(sets.bounds)[first]
    same, first, sizes = same[sizes > 0], first[sizes > 0], sizes[sizes > 0]
    grams, _ = windows.gather(sets.grams, sets.bounds[first], sets.bounds[first + 1])
    order = np.argsort(grams, kind="stable")
    grams, texts = grams[order] >> np.uint64(32 - bits), np.repeat(np.arange(len(first)), sizes)[order]
    begins = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, int)
    held = np.diff(np.append(begins, len(grams))).astype(np.uint32)
    grams = grams[begins]
    bucket = grams >> np.uint64(32)
    cuts = [*np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])), len(bucket)] if len(bucket) else []
    rows = [
        {"place": int(bucket[a]), "grams": grams[a:b].astype(np.uint32).tobytes(), "held": held[a:b].tobytes()}
        for a, b in zip(cuts, cuts[1:])
    ]
    number = np.uint16 if len(first) <= 1 << 16 else np.uint32
    own = {"texts": texts.astype(number).tobytes(), "sets": same.tobytes(), "sizes": sizes.astype(np.uint32).tobytes()}
    return [*rows, own] if rows else []


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def rate(parcel: pa.Table) -> pa.Table:
    """Replace the n-grams of a bucket by a level of frequency for each, 0 for one text, and those of higher levels."""
    if parcel["grams"][0].as_py() is None:
        return parcel
    grams, held = _joined(parcel["grams"], np.uint32), _joined(parcel["held"], np.uint32)
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    begins = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    frequency = np.add.reduceat(held[order].astype(np.int64), begins)
    levels = np.empty(len(grams), np.uint8)
    levels[order] = np.repeat((4 * np.log2(frequency)).astype(np.uint8), np.diff(np.append(begins, len(grams))))
    bounds = np.concatenate([[0], np.cumsum([len(value) // 4 for value in parcel["held"].to_pylist()])])
    common = np.concatenate([[0], np.cumsum(levels > 0)])[bounds]
    columns = {
        "grams": windows.binary_array(grams[levels > 0].view(np.uint8), 4 * common),
        "levels": windows.binary_array(levels, bounds),
    }
    for name, values in columns.items():
        parcel = parcel.set_column(parcel.schema.get_field_index(name), name, values)
    return parcel


def leading(parcel: pa.Table, similarity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams that open each set of a slice and that other texts have: n-gram, set and size of the set.

    A set of ``n`` shares at least ``similarity`` per cent of ``n`` with a
    similar one, so their first common n-gram comes before the rest of that many.
    """
    parcel = parcel.sort_by("place")
    own, buckets = parcel.slice(0, 1), parcel.slice(1)
    sets, sizes = _joined(own["sets"], np.int64), _joined(own["sizes"], np.uint32).astype(np.int64)
    texts = _joined(own["texts"], np.uint16 if len(sets) <= 1 << 16 else np.uint32)
    levels, held = _joined(buckets["levels"], np.uint8), _joined(buckets["held"], np.uint32)
    counts = [len(value) // 4 for value in buckets["grams"].to_pylist()]
    grams = np.zeros(len(levels), np.int64)
    grams[levels > 0] = (np.repeat(buckets["place"].to_numpy(), counts) << 32) + _joined(buckets["grams"], np.uint32)
    levels, grams = np.repeat(levels, held), np.repeat(grams, held)
    room = sizes + (-similarity * sizes) // 100 + 1 - np.bincount(texts[levels == 0], minlength=len(sets))
    open_ = (levels > 0) & (room[texts] > 0)
    levels, grams, texts = levels[open_], grams[open_], texts[open_]
    order = np.lexsort((grams, levels, texts))
    grams, texts = grams[order], texts[order]
    chosen = np.arange(len(texts)) - np.searchsorted(texts, texts) < room[texts]
    return grams[chosen], sets[texts[chosen]], sizes[texts[chosen]]


def _leading_grams(texts: DataFrame, size: int, similarity: int, bits: int) -> DataFrame:
    """``gram``, ``same`` and ``n`` for the rarest n-grams of each set, as far as other sets have them."""
    spark = texts.sparkSession
    names = spark.createDataFrame([], PARCEL).schema

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for _, data in windows.text_slices(batch, "text"):
                number += 1
                rows = [{"place": -1 - number, **row, "slice": number} for row in parcels(gram_sets(data, size), bits)]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    def receive(parcel: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("gram", "same", "n"), leading(parcel, similarity))))

    arrow = pa.schema([(f.name, pa.int64() if f.dataType == T.LongType() else pa.binary()) for f in names])
    rated = texts.select("text").mapInArrow(send, names).groupBy("place").applyInArrow(rate, names)
    return rated.groupBy("slice").applyInArrow(receive, "gram long, same long, n long")


def _candidates(leads: DataFrame, similarity: int) -> DataFrame:
    """Links between sets that follow each other in size among those with one leading n-gram.

    Sets too different in size are not linked; all others with that n-gram are, directly or through those between.
    """
    schema = T.StructType().add("a", "long").add("b", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([last, [batch[name].to_numpy() for name in ("gram", "n", "same")]], axis=1)
            (gram, n, same), last = rows, rows[:, -1:]
            near = (gram[1:] == gram[:-1]) & (100 * n[:-1] >= similarity * n[1:]) & (same[1:] != same[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(same[1:][near]), pa.array(same[:-1][near])], schema.names)

    return leads.repartition("gram").sortWithinPartitions("gram", "n", "same").mapInArrow(run, schema)


def _light(rows: DataFrame) -> DataFrame:
    """The rows, marked for broadcast if they are few enough."""
    return F.broadcast(rows) if rows.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else rows


def _compared(texts: DataFrame, members: DataFrame, size: int, similarity: int) -> DataFrame:
    """The links ``a``, ``b`` that connect what is similar among the members ``id`` of each ``task``."""
    kind = texts.schema["id"].dataType
    schema = T.StructType().add("a", kind).add("b", kind)

    def compare(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        parts = [(part["id"].to_numpy(), gram_sets(data, size)) for part, data in windows.text_slices(table, "text")]
        counts = np.concatenate([np.diff(sets.bounds) for _, sets in parts])
        sets = Sets(np.concatenate([sets.grams for _, sets in parts]), np.concatenate([[0], np.cumsum(counts)]))
        ids = np.concatenate([ids for ids, _ in parts])
        a, b = linked(sets, similarity)
        yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            task = batch["task"].to_numpy()
            cuts = [*(np.flatnonzero(task[1:] != task[:-1]) + 1), len(task)]
            start = 0
            for cut in cuts:
                new_task = held and cut > start and held[-1]["task"][-1].as_py() != task[start]
                if new_task and count >= BLOCK:
                    yield from compare(held)
                    held, count = [], 0
                if cut > start:
                    held.append(batch.slice(start, cut - start))
                    count += cut - start
                start = cut
        if held:
            yield from compare(held)

    grouped = texts.join(_light(members), "id").select("id", "text", "task").repartition("task").sortWithinPartitions("task")
    return grouped.mapInArrow(run, schema)


def _merged_blocks(texts: DataFrame, clusters: DataFrame, size: int, similarity: int) -> DataFrame | None:
    """Links found inside blocks of the clusters with more than ``BLOCK`` documents; null if there are none.

    The first document of each component found goes on to the next turn, until
    those of a cluster have met in one block or a turn does not halve them.
    Near copies of one text become one component in a few turns, in which most
    of them are sent once.
    """
    large = clusters.groupBy("cluster").agg(F.count("*").alias("n")).filter(F.col("n") > BLOCK).select("cluster")
    found, left = None, clusters.join(large, "cluster").withColumn("before", F.lit(2**62))
    while True:
        counts = left.groupBy("cluster", "before").agg(F.count("*").alias("n")).filter("2 * n <= before")
        turn = cut_lineage(left.drop("before").join(counts.drop("before"), "cluster"))
        if turn.isEmpty():
            return found
        block = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK))
        links = components(_compared(texts, turn.select("id", F.xxhash64("cluster", block).alias("task")), size, similarity))
        stars = links.select(F.col("id").alias("a"), F.col("root").alias("b"))
        found = stars if found is None else found.union(stars)
        left = turn.filter(F.col("n") > BLOCK).withColumnRenamed("n", "before").join(links, "id", "left_anti")


def _similar(texts: DataFrame, clusters: DataFrame, size: int, similarity: int) -> DataFrame:
    """``id`` and ``root`` of the documents that similarity connects, for all but the roots.

    Documents already known to be connected need no comparison with each other.
    So in a large cluster its main component only meets the documents outside.
    """
    known = _merged_blocks(texts, clusters, size, similarity)
    if known is None:
        members = clusters.withColumn("main", F.lit(False))
    else:
        roots = components(known)
        named = clusters.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
        sizes = named.groupBy("cluster", "root").agg(F.count("*").alias("n")).filter("n > 1")
        main = sizes.groupBy("cluster").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
        members = named.join(main, "cluster", "left").withColumn("main", F.coalesce(F.col("root") == F.col("largest"), F.lit(False)))
    blocks = members.groupBy("cluster").agg(
        F.ceil(F.count_if("main") / BLOCK).alias("inner"), F.ceil(F.count_if(~F.col("main")) / BLOCK).alias("outer")
    )
    own = F.when(F.col("main"), F.pmod(F.xxhash64("id"), "inner")).otherwise(F.col("inner") + F.pmod(F.xxhash64("id"), "outer"))
    others = F.sequence(F.when(F.col("main"), F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
    tasks = F.transform(others, lambda i: F.xxhash64("cluster", F.least(i, "own"), F.greatest(i, "own")))
    meeting = members.join(blocks.filter("outer > 0"), "cluster").withColumn("own", own)
    links = _compared(texts, meeting.select("id", F.explode(tasks).alias("task")), size, similarity)
    return components(links if known is None else links.union(known))


def near_copies(
    docs: DataFrame, size: int = WORDS, similarity: int = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when the overlap of their sets of ``size``-word
    n-grams is at least ``similarity`` per cent of their union; a component is
    named by its smallest id.  A document without words is alone.  Ids are
    whole numbers; rows that repeat an id are in the component of any of them,
    and a row without an id has a null component.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = cut_lineage(_signatures(texts, size))
    classes = signed.filter("same is not null and id is not null").groupBy("same").agg(F.min("id").alias("class"))
    total = signed.agg(F.sum("n_shingles")).first()[0] or 0
    bits = min(32, max(LEAST_BITS, (total // BUCKET).bit_length()))
    found = components(_candidates(_leading_grams(texts, size, similarity, bits), similarity))
    clusters = found.select(F.col("id").alias("same"), F.col("root").alias("cluster"))
    clusters = clusters.union(found.select("root", "root").distinct())
    clusters = cut_lineage(clusters.join(classes, "same").select(F.col("class").alias("id"), "cluster"))
    clustered = cut_lineage(texts.join(_light(clusters.select("id")), "id", "left_semi"))
    roots = _similar(clustered, clusters, size, similarity)
    labelled = signed.join(classes, "same", "left")
    return (
        labelled.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("class", "id").alias("class"))
        .join(roots.select(F.col("id").alias("class"), "root"), "class", "left")
        .select(id_col, "n_shingles", F.coalesce("root", "class").alias("component_id"))
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """The documents that name their component, with their own columns."""
    dropped = near_copies(docs, id_col=id_col, text_col=text_col, **options)
    dropped = dropped.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
