"""Remove every byte string that a corpus holds more than once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.llm import windows
from changestream.llm.repeats import removed_units, repeated_ranges, with_ranges
from changestream.llm.suffix_merge import common_blocks
from changestream.llm.windows import Texts

#: Bytes in a repeated string, and in the runs whose smallest hash is its minimiser.
LENGTH, PART = 200, 64
#: Bytes that are sorted as one shard.
SHARD = 1 << 18


def repeated_in_bucket(strings: Texts, minimisers: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes that start more than once: packed string, first byte and end of each run.

    Packed strings that are equal as a whole are repeated throughout.  The rest
    is compared by merging suffix orders, with one copy of any string that has
    the minimiser of one in the rest.
    """
    sizes = np.diff(strings.bounds)
    hashes = windows.range_hashes(windows.BYTE_VALUES[strings.data], strings.bounds[:-1], strings.bounds[1:])
    _, first, which, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    single = times[which] == 1
    whole = np.flatnonzero(~single)
    chosen = np.sort(first[np.isin(minimisers[first], minimisers[single])])
    if not len(chosen):
        return whole, np.zeros(len(whole), np.int64), sizes[whole]
    data, bounds = windows.gather(strings.data, strings.bounds[:-1][chosen], strings.bounds[1:][chosen])
    cuts = np.unique(np.searchsorted(bounds, np.arange(SHARD, bounds[-1], SHARD)))
    shards = [part for part in np.split(data, bounds[cuts]) if len(part)]
    start, block = common_blocks(shards, length)
    text = np.searchsorted(bounds, start, "right") - 1
    valid = start + length <= bounds[text + 1]
    start, block = start[valid], block[valid]
    shared = np.zeros(len(data), bool)
    shared[start[np.bincount(block)[block] > 1]] = True
    shared &= np.repeat(single[chosen], np.diff(bounds))
    text = np.repeat(np.arange(len(chosen)), np.diff(bounds))
    found, begin, end = windows.window_runs(shared, text, np.arange(len(data)) - bounds[text], length)
    return tuple(map(np.concatenate, ((whole, chosen[found]), (np.zeros(len(whole), np.int64), begin), (sizes[whole], end))))


def drop_repeated_strings(
    docs: DataFrame, length: int = LENGTH, texts_too: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document without the bytes of strings that also start elsewhere.

    Texts are taken as UTF-8.  Each byte within a string of ``length`` bytes
    that starts at any other place of the corpus is removed, in
    all of its places.  Returns the id, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs removed), ``kept_sha256`` and, with ``texts_too``, ``kept``, the bytes
    left.  A null text counts as empty.  Ids are whole numbers; rows that repeat
    an id share the places removed, and rows without an id lose nothing.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def bucket(strings: Texts, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return repeated_in_bucket(strings, rows["minimiser"].to_numpy(), length)

    ranges = repeated_ranges(texts, windows.single_bytes, length, min(PART, length), bucket, first_too=True)
    schema = T.StructType([texts.schema["id"]])
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    schema = schema.add("kept_sha256", "string")
    if texts_too:
        schema = schema.add("kept", "binary")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data in windows.text_slices(batch, "text"):
                removed = removed_units(rows, windows.single_bytes(data))
                opens = removed.copy()
                opens[1:] &= ~removed[:-1]
                inner = data.bounds[:-1][data.bounds[:-1] < len(removed)]
                opens[inner] = removed[inner]
                sums = [np.concatenate([[0], np.cumsum(x)])[data.bounds] for x in (removed, opens)]
                kept = data.data[~removed].tobytes()
                edges = data.bounds - sums[0]
                parts = [kept[begin:end] for begin, end in zip(edges[:-1], edges[1:], strict=True)]
                counts = [pa.array(np.diff(x)) for x in (data.bounds, *sums)]
                columns = [rows["id"], *counts, pa.array([hashlib.sha256(part).hexdigest() for part in parts], pa.string())]
                if texts_too:
                    columns.append(pa.array(parts, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return with_ranges(texts, ranges).mapInArrow(remove, schema).withColumnRenamed("id", id_col)


def document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated strings in all documents."""
    return drop_repeated_strings(spark.read.parquet(f"{tables_dir}/documents.parquet"), texts_too=False)
