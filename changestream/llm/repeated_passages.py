"""Remove passages that an earlier document, or an earlier place, already has."""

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
from changestream.llm.windows import Texts

#: Words in a window, and in the runs whose smallest hash is its minimiser.
WINDOW, PART = 20, 5


def later_windows(texts: Texts, window: int, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows equal to one at an earlier place, by sorting: text, first word and end of each run of them.

    ``rows`` are in order and have the ``id`` and the ``first`` word of each text.
    """
    units = windows.words(texts)
    text, first = windows.window_places(units, window)
    hashes = windows.window_hashes(units, window)[first]
    first = first - units.bounds[text]
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    ids, place = rows["id"].to_numpy()[text], rows["first"].to_numpy()[text] + first
    later = np.zeros(len(order), bool)
    later[order] = (ids[order] != ids[earliest]) | (place[order] != place[earliest])
    return windows.window_runs(later, text, first, window)


def drop_repeated_passages(
    docs: DataFrame, window: int = WINDOW, texts_too: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document without the words that repeat an earlier passage.

    Each window of ``window`` consecutive words that also starts earlier, in a
    document with a smaller id or before in the same one, is removed.  Returns
    the id, ``n_words``, ``n_removed``, ``kept_sha256`` and, with ``texts_too``,
    ``text``, the words kept, joined by a space.  A null text has no words.
    Ids are whole numbers; rows that repeat an id are one document and share the
    places removed, and rows without an id lose nothing.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = repeated_ranges(
        texts, windows.words, window, min(PART, window), lambda strings, rows: later_windows(strings, window, rows), first_too=False
    )
    schema = T.StructType([texts.schema["id"]]).add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")
    if texts_too:
        schema = schema.add("text", "string")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data in windows.text_slices(batch, "text"):
                units = windows.words(data)
                kept = np.flatnonzero(~removed_units(rows, units))
                # Each word takes the byte after it along, which becomes the space between words.
                padded = np.append(data.data, np.uint8(32))
                joined, bounds = windows.gather(padded, units.starts[kept], units.ends[kept] + 1)
                joined[bounds[1:] - 1] = 32
                edges = np.searchsorted(kept, units.bounds)
                begins, ends = bounds[edges[:-1]], np.maximum(bounds[edges[1:]] - 1, bounds[edges[:-1]])
                whole = joined.tobytes()
                parts = [whole[begin:end] for begin, end in zip(begins, ends, strict=True)]
                total = np.diff(units.bounds)
                digests = pa.array([hashlib.sha256(part).hexdigest() for part in parts], pa.string())
                columns = [rows["id"], pa.array(total), pa.array(total - np.diff(edges)), digests]
                if texts_too:
                    columns.append(pa.array(parts, pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return with_ranges(texts, ranges).mapInArrow(remove, schema).withColumnRenamed("id", id_col)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages in all documents."""
    return drop_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), texts_too=False)
