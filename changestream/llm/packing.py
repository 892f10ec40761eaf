"""Pack tokenised documents into training sequences of a fixed length.

Tokenising and placing are spread over the cluster.  Only the number of pieces
of each length is gathered, one count per length up to the capacity, and bin
completion packs those counts; every piece then finds its place by its number
among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.llm.bins import Packing, complete_bins
from changestream.llm.scale import cut_lineage, number_rows
from changestream.llm.tokens import byte_encoder, tokenizer_dir

PIECE = "piece integer, start long, length long, ids_crc32 long"


def cut_document(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: full ones, after a first that takes the rest."""
    first = length % capacity or capacity
    starts = [0, *range(first, length, capacity)]
    return [(start, end - start) for start, end in zip(starts, [*starts[1:], length], strict=True)]


def document_pieces(docs: DataFrame, capacity: int, end_id: int, folder: str, id_col: str, text_col: str) -> DataFrame:
    """One row for each piece of each document: ``id`` and the columns of ``PIECE``."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["id"]])
    for part in PIECE.split(", "):
        schema = schema.add(*part.split())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(folder)
        for batch in batches:
            row, pieces = [], []
            for i, text in enumerate(batch["text"]):
                ids = np.array([*encode(text.as_py()), end_id], "<u4")
                for piece, (start, length) in enumerate(cut_document(len(ids), capacity)):
                    row.append(i)
                    pieces.append((piece, start, length, zlib.crc32(ids[start : start + length])))
            if row:
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = map(pa.array, zip(*pieces, strict=True), types)
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(row)), *columns], names=schema.names)

    return rows.mapInArrow(run, schema)


def places(packing: Packing) -> dict[str, np.ndarray]:
    """Runs of pieces that lie at one offset of consecutive sequences.

    Run i begins with piece ``rank`` of its length in sequence ``sequence``.
    Runs are in order of ``length`` and ``rank``.
    """
    ranks: dict[int, int] = {}
    runs, sequence = [], 0
    for pattern, times in packing:
        offset = 0
        for length in pattern:
            runs.append((length, ranks.get(length, 0), sequence, offset))
            ranks[length] = ranks.get(length, 0) + times
            offset += length
        sequence += times
    columns = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return dict(zip(("length", "rank", "sequence", "offset"), columns, strict=True))


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    folder: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    A document is its ids followed by ``end_id``; a null text has none but that.
    Only documents longer than ``capacity`` are cut.  ``start`` counts the ids
    of the document before the piece, ``ids_crc32`` is over its little-endian
    32-bit ids.  Rows that repeat an id are packed like any others.
    """
    pieces = cut_lineage(document_pieces(docs, capacity, end_id, tokenizer_dir(folder), id_col, text_col))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = places(complete_bins(counts, capacity))
    order = [F.col("id"), F.col("piece"), F.col("ids_crc32")]
    numbered = number_rows(pieces, ["length"], order, "rank")
    columns = pieces.columns
    schema = T.StructType(pieces.schema.fields).add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (runs["length"] << 48) + runs["rank"]
        for batch in batches:
            rank, length = batch["rank"].to_numpy(), batch["length"].to_numpy()
            run = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            sequence = runs["sequence"][run] + rank - runs["rank"][run]
            found = [*(batch[name] for name in columns), pa.array(sequence), pa.array(runs["offset"][run])]
            yield pa.RecordBatch.from_arrays(found, names=schema.names)

    return numbered.mapInArrow(place, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
