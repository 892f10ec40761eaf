"""Align the tokens of two vocabularies over the same text.

Both token lists cover the text without gaps, so each has an ascending list of
byte offsets where its tokens end.  Where both end at the same offset the text is
cut into groups of tokens that spell the same bytes.  Common offsets are found by
galloping: the ends of the shorter list leap through the longer one in doubling
steps, and a binary search follows within the last leap.

The last tokens of a group form a link.  How often a link occurs in the whole
corpus tells which token of one vocabulary best stands for one of the other.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm.scale import cut_lineage
from changestream.llm.tokens import byte_encoder, byte_tokens, tokenizer_dir

#: Bytes of text that are aligned at once; a longer text is aligned alone.
SLICE = 1 << 20
#: Neighbouring ends that leap together.
TOGETHER = 256
ALIGNED = "n_a long, n_b long, n_groups long, groups string, links binary"


def gallop(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each key the first place in ``values`` that is not smaller; both ascend.

    Keys are searched ``TOGETHER`` at a time: from the place of the last one,
    doubling leaps pass the block's largest key, and a binary search over the last
    stretch places each of them.
    """
    places, start = np.empty(len(keys), np.int64), 0
    for first in range(0, len(keys), TOGETHER):
        block = keys[first : first + TOGETHER]
        leap = len(block)
        while start + leap < len(values) and values[start + leap] < block[-1]:
            leap *= 2
        found = start + np.searchsorted(values[start : start + leap + 1], block)
        places[first : first + len(block)], start = found, found[-1]
    return places


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b`` of the values that both ascending lists have."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    place = gallop(a, b)
    inside = np.flatnonzero(place < len(b))
    found = inside[b[place[inside]] == a[inside]]
    return found, place[found]


class Vocabularies:
    """Encoders of both vocabularies, the bytes of their tokens and their ids as text.

    The first is the byte-level vocabulary ``byte_bpe_50k``, which reads a space
    before the text; the second is ``piece_bpe_32k``, which adds one itself.
    """

    def __init__(self, folder: str) -> None:
        self.encode_a = byte_encoder(folder, special=False)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        ranks = byte_tokens(folder)
        self.bytes_a = sorted(ranks, key=ranks.__getitem__)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        spelled = map(self.pieces.is_byte, range(len(names)))
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if byte else name.replace("▁", " ").encode()
            for name, byte in zip(names, spelled, strict=True)
        ]
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b))
        # What follows an id in the text of a group: the next token, the other vocabulary, or the next group.
        a, b = ([str(i) for i in range(len(side))] for side in (self.bytes_a, self.bytes_b))
        self.shown = np.array([i + end for ids, ends in ((a, ",|"), (b, ",;")) for end in ends for i in ids], object)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """The tokens of both vocabularies, or none if either changes the text."""
        if not text:
            return [], []
        spaced = " " + text
        a, b, raw = self.encode_a(spaced), self.pieces.encode(text), spaced.encode()
        same = b"".join([self.bytes_a[i] for i in a]) == raw == b"".join([self.bytes_b[i] for i in b])
        return (a, b) if same else ([], [])

    def most_links(self) -> int:
        """The number of different links that any corpus can have.

        Of two tokens that end together the shorter spells the end of the longer.
        """
        sides = []
        for tokens in (self.bytes_a, self.bytes_b):
            spell: dict[bytes, int] = {}
            for token in tokens:
                spell[token] = spell.get(token, 0) + 1
            sides.append(spell)
        longer_a = sum(sides[1].get(t[i:], 0) for t in self.bytes_a for i in range(len(t)))
        return longer_a + sum(sides[0].get(t[i:], 0) for t in self.bytes_b for i in range(1, len(t)))


def align_texts(vocabularies: Vocabularies, tokens: list[tuple[list[int], list[int]]]) -> Iterator[tuple[int, int, int, str, bytes]]:
    """The values of ``ALIGNED`` for each text, from its tokens."""
    a, b = (np.concatenate([np.array(text[side], np.int64) for text in tokens]) for side in (0, 1))
    stops_a, stops_b = (np.cumsum([len(text[side]) for text in tokens]) for side in (0, 1))
    # All texts are read as one: the last tokens of each end together, so no group reaches across two.
    last_a, last_b = common_ends(np.cumsum(vocabularies.lengths_a[a]), np.cumsum(vocabularies.lengths_b[b]))
    links = (a[last_a] * len(vocabularies.bytes_b) + b[last_b]).astype(np.uint32)
    # A token's place in the text of the groups: all tokens of earlier groups come first, then its own before it.
    sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    shown = np.empty(len(a) + len(b), np.int64)
    places_a = np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)
    places_b = np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)
    shown[places_a] = a
    shown[places_a[last_a]] += len(vocabularies.bytes_a)
    shown[places_b] = b + 2 * len(vocabularies.bytes_a)
    shown[places_b[last_b]] += len(vocabularies.bytes_b)
    ends = np.searchsorted(last_a, stops_a)
    start_a = start_b = start = 0
    for stop_a, stop_b, end in zip(stops_a.tolist(), stops_b.tolist(), ends.tolist(), strict=True):
        text = "".join(vocabularies.shown[shown[start_a + start_b : stop_a + stop_b]].tolist())[:-1]
        yield stop_a - start_a, stop_b - start_b, end - start, text, links[start:end].tobytes()
        start_a, start_b, start = stop_a, stop_b, end


def _arrow_task(folder: str, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = Vocabularies(folder)
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def aligned(ids: pa.Array, tokens: list) -> pa.RecordBatch:
            values = zip(*align_texts(vocabularies, tokens), strict=True)
            return pa.RecordBatch.from_arrays([ids, *map(pa.array, values, types)], names=names)

        for batch in batches:
            tokens, held, start = [], 0, 0
            for row, value in enumerate(batch["text"]):
                text = value.as_py()
                tokens.append(vocabularies.encode(text))
                held += len(text or "")
                if held >= SLICE or row + 1 == batch.num_rows:
                    yield aligned(batch["id"].slice(start, row + 1 - start), tokens)
                    tokens, held, start = [], 0, row + 1

    return run


def align_tokens(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token groups of every text in both vocabularies.

    Returns ``id`` and the columns of ``ALIGNED``: the numbers of tokens and
    groups, ``groups`` with the ids of each group as ``a,a|b;a|b,b``, and
    ``links`` with a 32-bit number for the last tokens of each group.  A text
    that is null, empty or changed by a vocabulary has no tokens.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = rows.select("id").schema
    for field in ALIGNED.split(", "):
        schema = schema.add(*field.split())
    return rows.mapInArrow(_arrow_task(tokenizer_dir(folder), schema.names), schema)


def all_links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The links of all texts end to end, and the bounds of each text in them."""
    column = batch["links"]
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int32)[column.offset : column.offset + len(column) + 1] // 4
    return np.frombuffer(data or b"", np.uint32)[bounds[0] : bounds[-1]], bounds - bounds[0]


def count_links(aligned: DataFrame) -> DataFrame:
    """``link, n``: how often every link occurs, counted within each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for batch in batches:
            found, n = np.unique(all_links(batch)[0], return_counts=True)
            links, counts = summed(np.concatenate([links, found]), np.concatenate([counts, n]))
        yield pa.RecordBatch.from_arrays([pa.array(links.astype(np.int64)), pa.array(counts)], names=["link", "n"])

    return aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, counts, len(found)).astype(np.int64)


def rate_links(aligned: DataFrame, folder: str | None = None) -> DataFrame:
    """Add ``n_best`` and ``count_sum``: the links that are the most frequent of their second
    token in all of ``aligned``, ties included, and the sum of the counts of all.

    The table of counts is sent to every task.  Its size is bounded by the two
    vocabularies, whatever the corpus (see :meth:`Vocabularies.most_links`).
    """
    rows = count_links(aligned).toPandas().sort_values("link")
    links, counts = rows["link"].to_numpy(np.uint32), rows["n"].to_numpy(np.int64)
    pieces = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir(folder), "piece_bpe_32k.model")
    ).vocab_size()
    most = np.zeros(pieces, np.int64)
    np.maximum.at(most, links % pieces, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((links, counts, counts == most[links % pieces]))
    others = [name for name in aligned.columns if name != "links"]
    schema = aligned.select(*others).schema.add("n_best", "long").add("count_sum", "long")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = shared.value
        for batch in batches:
            found, bounds = all_links(batch)
            at = np.searchsorted(links, found)
            sums = [np.diff(np.append(0, np.cumsum(of[at]))[bounds]) for of in (best.astype(np.int64), counts)]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in others), *map(pa.array, sums)], names=schema.names)

    return aligned.mapInArrow(rate, schema)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the tokens of two vocabularies agree on every document."""
    aligned = align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    kept = cut_lineage(aligned.select("id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"))
    return rate_links(kept).select(
        F.col("id").alias("doc_id"),
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        "n_best",
        "count_sum",
        "groups_sha256",
    )
