import os
import random
import zlib
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from changestream.llm.bins import best_fit, bin_count, complete_bins, least_bins
from changestream.llm.packing import cut_document, pack_documents

SCHEMA = "doc_id long, text string, offset string"


def fewest(items, capacity):
    def bins(order):
        room, n = 0, 0
        for item in order:
            if item > room:
                room, n = capacity, n + 1
            room -= item
        return n

    return min(map(bins, set(permutations(items))))


def test_bins_match_brute_force():
    draw = random.Random(3)
    for _ in range(60):
        items = [draw.randint(1, 12) for _ in range(7)]
        counts = {size: items.count(size) for size in items}
        packing = complete_bins(counts, 12)
        assert least_bins(counts, 12) <= bin_count(packing) == fewest(items, 12)
        assert sorted(s for sizes, n in packing for s in sizes * n) == sorted(items)
        assert all(sum(sizes) <= 12 for sizes, _ in packing)


def test_search_reaches_every_filling():
    lengths = [600, 400, 399, 398, 397, 229, 225, 212, 212]
    packing = complete_bins({size: lengths.count(size) for size in lengths}, 1024)
    assert bin_count(packing) == 3 and all(sum(sizes) <= 1024 for sizes, _ in packing)
    assert sorted(s for sizes, n in packing for s in sizes * n) == sorted(lengths)


def test_many_items_pack_tightly():
    draw = random.Random(4)
    counts = {size: draw.randint(0, 900) for size in range(1, 1025)}
    packing = complete_bins(counts, 1024)
    assert sum(len(sizes) * n for sizes, n in packing) == sum(counts.values())
    assert bin_count(packing) <= bin_count(best_fit(counts, 1024)) <= 1.005 * least_bins(counts, 1024)
    assert complete_bins({}, 1024) == []
    assert bin_count(complete_bins({1: 5000}, 1024)) == 5


def test_cutting():
    assert cut_document(1024, 1024) == [(0, 1024)]
    assert cut_document(2050, 1024) == [(0, 2), (2, 1024), (1026, 1024)]


def test_pieces_hold_the_ids_and_fill_sequences(spark):
    texts = [None, "", "word " * 3000, "é\xa0\n x  ", "a <|endoftext|> b", "x" * 20_000] + [f"text {i} " * (i % 90) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    rows = pack_documents(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for t in texts]
    held = dict.fromkeys(range(len(texts)), 0)
    sequences = {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length])
        held[r.doc_id] += r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert held == {i: len(x) for i, x in enumerate(ids)}
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024
    assert len(sequences) == -(-sum(map(len, ids)) // 1024)


@pytest.mark.parametrize("rows", [[], [(None, "same", None)] * 3])
def test_empty_table_and_repeated_rows(spark, rows):
    assert pack_documents(spark.createDataFrame(rows, SCHEMA)).count() == len(rows)


def test_very_long_white_space(spark):
    text = "a " + " " * 2_000_000 + "b"
    pieces = pack_documents(spark.createDataFrame([(1, text, None)], SCHEMA)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert sum(r.length for r in pieces) == len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
