import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from changestream.llm import repeated_strings, repeats
from changestream.llm.repeated_strings import drop_repeated_strings
from changestream.llm.suffix_merge import common_blocks

SCHEMA = "doc_id long, text string, begins string"


def expected(rows, length):
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    count = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = set()
    for doc_id, text in texts.items():
        removed = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if count[text[i : i + length]] > 1:
                removed[i : i + length] = True
        kept = bytes(b for b, gone in zip(text, removed, strict=False) if not gone)
        spans = int((removed[1:] < removed[:-1]).sum())
        out.add((doc_id, len(text), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
    return out


def test_merged_blocks_share_their_prefix():
    draw = np.random.default_rng(3)
    shards = [draw.integers(0, 3, n, np.uint8) for n in (1, 50, 300, 7)] + [np.zeros(40, np.uint8)]
    shards.append(shards[2][20:200])
    for depth in (2, 8, 20):
        prefixes = [(np.concatenate([s] * (depth + 1))[i : i + depth]).tobytes() for s in shards for i in range(len(s))]
        start, block = common_blocks(shards, depth)
        assert sorted(start) == list(range(len(prefixes)))
        pairs = {(prefixes[s], b) for s, b in zip(start, block, strict=True)}
        assert len(pairs) == len(set(prefixes)) == len(set(block.tolist()))
        assert [prefixes[s] for s in start] == sorted(prefixes)


@pytest.mark.parametrize(("length", "frequent"), [(12, repeats.FREQUENT), (200, repeats.FREQUENT), (12, 30), (200, 1)])
def test_matches_brute_force(spark, monkeypatch, length, frequent):
    """Also where minimisers are taken as frequent from fewer strings on."""
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    monkeypatch.setattr(repeats, "SAMPLE", 1)
    draw = random.Random(length)
    passages = ["".join(draw.choices("abcdé \n", k=3 * length)) for _ in range(4)]
    texts = [None, "", "ab" * length, "z" * (length + 1), "y" * length, "0" * 20_000]
    for _ in range(80):
        own = "".join(draw.choices("abcdefgh", k=draw.randint(0, 2 * length)))
        texts.append(own + draw.choice(passages)[draw.randint(0, 2 * length) :] + own[:5])
    rows = list(enumerate(texts + texts[5:20]))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(5)
    found = {(*r[:-1], bytes(r.kept)) for r in drop_repeated_strings(docs, length).collect()}
    assert found == expected(rows, length)


def test_whole_table_and_empty_table(spark, data_dir):
    assert drop_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    found = {tuple(r) for r in drop_repeated_strings(docs, texts_too=False).collect()}
    assert found == {r[:-1] for r in expected([(r.doc_id, r.text) for r in docs.collect()], repeated_strings.LENGTH)}
