import hashlib
import random
import re

import pytest

from changestream.llm import repeats
from changestream.llm.repeated_passages import drop_repeated_passages

SCHEMA = "doc_id long, text string, begins string"


def expected(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        removed = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            removed |= set(range(i, i + window)) if key in seen else set()
            seen.add(key)
        kept = " ".join(w for i, w in enumerate(words) if i not in removed)
        out[doc_id] = (len(words), len(removed), hashlib.sha256(kept.encode()).hexdigest(), kept)
    return out


@pytest.mark.parametrize(("window", "frequent"), [(6, repeats.FREQUENT), (20, repeats.FREQUENT), (6, 20), (20, 1)])
def test_matches_brute_force(spark, monkeypatch, window, frequent):
    """Also where minimisers are taken as frequent from fewer strings on."""
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    monkeypatch.setattr(repeats, "SAMPLE", 1)
    draw = random.Random(window)
    passages = [" ".join(draw.choices("one two thrée four five six".split(), k=40)) for _ in range(5)]
    texts = [None, "", " \n ", "a " * 70, "x" * 100_000 + " " + passages[0]]
    for _ in range(150):
        parts = [draw.choice(passages)[draw.randint(0, 60) :], " ".join(draw.choices("abcdefgh", k=draw.randint(0, 60)))]
        texts.append(draw.choice(" \n\t").join(draw.sample(parts, 2)))
    rows = list(enumerate(texts + texts[5:30]))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(7)
    found = {r[0]: tuple(r[1:]) for r in drop_repeated_passages(docs, window).collect()}
    assert found == expected(rows, window)


def test_whole_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    found = {r[0]: tuple(r[1:]) for r in drop_repeated_passages(docs).collect()}
    assert found == expected([(r.doc_id, r.text) for r in docs.collect()], 20)


def test_empty_table_and_rows_without_id(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "w " * 50, None)] * 2
    assert [r.n_removed for r in drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()] == [0, 0]


def test_repeated_row_keeps_its_text(spark):
    rows = [(1, "a b c d e f g h", None)] * 2 + [(2, "x a b c d e f g h", None)]
    found = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), 6).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, "a b c d e f g h")] * 2 + [(2, "x")]


def test_long_words_made_to_share_a_hash(spark):
    # The Thue-Morse word and its complement agree under sums of powers modulo 2**64.
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    rows = [(i, "w " * i + " ".join(map(str, range(19))) + f" {last}", None) for i, last in enumerate([word, word.translate({97: 98, 98: 97})])]
    found = drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.n_removed for r in found] == [0, 0]
