import random
import re

import pytest

from changestream.llm import near_copies as nc

SCHEMA = "doc_id long, text string, cluster string"


def expected(rows, size=4, similarity=85):
    sets = {}
    for doc_id, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= similarity * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {(i, len(s), find(i)) for i, s in sets.items()}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = draw.choice("alpha beta gamma delta".split())
    return " ".join(words)


@pytest.mark.parametrize("block", [1024, 8])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nc, "BLOCK", block)
    draw = random.Random(7)
    letters = "ab Cd é fg hi jk lm no".split()
    originals = [["".join(draw.choices(letters, k=3)) for _ in range(n)] for n in (3, 9, 30, 80, 300)]
    texts = [None, "", " \n", "Four words are here", "four words ARE here", "three words only", "Three words only"]
    texts += [edited(draw, words, draw.randint(0, 6)) for words in originals for _ in range(40)]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(6)
    found = nc.near_copies(docs).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected(rows)


def test_whole_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    found = {tuple(r) for r in nc.near_copies(docs).collect()}
    assert found == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_odd_rows_and_documents_that_stay(spark):
    assert nc.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e", None), (4, "a b c d e", "x"), (4, "a b c d e", "x"), (9, "a b c d e", None), (5, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {(r.doc_id, r.component_id) for r in nc.near_copies(docs).collect() if r.doc_id} == {(4, 4), (9, 4), (5, 5)}
    kept = nc.keep_one_of_each(docs)
    assert kept.columns == docs.columns and 9 not in {r.doc_id for r in kept.collect()}


def test_long_words_made_to_share_a_hash(spark):
    # The Thue-Morse word and its complement agree under sums of powers modulo 2**64.
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts = [f"one two three {word}", f"one two three {word.translate({97: 98, 98: 97})}"]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], SCHEMA)
    assert {tuple(r) for r in nc.near_copies(docs).collect()} == expected(enumerate(texts)) == {(0, 1, 0), (1, 1, 1)}


def test_large_group_is_not_sent_once_per_block(spark, monkeypatch):
    monkeypatch.setattr(nc, "BLOCK", 16)
    sent, compared = [], nc._compared

    def counted(texts, members, *options):
        sent.append(members.count())
        return compared(texts, members, *options)

    monkeypatch.setattr(nc, "_compared", counted)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, edited(draw, words, 1), None) for i in range(400)]
    found = nc.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == 400 and {r.component_id for r in found} == {0}
    assert sum(sent) < 2 * 400
