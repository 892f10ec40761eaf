import hashlib

import pytest

from changestream.llm.exact_copies import drop_copies, label_copies

SCHEMA = "doc_id long, text string, lang string, keep_id string"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(lowered(text), []).append(doc_id)
    out = set()
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        out |= {(i, max(ids), len(ids), i == max(ids), digest) for i in ids}
    return out


def test_groups_match_brute_force(spark):
    texts = [None, "", "A b", "a B", "É", "é", "x" * 300_000, "X" * 300_000, "same", "same", " same"]
    rows = [(i, t, None, "clash") for i, t in enumerate(texts)] + [(100 + i, "Hot copy", "en", None) for i in range(500)]
    found = label_copies(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected(rows)


def test_documents_that_stay_have_their_own_columns(spark):
    rows = [(1, "a", "en", "x"), (2, "A", "fr", "y"), (3, None, None, None)]
    kept = drop_copies(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "keep_id"]
    assert {tuple(r) for r in kept.collect()} == set(rows[1:])


def test_repeated_rows_and_null_ids_keep_one_row(spark):
    rows = [(5, "t", "en", None)] * 3 + [(None, "t", "en", None)] + [(None, "u", "en", None)] * 2
    found = label_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.text_sha256, r.doc_id or 0) for r in found if r.kept) == sorted(
        [(hashlib.sha256(b"t").hexdigest(), 5), (hashlib.sha256(b"u").hexdigest(), 0)]
    )


@pytest.mark.parametrize("operator", [label_copies, drop_copies])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert {tuple(r) for r in label_copies(docs).collect()} == expected(rows)
