import re
from itertools import permutations

import pytest

from changestream.llm.filter_audit import audit_filters, document_filters, potentials

DOCS = "doc_id long, source string, text string, part string, good int, digest string"
LABELS = "doc_id long, quality int, toxic int, note string"


def fails(letter, doc, docs):
    text = doc.text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any((d.text or "") == text and d.doc_id < doc.doc_id for d in docs),
    }[letter]


def brute_force(docs, labels):
    """Apply the filters one after another in every order."""
    marks = {r.doc_id: r for r in labels}
    rows = {}
    for part in {d.source or "" for d in docs}:
        own = [d for d in docs if (d.source or "") == part]
        failed = {d.doc_id: {x for x in "ABCDE" if fails(x, d, docs)} for d in own}
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = list(own)
            for step, x in enumerate(order, 1):
                gone = [d for d in left if x in failed[d.doc_id]]
                left = [d for d in left if x not in failed[d.doc_id]]
                total[x] += len(gone)
                rows[part, order, step] = [
                    len(left),
                    len(gone),
                    sum(x in f for f in failed.values()) - len(gone),
                    sum(f == {x} for f in failed.values()),
                    sum(d.doc_id in marks and marks[d.doc_id].quality == 1 for d in gone),
                    sum(d.doc_id in marks and marks[d.doc_id].toxic == 1 for d in gone),
                ]
        for (p, order, step), values in rows.items():
            if p == part:
                values.append(total[order[step - 1]])
    return rows


def as_rows(report):
    return {(r[0], r[1], r[2]): list(r[3:]) for r in report.collect()}


def test_report_matches_filters_applied_in_turn(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet").collect() for name in ("documents", "labels"))
    assert as_rows(document_filters(spark, folder)) == brute_force(docs, labels)


def test_odd_rows(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    texts = [clean, clean, clean + " #", None, "", "A B", clean, "x " * 60, "word " * 3 + clean, "é" * 300_000]
    sources = ["a", None, "", "a", "a", "b", "b", "b", "b", "b"]
    docs = spark.createDataFrame([(i, s, t, "p", 7, "d") for i, (s, t) in enumerate(zip(sources, texts, strict=True))], DOCS)
    labels = spark.createDataFrame([(0, 1, None, "n"), (1, 1, 1, None), (5, None, 1, ""), (77, 1, 1, "")], LABELS)
    assert as_rows(audit_filters(docs, labels)) == brute_force(docs.collect(), labels.collect())


def test_potential_shares_out_the_whole():
    worth = [0, 3, 5, 6, 2, 4, 7, 9]
    found = potentials(worth)
    assert sum(found[7] - found[7 ^ 1 << i] for i in range(3)) == 6 * worth[7]


@pytest.mark.parametrize("rows", [[], [(1, "a", "t", None, None, None)] * 3])
def test_empty_table_and_repeated_rows(spark, rows):
    report = audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame([], LABELS))
    found = as_rows(report)
    assert len(found) == (600 if rows else 0)
    if rows:
        assert found["a", "EABCD", 1][:2] == [1, 2]
