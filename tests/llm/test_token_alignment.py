import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from changestream.llm.token_alignment import Vocabularies, align_tokens, common_ends, document_alignment, rate_links

SCHEMA = "doc_id long, text string, links string, n_best int"


def folder():
    return os.environ["TOKENIZER_DIR"]


def byte_letters():
    """The printable character that the byte-level vocabulary file writes for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def slow_groups(text, a, pieces, letters):
    """Groups of token ids between the ends that both lists have."""
    if not text:
        return []
    a_ids = a.encode(" " + text, add_special_tokens=False).ids
    b_ids = pieces.encode(text)
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    names = [pieces.id_to_piece(i) for i in b_ids]
    b_bytes = [bytes([int(n[3:5], 16)]) if len(n) == 6 and n[:3] == "<0x" else n.replace("▁", " ").encode() for n in names]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    a_ends, b_ends = ({int(e): i + 1 for i, e in enumerate(np.cumsum([len(t) for t in side]))} for side in (a_bytes, b_bytes))
    groups, i, j = [], 0, 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        k, m = a_ends[end], b_ends[end]
        groups.append((a_ids[i:k], b_ids[j:m]))
        i, j = k, m
    return groups


def brute_force(docs):
    a = Tokenizer.from_file(os.path.join(folder(), "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder(), "piece_bpe_32k.model"))
    letters = byte_letters()
    groups = {doc_id: slow_groups(text, a, pieces, letters) for doc_id, text in docs}
    count = Counter((x[-1], y[-1]) for g in groups.values() for x, y in g)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    rows = {}
    for doc_id, found in groups.items():
        links = [(x[-1], y[-1]) for x, y in found]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        rows[doc_id] = (
            sum(len(x) for x, _ in found),
            sum(len(y) for _, y in found),
            len(found),
            len(links),
            sum(count[link] == most[link[1]] for link in links),
            sum(count[link] for link in links),
            hashlib.sha256(text.encode()).hexdigest() if found else "",
        )
    return rows


def test_common_ends_match_sets():
    draw = random.Random(1)
    for size in (0, 1, 2, 30, 400):
        a, b = (np.array(sorted(draw.sample(range(1, 1000), k)), int) for k in (size, draw.randint(0, 500)))
        i, j = common_ends(a, b)
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_documents_match_brute_force(spark, data_dir):
    found = {r[0]: tuple(r[1:]) for r in document_alignment(spark, f"{data_dir}/odd").collect()}
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").collect()
    assert found == brute_force([(d.doc_id, d.text) for d in docs])


def test_odd_texts(spark):
    texts = [None, "", " ", "a <|endoftext|> b", "▁x", "\x00\t\r\n", "naïve 🙂 漢字 ÀÉ", "word " * 3, "word " * 3, "a" * 70_000, "<0x41>"]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA)
    aligned = align_tokens(docs)
    rated = {r["id"]: r for r in rate_links(aligned).collect()}
    expected = brute_force(list(enumerate(texts)))
    for i in range(len(texts)):
        r = rated[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_best, r.count_sum) == (*expected[i][:3], *expected[i][4:6])
        assert hashlib.sha256(r.groups.encode()).hexdigest() == expected[i][6] or not r.n_a
    assert rated[4].n_a == 0 and rated[3].n_a > 5


def test_links_are_bounded_by_the_vocabularies():
    assert Vocabularies(folder()).most_links() < 1_000_000


@pytest.mark.parametrize("rows", [[], [(None, "a b", None, None)] * 2])
def test_empty_table_and_repeated_rows(spark, rows):
    found = rate_links(align_tokens(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [r.n_groups for r in found] == [2] * len(rows)
