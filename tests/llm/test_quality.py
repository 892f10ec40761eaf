import random
import re
from collections import Counter

import pytest

from changestream.llm.quality import keep_good, rate_quality, repeated_words

SCHEMA = "doc_id long, text string, lang string, kept string, row_key string"


def prose(draw, n):
    words = "the river runs past old stone houses where people talk about weather and small boats".split()
    return " ".join(draw.choice(words) + draw.choice(["", "", "s", "ing", ","]) for _ in range(n))


def test_repeated_words_match_brute_force():
    draw = random.Random(1)
    for n in range(40):
        words = [draw.choice("abc") for _ in range(n)]
        windows = [tuple(words[i : i + 3]) for i in range(n - 2)]
        count = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        assert repeated_words(words) == len(covered)


def test_base_counts_match_brute_force(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    found = {r.doc_id: r for r in rate_quality(docs).collect()}
    assert len(found) == docs.count()
    for doc in docs.collect():
        text, r = doc.text or "", found[doc.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == sum(line in lines[:i] for i, line in enumerate(lines))
        assert r.base_failed == (len(words) < 50 or 100 * r.n_repeat_words > 50 * len(words))


def test_odd_texts_fall_outside_the_bands(spark):
    draw = random.Random(2)
    rows = [(i, prose(draw, 300), "en", None, None) for i in range(300)]
    # Corrupted text, made up for this test.
    odd = [" ".join(w.upper() + "!!%" for w in prose(draw, 300).split()), " " * 300, None, ""]
    rows += [(1000 + i, text, lang, "x", "y") for i, text in enumerate(odd) for lang in ("en", None)]
    kept = keep_good(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "lang", "kept", "row_key"]
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids) >= 297 and not ids & {1001, 1002, 1003}


def test_copies_of_one_text_do_not_move_the_bands(spark):
    draw = random.Random(3)
    rows = [(i, prose(draw, 300), "fr" if i % 8 else "en", None, None) for i in range(400)]
    copies = [(1000 + i, *rows[8][1:]) for i in range(200)]
    alone, among = ({r.doc_id for r in keep_good(spark.createDataFrame(x, SCHEMA)).collect()} for x in (rows, rows + copies))
    assert len(alone) >= 396 and among == alone | {r[0] for r in copies}


def test_few_texts_of_a_length_or_language_have_limits(spark):
    draw = random.Random(4)
    texts = [(prose(draw, 300), "en") for _ in range(100)] + [(prose(draw, 3000), "en") for _ in range(3)]
    texts += [(prose(draw, 300), lang) for lang in ("fi", None) for _ in range(12)]
    # Corrupted text, made up for this test.
    odd = [(" ".join(f"{draw.getrandbits(40):x}" for _ in range(n)), lang) for n, lang in ((1500, "en"), (150, "fi"), (150, None))]
    docs = spark.createDataFrame([(i, *text, None, None) for i, text in enumerate(texts + odd)], SCHEMA)
    rated = {r.doc_id: r for r in rate_quality(docs).collect()}
    assert not any(r.base_failed for r in rated.values())
    assert [i for i, r in sorted(rated.items()) if not r.kept] == [len(texts) + i for i in range(3)]


def script_prose(draw, first, words):
    """Random words over 30 letters of one script, in sentences."""
    letters = [chr(first + i) for i in range(30)]
    pool = ["".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(400)]
    return " ".join(draw.choice(pool) + draw.choice(["", "", "", ",", "."]) for _ in range(words))


def test_languages_whose_letters_the_vocabulary_lacks_are_kept(spark):
    draw = random.Random(5)
    scripts = {"gu": 0x0A95, "te": 0x0C15, "am": 0x1200}
    texts = [(script_prose(draw, first, 200), lang) for lang, first in scripts.items() for _ in range(100)]
    texts += [(prose(draw, 200), "en") for _ in range(100)]
    # Corrupted texts, made up for this test: letters of no script, without spaces, and letters in English.
    odd = [("".join(chr(draw.randint(0xE000, 0xF000)) + " " * (i % 40 == 0) for i in range(4000)), lang) for lang in scripts]
    odd.append((script_prose(draw, 0x0A95, 200), "en"))
    docs = spark.createDataFrame([(i, *text, None, None) for i, text in enumerate(texts + odd)], SCHEMA)
    kept = {r.doc_id for r in keep_good(docs).collect()}
    for start in range(0, 400, 100):
        assert sum(i in kept for i in range(start, start + 100)) >= 98
    assert not kept & set(range(400, 404))


def test_very_long_white_space(spark):
    text = "one two " + " " * 2_000_000 + "three " * 60
    (row,) = rate_quality(spark.createDataFrame([(1, text, "en", None, None)], SCHEMA)).collect()
    assert row.n_words == 62 and row.n_tokens > 2_000_000 - 10


@pytest.mark.parametrize("operator", [rate_quality, keep_good])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
