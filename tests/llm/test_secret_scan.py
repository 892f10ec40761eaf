import hashlib
import random
import re

from changestream.llm.secret_scan import FormatAutomaton, scan_secrets

SCHEMA = "doc_id long, text string, spans string"


def base(text):
    """The fixed patterns, one by one."""
    spans = []
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans += [(m.start(), 0, m.end()) for m in re.finditer(pattern, text, re.I | re.A) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(spans))


def test_automaton_knows_its_format():
    draw = random.Random(5)
    keys = ["AKIA" + "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16)) for _ in range(200)]
    automaton = FormatAutomaton(keys[:150])
    assert sum(map(automaton.accepts, keys[150:])) >= 45
    assert not any(map(automaton.accepts, ["hello-world-2024-01", "user_profile_page_1", ""]))


def test_spans_match_the_patterns(spark, data_dir):
    # Credentials made up for this test.
    odd = [None, "", "password: token: abcdefg", "éé SECRET='abc.def=12' AKIA" + "Q7" * 9, "x" * 100_000, "ſecret=abcdefgh"]
    table = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()
    rows = [(r.doc_id, r.text, "clash") for r in table] + [(10_000 + i, t, None) for i, t in enumerate(odd)]
    found = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        expected, r = base(text or ""), found[doc_id]
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert set(expected.split(",")) - {""} <= set(r.spans.split(","))
        assert r.n_assign + r.n_access + r.n_hex == len(expected.split(",")) - (not expected)


def test_learned_format_and_empty_table(spark):
    assert scan_secrets(spark.createDataFrame([], SCHEMA)).count() == 0
    draw = random.Random(6)
    keys = ["".join(draw.choices("0123456789abcdef", k=18)) for _ in range(300)]
    # Made-up credentials; the last is not named as one.
    rows = [(i, f"password={key} and text", None) for i, key in enumerate(keys[:-1])] + [(999, f"see {keys[-1]} there", None)]
    found = {r.doc_id: r.spans for r in scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[999] == "format:4:22"
