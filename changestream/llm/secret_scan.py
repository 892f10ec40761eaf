"""Find secrets by fixed patterns and by formats learned from them.

Credentials found by the patterns are labelled examples.  From those of each
kind a probabilistic automaton is inferred: a prefix tree whose states are
merged where their continuations agree statistically.  Other long tokens are
then reported when an automaton finds their format as likely as its examples'.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changestream.llm.scale import cut_lineage

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")
#: Tokens that are scored by format; only those with a letter and a digit count.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
CANDIDATE, LEARNED = "candidate", "format"
#: Distinct credentials of each kind that an automaton is inferred from.
EXAMPLES = 400
#: Significance of the test that keeps two states apart.
ALPHA = 0.05
#: Share of its own examples that an automaton may find too unlikely.
MISSED = 0.01

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def find_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and credential of every pattern match, and of every other candidate."""
    spans = [("assign", m.start(), m.end(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    spans += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end, _ in spans)
    passed = covered = 0
    for m in TOKEN.finditer(text):
        while passed < len(known) and known[passed][0] < m.end():
            covered = max(covered, known[passed][1])
            passed += 1
        if covered <= m.start() and MIXED.match(m[0]):
            spans.append((CANDIDATE, m.start(), m.end(), m[0]))
    return sorted(spans, key=lambda s: (s[1], [*KINDS, CANDIDATE].index(s[0])))


def symbol(char: str) -> str:
    """The character class that automata read: digits, hexadecimal and other letters by case, marks."""
    if char.isdigit():
        return "0"
    if not char.isalpha():
        return char
    first = "a" if char.lower() <= "f" else "g"
    return first if char.islower() else first.upper()


class FormatAutomaton:
    """A probabilistic automaton over character classes, inferred from example strings."""

    def __init__(self, examples: Iterable[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.passed: list[dict[str, int]] = [{}]
        self.ended = [0]
        examples = sorted(set(examples))
        for example in examples:
            self._add(example)
        self._merge_states()
        scores = sorted(self.score(example) for example in examples)
        self.threshold = scores[int(MISSED * len(scores))] if scores else math.inf
        self.lengths = (min(map(len, examples)), max(map(len, examples))) if examples else (1, 0)

    def _add(self, example: str) -> None:
        state = 0
        for char in map(symbol, example):
            if char not in self.next[state]:
                self.next[state][char] = len(self.next)
                self.next.append({})
                self.passed.append({})
                self.ended.append(0)
            self.passed[state][char] = self.passed[state].get(char, 0) + 1
            state = self.next[state][char]
        self.ended[state] += 1

    def _visits(self, state: int) -> int:
        return self.ended[state] + sum(self.passed[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        """Whether the shares of every continuation agree in both states and in all that follow."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self._visits(a), self._visits(b)
            bound = math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m)) if n and m else 1
            if abs(self.ended[a] / max(1, n) - self.ended[b] / max(1, m)) > bound:
                return False
            for char in self.passed[a].keys() | self.passed[b].keys():
                if abs(self.passed[a].get(char, 0) / max(1, n) - self.passed[b].get(char, 0) / max(1, m)) > bound:
                    return False
                if char in self.next[a] and char in self.next[b]:
                    pairs.append((self.next[a][char], self.next[b][char]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of the tree below ``tree`` to ``into`` and what follows it."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.ended[a] += self.ended[b]
            for char, times in self.passed[b].items():
                self.passed[a][char] = self.passed[a].get(char, 0) + times
                if char in self.next[a]:
                    pairs.append((self.next[a][char], self.next[b][char]))
                else:
                    self.next[a][char] = self.next[b][char]

    def _merge_states(self) -> None:
        settled, frontier = [0], [(0, char) for char in sorted(self.next[0])]
        while frontier:
            parent, char = frontier.pop(0)
            state = self.next[parent][char]
            if state in settled:
                continue
            match = next((old for old in settled if self._compatible(old, state)), None)
            if match is None:
                settled.append(state)
                frontier += [(state, c) for c in sorted(self.next[state])]
            else:
                self.next[parent][char] = match
                self._fold(match, state)
                frontier += [(old, c) for old in settled for c in sorted(self.next[old]) if self.next[old][c] not in settled]
                frontier = list(dict.fromkeys(frontier))

    def score(self, value: str) -> float:
        """Mean log-likelihood of a character; a step that no example took makes it minus infinity."""
        state, total = 0, 0.0
        for char in map(symbol, value):
            if char not in self.next[state]:
                return -math.inf
            total += math.log(self.passed[state][char] / self._visits(state))
            state = self.next[state][char]
        return total / max(1, len(value))

    def accepts(self, value: str) -> bool:
        return self.lengths[0] <= len(value) <= self.lengths[1] and self.score(value) >= self.threshold


def learn_formats(found: DataFrame, examples: int = EXAMPLES) -> list[FormatAutomaton]:
    """An automaton for each kind, from at most ``examples`` distinct credentials, those of smallest hash."""
    spans = found.select(F.explode("spans").alias("s")).filter(F.col("s.kind") != CANDIDATE)
    values = spans.select("s.kind", "s.value").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    rows = values.withColumn("place", place).filter(F.col("place") <= examples).collect()
    return [FormatAutomaton(r["value"] for r in rows if r["kind"] == kind) for kind in KINDS]


def _listed(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document, as places in code points with the end excluded.

    Returns the id, the number of spans of each pattern, ``base_sha256`` of
    those spans as ``kind:start:end`` and ``spans``, the same list with tokens
    of a learned format.  A null text counts as empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_field = rows.schema["id"]
    names = ["kind", "start", "end", "value"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])
        for batch in batches:
            spans = [[dict(zip(names, s, strict=True)) for s in find_spans(text.as_py())] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(spans, pa.list_(kind))], names=["id", "spans"])

    found = cut_lineage(rows.mapInArrow(find, rows.select("id", F.lit(None).cast(SPANS).alias("spans")).schema))
    formats = learn_formats(found)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, listed = [], [], []
            for spans in batch["spans"].to_pylist():
                base = [(s["kind"], s["start"], s["end"]) for s in spans if s["kind"] != CANDIDATE]
                every = [
                    (LEARNED if s["kind"] == CANDIDATE else s["kind"], s["start"], s["end"])
                    for s in spans
                    if s["kind"] != CANDIDATE or any(f.accepts(s["value"]) for f in formats)
                ]
                counts.append([sum(kind == k for k, _, _ in base) for kind in KINDS])
                digests.append(hashlib.sha256(_listed(base).encode()).hexdigest())
                listed.append(_listed(every))
            numbers = [pa.array([c[i] for c in counts], pa.int64()) for i in range(len(KINDS))]
            columns = [batch["id"], *numbers, pa.array(digests, pa.string()), pa.array(listed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = found.select("id").schema
    for name, kind in [*((f"n_{kind}", "long") for kind in KINDS), ("base_sha256", "string"), ("spans", "string")]:
        schema = schema.add(name, kind)
    return found.mapInArrow(report, schema).withColumnRenamed(id_field.name, id_col)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
