"""Audit how cleaning filters interact: what each removes in every order of them.

Filters that run one after another share their work: what an early one removes
never reaches a later one.  Seen as a game, a coalition of filters is worth the
documents that fail at least one of them.  Documents are counted once by the set
of filters they fail; the worth of all coalitions follows from these counts.  A
step of an order is then the difference of two coalitions, and a filter's fair
share (its Shapley value) is the game's Hart-Mas-Colell potential minus the
potential of the game without that filter.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm.scale import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: The filter that every text but the first of its copies fails.
REPEATED = "E"

REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails a filter.

    A: under 50 words; B: fewer than 65 % of the words are different; C: over 5 %
    of the characters are the letters A-Z; D: a character of ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def potentials(worth: Sequence[int]) -> list[int]:
    """The potential of the game on every coalition, times the number of orders.

    Coalitions are numbers whose bits are their members.  The potentials of a
    coalition without each of its members sum up to as many times its own, less
    its worth.
    """
    players = len(worth).bit_length() - 1
    scaled, found = factorial(players), [0]
    for coalition in range(1, len(worth)):
        smaller = [found[coalition ^ 1 << i] for i in range(players) if coalition >> i & 1]
        found.append((scaled * worth[coalition] + sum(smaller)) // len(smaller))
    return found


def coalition_worth(counts: Mapping[int, int], players: int) -> list[int]:
    """For every coalition, how many documents fail one of its filters, from counts by set of failures."""
    return [sum(n for failed, n in counts.items() if failed & coalition) for coalition in range(1 << players)]


def part_report(names: str, documents: int, removed: list[int], good: list[int], toxic: list[int]) -> Iterator[tuple]:
    """The steps of every order of the filters ``names``, from the worth of all coalitions."""
    everyone = len(removed) - 1
    potential = potentials(removed)
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            taken = removed[after] - removed[before]
            yield (
                "".join(names[j] for j in order),
                step,
                documents - removed[after],
                taken,
                removed[1 << i] - taken,
                removed[everyone] - removed[everyone ^ 1 << i],
                good[after] - good[before],
                toxic[after] - toxic[before],
                potential[everyone] - potential[everyone ^ 1 << i],
            )
            before = after


def failure_counts(docs: DataFrame, labels: DataFrame, failures: Mapping[str, Column], part_col: str) -> DataFrame:
    """``part``, ``failed``, ``documents``, ``good`` and ``toxic``: counts by set of failed filters.

    ``failed`` has one bit for each of ``failures`` in order, and the next for
    ``REPEATED``.  Of equal texts the one with the smallest ``doc_id`` is found by
    an aggregate, and all others are what remains of the total, so a group of
    copies never gathers in one task.
    """
    repeated = 1 << len(failures)
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(failures.values())]
    measured = docs.select(
        "doc_id",
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
        sum(bits[1:], bits[0]).alias("failed"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marks = marks.fillna(0)
    rows = cut_lineage(measured.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]))
    others = ["part", "failed", "good", "toxic"]
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *others)).alias("r")).select("r.*")
    moved = F.explode(
        F.array(
            F.struct(F.col("failed").alias("failed"), F.lit(1).alias("n")),
            F.struct((F.col("failed") + repeated).alias("failed"), F.lit(-1).alias("n")),
        )
    )
    signed = rows.select("part", F.col("failed") + repeated, F.lit(1).alias("n"), "good", "toxic").union(
        first.select("part", moved.alias("m"), "good", "toxic").select("part", "m.failed", "m.n", "good", "toxic")
    )
    signed = signed.toDF("part", "failed", "n", "good", "toxic")
    return signed.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"),
        F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source", text_col: str = "text") -> DataFrame:
    """What every filter removes at every step of every order, for each part of the documents.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  A null text counts as
    empty, and a null part as the empty one.  A document without labels is
    neither good nor toxic; of several labels one that says 1 counts.  Where
    several rows share the smallest id of a text, one of them is the first, and a
    row without id comes before all others.
    """
    texts = docs.select("doc_id", F.col(part_col).alias("part"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    failures = text_failures(F.col("text"))
    names = "".join(failures) + REPEATED
    counts = failure_counts(texts, labels.select("doc_id", "quality", "toxic"), failures, "part")
    # One entry for each set of filters, at most 32.
    gathered = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("sets"))
    schema = gathered.sparkSession.createDataFrame([], REPORT).schema

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
        for batch in batches:
            for part, sets in zip(batch["part"].to_pylist(), batch["sets"].to_pylist(), strict=True):
                worth = [coalition_worth({s["failed"]: s[of] for s in sets}, len(names)) for of in ("documents", "good", "toxic")]
                steps = [(part, *step) for step in part_report(names, sum(s["documents"] for s in sets), *worth)]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*steps, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return gathered.mapInArrow(report, schema)


def document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interaction of five filters on all documents, by source."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(docs, labels)
