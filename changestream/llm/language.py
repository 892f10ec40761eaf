"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long.  A byte is
coded in its longest known context; where that context never had it, an escape
is paid and the next shorter one tried.  The counts are frozen after training,
so the code length of any text is exact, and the language that codes it
shortest is its prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changestream.llm.scale import cut_lineage, join_lookup

UNKNOWN = "und"
#: Documents per language that the context trees are trained on.
TRAINING_DOCS = 500
HASH_BITS = 21
#: Bytes scored at once.
SLICE = 1 << 20
#: ASCII characters other than letters are all read as a space.
FOLD = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def folded(text: str) -> bytes:
    """The bytes that a text is scored on, after three that stand for its start."""
    return b"   " + text.lower().encode("utf-8", "replace").translate(FOLD)


def four_grams(data: np.ndarray) -> np.ndarray:
    """For each byte after the first three: the byte with those before it, as one number."""
    wide = data.astype(np.uint32)
    return wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]


class ContextTrees:
    """Code lengths in bits of a byte after its context, for several languages at once."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        """``grams`` are sorted distinct four-grams, ``counts[i, l]`` how often language l has gram i."""
        self.grams: dict[int, np.ndarray] = {}
        self.bits: dict[int, np.ndarray] = {}
        self.contexts: dict[int, np.ndarray] = {}
        self.escapes: dict[int, np.ndarray] = {}
        levels = {4: (grams.astype(np.uint32), counts.astype(np.float64))}
        for order in (3, 2, 1):
            suffixes = levels[4][0] & np.uint32((1 << 8 * order) - 1)
            keys, at = np.unique(suffixes, return_inverse=True)
            sums = np.zeros((len(keys), counts.shape[1]))
            np.add.at(sums, at, levels[4][1])
            levels[order] = (keys, sums)
        for order in (1, 2, 3, 4):
            keys, seen = levels[order]
            self.contexts[order], at = np.unique(keys >> np.uint32(8), return_inverse=True)
            total, distinct = np.zeros((2, len(self.contexts[order]), counts.shape[1]))
            np.add.at(total, at, seen)
            np.add.at(distinct, at, seen > 0)
            escape = np.where(total > 0, np.log2(np.maximum(total + distinct, 1)) - np.log2(np.maximum(distinct, 1)), 0)
            self.escapes[order] = escape
            here = np.log2(np.maximum(total + distinct, 1))[at] - np.log2(np.maximum(seen, 1))
            shorter = self.lookup(keys & np.uint32((1 << 8 * (order - 1)) - 1), order - 1)
            self.grams[order], self.bits[order] = keys, np.where(seen > 0, here, escape[at] + shorter)
        self._index()

    def _index(self) -> None:
        keys = self.grams[4]
        self.slots = np.zeros(1 << HASH_BITS, np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys))

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)

    def lookup(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Bits of every key for every language, by escapes where the whole gram is unknown."""
        languages = self.escapes[1].shape[1] if self.escapes else 0
        if order == 0:
            return np.full((len(keys), languages), 8.0)
        row = np.minimum(np.searchsorted(self.grams[order], keys), len(self.grams[order]) - 1)
        bits = self.bits[order][row]
        missing = np.flatnonzero(self.grams[order][row] != keys)
        if len(missing):
            rest = keys[missing]
            context = np.minimum(np.searchsorted(self.contexts[order], rest >> np.uint32(8)), len(self.contexts[order]) - 1)
            known = self.contexts[order][context] == rest >> np.uint32(8)
            shorter = self.lookup(rest & np.uint32((1 << 8 * (order - 1)) - 1), order - 1)
            bits[missing] = shorter + self.escapes[order][context] * known[:, None]
        return bits

    def text_bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length of each folded text in each language."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(text) for text in texts])
        keys = four_grams(data)
        row = self.slots[self._slot(keys)]
        missing = np.flatnonzero(self.grams[4][row] != keys)
        rest = self.lookup(keys[missing], 4)
        # Grams that reach across two texts belong to neither.
        begins = np.concatenate([[0], ends[:-1]])
        sums = np.zeros((len(texts), rest.shape[1]))
        for language in range(rest.shape[1]):
            bits = self.bits[4][:, language][row]
            bits[missing] = rest[:, language]
            running = np.concatenate([[0.0], np.cumsum(bits)])
            sums[:, language] = running[np.maximum(ends - 3, begins)] - running[begins]
        return sums


def learn(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> tuple[list[str], ContextTrees | None]:
    """Languages and their trees from ``id``, ``text`` and ``lang``.

    Of each language the ``docs_per_language`` documents with the smallest hash
    of their id are used.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = labelled.select("id", "lang").withColumn("place", F.row_number().over(by_hash))
    chosen = cut_lineage(chosen.filter(F.col("place") <= docs_per_language).select("id").distinct())
    sample = join_lookup(labelled, chosen, "id", F.col("id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                gram, n = np.unique(four_grams(np.frombuffer(folded(text), np.uint8)), return_counts=True)
                columns = [pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    rows = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if rows.empty:
        return [], None
    languages, column = np.unique(rows["lang"].to_numpy(str), return_inverse=True)
    grams, row = np.unique(rows["gram"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    counts[row, column] = rows["n"]
    return languages.tolist(), ContextTrees(grams, counts)


def predict(docs: DataFrame, languages: list[str], trees: ContextTrees | None) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``, the posterior of that language.

    A text that is null, has no letter or meets an empty model is ``und`` with score 0.
    Of languages that code a text equally short, the first by name is predicted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    others = [name for name in docs.columns if name != "text"]
    schema = docs.select(*others).schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)

            def score(rows: list[int], texts: list[bytes], names=names, scores=scores) -> None:
                bits = shared.value.text_bits(texts)
                best = bits.argmin(axis=1)
                scores[rows] = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
                for i, language in zip(rows, best, strict=True):
                    names[i] = languages[language]

            rows, texts, held = [], [], 0
            for i, value in enumerate(batch["text"]):
                text = value.as_py()
                if not languages or not text or not any(map(str.isalpha, text)):
                    continue
                rows.append(i)
                texts.append(folded(text))
                held += len(texts[-1])
                if held >= SLICE:
                    score(rows, texts)
                    rows, texts, held = [], [], 0
            if rows:
                score(rows, texts)
            columns = [*(batch[name] for name in others), pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*others, "text").mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of all documents, learned from three quarters of them.

    The quarter whose checksum of the id has remainder 2 by 4 is held out.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labelled = docs.filter(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages, trees = learn(labelled.select(F.col("doc_id").alias("id"), "text", "lang"))
    return predict(docs.select("doc_id", held_out.alias("held_out"), "text"), languages, trees)
