"""Quality rules from tokeniser fertility.

Ordinary text of a language has a typical number of characters per token and a
typical token entropy for its length, and few characters that a vocabulary
must spell byte by byte, unless the vocabulary lacks the language's letters.
The typical values are measured over all distinct texts, per language and length
class, and a document far off on the poor side is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.llm.scale import cut_lineage, join_lookup
from changestream.llm.tokens import byte_encoder, known_characters, tokenizer_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NOT_SYMBOL = re.compile(r"[^#*$%&|<>]+")
MIN_WORDS = 50
#: Spreads below the median at which a document is rejected: for one measure, and for the mean of both.
ONE_LOW, BOTH_LOW = 5.0, 2.5
#: Distinct texts that fix a band; one with fewer also draws on the shorter texts of its language.
BAND_TEXTS = 30
#: Share of characters spelled byte by byte that every language may have; one whose letters
#: the vocabulary lacks may have what is usual for it.
MAX_FALLBACK = 0.2
#: Least spread of that share in a band, since words and spaces alone make it vary.
FALLBACK_SPREAD = 0.02

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, fallback_share double, token_entropy double"
)


def repeated_words(words: list[str]) -> int:
    """How many words lie in a window of three words that the text holds twice or more."""
    if len(words) < 4:
        return 0
    codes: dict[str, int] = {}
    code = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    pairs = np.unique(code[:-2] * len(codes) + code[1:-1], return_inverse=True)[1]
    _, window, count = np.unique(pairs * len(codes) + code[2:], return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(window)] |= count[window] > 1
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def text_measures(folder: str) -> Callable[[str], tuple]:
    """A function from a text to its values of ``MEASURES``."""
    encode, known = byte_encoder(folder), known_characters(folder)
    spelled_out = np.ones(0x110000, bool)
    spelled_out[[ord(c) for c in known]] = False

    def measure(text: str) -> tuple:
        words = WORD.findall(text)
        tokens = np.array(encode(text), np.int32)
        count = np.unique(tokens, return_counts=True)[1]
        entropy = float(np.log2(len(tokens)) - (count * np.log2(count)).sum() / len(tokens)) if len(tokens) else 0.0
        spelled = 0 if text.isascii() else int(spelled_out[np.frombuffer(text.encode("utf-32-le"), np.uint32)].sum())
        return (
            len(words),
            sum(map(len, words)),
            len(NOT_SYMBOL.sub("", text)),
            repeated_lines(text),
            repeated_words(words),
            len(tokens),
            len(text) / max(1, len(tokens)),
            spelled / max(1, len(text)),
            entropy,
        )

    return measure


def measure_texts(docs: DataFrame, folder: str, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """``id``, ``lang``, ``row_key`` and ``text_key`` of every row with the measures of its text."""
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(lang_col).cast("string").alias("lang"),
        F.xxhash64(id_col, text_col).alias("row_key"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("text_key", F.xxhash64("text"))
    kept = rows.drop("text").schema
    added = [part.split() for part in MEASURES.split(", ")]
    names = [*kept.names, *(name for name, _ in added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = text_measures(folder)
        for batch in batches:
            if batch.num_rows:
                values = zip(*(measure(text.as_py()) for text in batch["text"]), strict=True)
                columns = [*(batch[name] for name in kept.names), *map(pa.array, values)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = T.StructType(kept.fields)
    for name, kind in added:
        schema = schema.add(name, kind)
    return rows.mapInArrow(run, schema)


def measure_bands(measured: DataFrame) -> DataFrame:
    """Median and quartile range of each measure in every ``band``, and its number of ``texts``.

    A text counts once in its band, or one with very many copies would be all
    that is typical there.  A band of fewer than ``BAND_TEXTS`` texts takes in
    the next shorter length classes of its language until it has as many.
    Longer ones would not do: entropy grows with length, so short texts would
    seem poor beside them.
    """
    measures = ("chars_per_token", "token_entropy", "fallback_share")
    texts = measured.select("band", "lang", "size_class", "text_key", *measures).distinct()
    language = Window.partitionBy("lang")
    # A class serves the longer ones that have too few texts between it and themselves.
    near = language.orderBy("up_to").rangeBetween(0, BAND_TEXTS - 1)
    served = (
        texts.groupBy("band", "lang", "size_class")
        .agg(F.count("*").alias("texts"))
        .withColumn("up_to", F.sum("texts").over(language.orderBy("size_class")))
        .select("band", F.collect_list("band").over(near).alias("served"))
    )

    def quartile(name: str, share: float) -> Column:
        return F.percentile_approx(name, share, 1000)

    return (
        join_lookup(texts, served, "band", F.col("text_key"))
        .select(F.explode("served").alias("band"), *measures)
        .groupBy("band")
        .agg(
            F.count("*").alias("texts"),
            *(quartile(m, 0.5).alias(f"{m}_mid") for m in measures),
            *((quartile(m, 0.75) - quartile(m, 0.25)).alias(f"{m}_range") for m in measures),
        )
    )


def with_verdicts(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` by the bands of each language and length class.

    Where a language has fewer than ``BAND_TEXTS`` texts up to a length, the
    limits are wider in proportion; up to four texts cannot tell which is odd.
    """
    size_class = F.floor(F.log2(F.greatest(F.col("n_tokens"), F.lit(1))))
    measured = measured.withColumn("size_class", size_class).withColumn("band", F.concat_ws("/", "size_class", "lang"))

    def spread(name: str, least: float) -> Column:
        # 1.349 standard deviations of a normal distribution lie between its quartiles.
        usual = F.greatest(F.col(f"{name}_range") / 1.349, F.lit(least))
        return usual * F.greatest(BAND_TEXTS / F.col("texts"), F.lit(1.0))

    def below(name: str) -> Column:
        return (F.col(f"{name}_mid") - F.col(name)) / spread(name, 1e-3)

    low = [below("chars_per_token"), below("token_entropy")]
    outside = (F.greatest(*low) > ONE_LOW) | ((low[0] > 0) & (low[1] > 0) & ((low[0] + low[1]) / 2 > BOTH_LOW))
    usual_fallback = F.col("fallback_share_mid") + ONE_LOW * spread("fallback_share", FALLBACK_SPREAD)
    spelled = F.col("fallback_share") > F.greatest(F.lit(MAX_FALLBACK), usual_fallback)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        join_lookup(measured, measure_bands(measured), "band", F.col("row_key"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~outside & ~spelled)
    )


def rate_quality(
    docs: DataFrame,
    folder: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The measures and the verdict ``kept`` of every document.

    Documents under 50 words fail, as do those where more than half of the
    words lie in repeated three-word windows.  A null text counts as empty and
    a null language is a language of its own.  Repeated rows are each rated.
    """
    measured = cut_lineage(measure_texts(docs, tokenizer_dir(folder), id_col, text_col, lang_col))
    return with_verdicts(measured).drop("texts", "band", "size_class", "text_key").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that the quality rules keep, with their own columns."""
    rejected = rate_quality(docs, folder, id_col, text_col).filter("not kept").select("row_key").distinct()
    key = F.xxhash64(docs[id_col], docs[text_col])
    return docs.join(rejected, key == rejected["row_key"], "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents."""
    rated = rate_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rated.select(*base, "n_tokens", "chars_per_token", "fallback_share", "token_entropy")
