"""Mix sources to target weights by Poisson replication.

Each source has a repetition rate: the text it should contribute over the text
it has.  A document appears as often as a Poisson variable with that mean says,
drawn by inverting the distribution at a hash of the document's id.  Every
document is decided on its own, so no source has to be gathered in one place
and a repeated run gives the same mix.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.llm.scale import cut_lineage, join_lookup

#: A higher rate is drawn in several parts, whose sum has the same distribution.
MOST_AT_ONCE = 64.0


def _source_key(source: Column) -> Column:
    """A join key that is never null; documents without a source form one of their own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _uniform(*parts: Column) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) / F.lit(float(2**53))


def poisson_steps(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson variable, far enough to invert any hash."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 40).cast("int")
    start = F.struct(F.array(F.exp(-rate)).alias("steps"), (-rate).alias("log_p"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate / k)
        total = F.element_at(state["steps"], -1) + F.exp(log_p)
        return F.struct(F.concat(state["steps"], F.array(total)).alias("steps"), log_p.alias("log_p"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, add)["steps"]
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def source_rates(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    epochs: float = 1.0,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Repetition rate of each source: ``source_key``, ``rate``, the number of ``draws`` and the ``steps`` of each.

    A source not named in ``weights`` has weight 1.  The mix holds ``epochs``
    times the text of the input.  Sources without any text have rate 0.
    """
    named = [F.lit(x) for pair in (weights or {}).items() for x in (f"={pair[0]}", float(pair[1]))]
    weight = F.coalesce(F.create_map(*named)[F.col("source_key")], F.lit(1.0)) if named else F.lit(1.0)
    sizes = (
        docs.groupBy(_source_key(F.col(source_col)).alias("source_key"))
        .agg(F.sum(F.octet_length(F.col(text_col)).cast("double")).alias("size"))
        .filter("size > 0")
        .withColumn("weight", weight)
    )
    sizes = cut_lineage(sizes)
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    scale = epochs * (total["size"] or 0.0) / (total["weight"] or 1.0)
    rated = sizes.select("source_key", (F.col("weight") * scale / F.col("size")).alias("rate"))
    draws = F.greatest(F.ceil(F.col("rate") / MOST_AT_ONCE), F.lit(1))
    return rated.withColumn("draws", draws).withColumn("steps", poisson_steps(F.col("rate") / F.col("draws")))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The mix in a random global order: ``row``, ``copy`` (from 1), ``rate`` and ``order_key``.

    ``row`` is a struct of the document's own columns.  Rows that repeat an id
    are drawn alike; documents without an id are drawn by their text, and those
    of a source that holds no text are left out.
    """
    identity = [F.lit(seed), F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col))]
    drawn = docs.select(
        F.struct("*").alias("row"),
        _source_key(F.col(source_col)).alias("source_key"),
        _uniform(*identity).alias("u"),
        F.xxhash64(*identity, F.lit("order")).alias("key"),
    )
    rates = source_rates(docs, weights, epochs, source_col, text_col)

    def drawn_at(u: Column) -> Column:
        return F.size(F.filter("steps", lambda step: step < u))

    further = F.sequence(F.lit(2), F.col("draws"))
    several = F.aggregate(further, drawn_at(F.col("u")), lambda sum_, i: sum_ + drawn_at(_uniform(F.col("key"), i)))
    times = F.when(F.col("draws") > 1, several).otherwise(drawn_at(F.col("u")))
    return (
        join_lookup(drawn, rates, "source_key", F.col("u"))
        .withColumn("times", times)
        .filter("times > 0")
        .select("row", "rate", "key", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
        .select("row", "copy", "rate", F.xxhash64("key", "copy").alias("order_key"))
        .repartition("order_key")
        .sortWithinPartitions("order_key")
    )


def balanced_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sources at equal weight, as much text as the documents hold."""
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return mixed.select("row.doc_id", "row.source", "copy", "rate", "order_key", "row.text")
