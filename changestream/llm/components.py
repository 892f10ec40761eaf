"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.llm.scale import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    joined = both.join(least, "a").filter("b > a")
    return joined.select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    lower = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return lower.union(least.select("a", F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest node that it is connected with, for every linked node but the roots.

    ``links`` has nodes ``a`` and ``b``.  The links are rewritten in turns until
    they form one star per component; every turn is written to the checkpoint
    folder, and only the links themselves are ever held.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links, before = cut_lineage(links), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        links, before = cut_lineage(_small_star(_large_star(links).distinct()).distinct()), now
