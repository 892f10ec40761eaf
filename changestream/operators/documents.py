"""Change records as index documents, and last-write-wins merging.

A document is ``id, source, src_partition, src_offset``: the event's
``meta.id`` as text, the record value verbatim as the whole document, and the
position of the record it came from.  A repeated id replaces the whole
document; the winner is the largest position, comparing offset first and
then partition.  A document whose position is unknown (null in part or whole) loses to any
record, and on an equal position the document already in the index stays.

The merge is one ``groupBy(id)`` whose aggregate is ``max`` of a struct
ordered by (position known, offset, partition, existing first), carrying the
source along.  Spark runs it as a partial aggregate in every map task and a
final one after the shuffle, so an id repeated a million times ships one
candidate per task, not a million.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions import payload
from changestream.names import DOCUMENT_INDEX, ID_PATH

DOCUMENT_COLUMNS = ["id", "source", "src_partition", "src_offset"]


def with_id(records: DataFrame) -> DataFrame:
    """Add ``id`` (meta.id as text, or null) to each record.

    Records that already carry an ``id`` column (see :func:`annotate`) are
    returned as they are, so a persisted annotation is never parsed again.
    """
    if "id" in records.columns:
        return records
    return payload.with_field(records, "id", payload.id_of, ID_PATH)


def annotate(records: DataFrame) -> DataFrame:
    """``value, partition, offset, id``: the records with their document id.

    Persist the result when both the rejects and the documents of the same
    records are needed; each value is then parsed once.
    """
    return with_id(records.select("value", "partition", "offset"))


def _keep(records: DataFrame, cols: list[str]) -> DataFrame:
    return records.select(*cols, *(["id"] if "id" in records.columns else []))


def _with_id_only(records: DataFrame, present: bool) -> DataFrame:
    """Records with (``present``) or without a usable id, with ``id`` added."""
    flagged = with_id(records).withColumn("_has_id", F.col("id").isNotNull() == F.lit(present))
    return payload.keep_where(flagged, "_has_id")


def to_documents(records: DataFrame, index: str = DOCUMENT_INDEX) -> DataFrame:
    """``index, id, source, partition, offset`` for every record that has an id."""
    docs = _with_id_only(_keep(records, ["value", "partition", "offset"]), present=True)
    return docs.select(F.lit(index).alias("index"), "id", F.col("value").alias("source"), "partition", "offset")


def rejects(records: DataFrame, strict: bool = False) -> DataFrame:
    """``partition, offset, value`` of records without a usable id.

    With ``strict`` the job fails on the first such record instead.
    """
    flagged = _with_id_only(_keep(records, ["partition", "offset", "value"]), present=False)
    if strict:
        flagged = flagged.withColumn(
            "value", F.coalesce(F.raise_error(F.lit("change record without a usable meta.id"))
                                .cast("string"), F.col("value")))
    return flagged.select("partition", "offset", "value")


def record_candidates(records: DataFrame) -> DataFrame:
    """Documents from records with an id, in document columns."""
    docs = _with_id_only(_keep(records, ["value", "partition", "offset"]), present=True)
    return docs.select("id", F.col("value").alias("source"),
                       F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"))


def position() -> F.Column:
    """A document's position as one value that compares as merging does: unknown ones first, then by
    offset and partition."""
    known = F.col("src_offset").isNotNull() & F.col("src_partition").isNotNull()
    return F.struct(known.alias("k"), F.col("src_offset").alias("o"), F.col("src_partition").alias("p"))


def _winner() -> F.Column:
    known = F.col("src_offset").isNotNull() & F.col("src_partition").isNotNull()
    rank = F.struct(
        known.alias("k"),
        F.col("src_offset").alias("o"),
        F.col("src_partition").alias("p"),
        F.col("_existing").alias("e"),
        F.col("source").alias("source"),
    )
    return F.max(rank).alias("_w")


def merge(*sources: tuple[DataFrame, bool]) -> DataFrame:
    """Last-write-wins merge of document sets.

    Each argument is ``(documents, existing)``; on an equal position a document
    from an ``existing`` set beats one from a non-existing set.
    """
    return merge_with_origin(*sources).drop("from_existing")


def merge_with_origin(*sources: tuple[DataFrame, bool]) -> DataFrame:
    """:func:`merge`, plus ``from_existing``: whether the winner came from an existing set."""
    parts = []
    for docs, existing in sources:
        parts.append(docs.select(*DOCUMENT_COLUMNS, F.lit(1 if existing else 0).alias("_existing")))
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    return (allc.groupBy("id").agg(_winner())
            .select("id", F.col("_w.source").alias("source"),
                    F.col("_w.p").alias("src_partition"), F.col("_w.o").alias("src_offset"),
                    (F.col("_w.e") == 1).alias("from_existing")))


def latest_by_id(records: DataFrame) -> DataFrame:
    """The latest document per id across the records."""
    return merge((record_candidates(records), False))


def upsert(index: DataFrame, records: DataFrame) -> DataFrame:
    """The index after upserting the records into it."""
    return merge((index.select(*DOCUMENT_COLUMNS), True), (record_candidates(records), False))


def resent_events(records: DataFrame) -> DataFrame:
    """Events delivered at more than one position under the same id.

    ``id, deliveries, versions, first_offset, last_offset``: distinct positions
    (partition, offset) holding the id, distinct bodies among them (a null
    body counts as none), and the offset range.  Copies stored twice at one position count once.  Positions
    are first reduced per ``(id, partition, offset)``, then per id, so a hot
    id is pre-aggregated in every task.
    """
    ids = _with_id_only(_keep(records, ["value", "partition", "offset"]), present=True)
    # Bodies are compared by SHA-256 digest: 32 bytes cross the shuffles instead
    # of the whole text, and distinct digests are distinct bodies.
    digests = ids.select("id", "partition", "offset", F.unhex(F.sha2(F.col("value"), 256)).alias("digest"))
    per_position = digests.groupBy("id", "partition", "offset").agg(F.max("digest").alias("digest"))
    per_id = per_position.groupBy("id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("digest").alias("versions"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return per_id.filter(F.col("deliveries") > 1)


def audit(index: DataFrame, records: DataFrame) -> DataFrame:
    """Every id whose index document is not its latest record, and what is wrong with it.

    ``id, status, index_partition, index_offset, topic_partition, topic_offset``.
    ``status`` is the first that fits: ``missing`` from the index, ``not_in_topic``,
    ``no_position`` stored, ``outdated``, ``ahead`` of the topic, or ``changed``
    text at the right position.  Texts are compared by SHA-256 digest, so no
    document crosses a shuffle.
    """
    digest = F.unhex(F.sha2("source", 256)).alias("d")
    latest = (record_candidates(records)
              .select("id", F.struct(F.col("src_offset").alias("o"), F.col("src_partition").alias("p"), digest).alias("t"))
              .groupBy("id").agg(F.max("t").alias("t")))
    stored = index.select("id", F.struct(F.col("src_offset").alias("o"), F.col("src_partition").alias("p"), digest).alias("i"))
    both = latest.join(stored, "id", "full")
    here, there = F.struct("i.o", "i.p"), F.struct("t.o", "t.p")
    status = (F.when(F.col("i").isNull(), "missing")
              .when(F.col("t").isNull(), "not_in_topic")
              .when(F.col("i.o").isNull() | F.col("i.p").isNull(), "no_position")
              .when(here < there, "outdated")
              .when(here > there, "ahead")
              .when(~F.col("i.d").eqNullSafe(F.col("t.d")), "changed"))
    return (both.select("id", status.alias("status"), F.col("i.p").alias("index_partition"),
                        F.col("i.o").alias("index_offset"), F.col("t.p").alias("topic_partition"),
                        F.col("t.o").alias("topic_offset"))
            .filter(F.col("status").isNotNull()))
