"""A document index on plain Parquet: a base table plus one delta per batch.

The index is ``base`` (any table of ``id, source, src_partition, src_offset``,
such as a snapshot of the search index) and a folder of versions, one
``batch_id=<n>`` folder per upsert batch holding only the documents that
batch changed.  The current index is the last-write-wins merge of all of
them, so it is a pure function of what was written: replaying a batch
rewrites the same delta under the same batch id and changes nothing.

A batch reads only the base and the versions *below* its own id, never the
folder it is about to overwrite, so a retried batch is safe.  Readers see a
version only once Spark's committer has published it.  Many small versions
make reads slower; :func:`compact` folds them into a new base.  At very large
scale the same contract is met by a table format with ``MERGE`` or by the
search connector's own writer keyed by ``id``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.operators import documents

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
])

_VERSION_SCHEMA = T.StructType(DOCUMENT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def _open(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None when there is none."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        _ = df.columns
        return df
    except AnalysisException:
        return None


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or one without rows where nothing has been written yet."""
    table = _open(spark, path, T.StructType.fromDDL(schema))
    return spark.createDataFrame([], schema) if table is None else table


def ensure(spark: SparkSession, base: str) -> bool:
    """Create an empty index at ``base`` unless one exists there.

    Returns True when it was created.  An existing index is left exactly as
    it is (the write is skipped in ``ignore`` mode).
    """
    if _open(spark, base) is not None:
        return False
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.mode("ignore").parquet(base)
    return True


def read_base(spark: SparkSession, base: str) -> DataFrame:
    """The base table's documents."""
    return spark.read.parquet(base).select(*documents.DOCUMENT_COLUMNS)


def read_versions(spark: SparkSession, versions: str, below: int | None = None) -> DataFrame:
    """Deltas written so far (optionally only those with a batch id below ``below``)."""
    df = _open(spark, versions, _VERSION_SCHEMA)
    if df is None:
        return spark.createDataFrame([], _VERSION_SCHEMA)
    if below is not None:
        df = df.filter(F.col("batch_id") < F.lit(below))
    return df


def current(spark: SparkSession, base: str, versions: str, below: int | None = None) -> DataFrame:
    """The index as of all versions (or those below a batch id)."""
    deltas = read_versions(spark, versions, below).select(*documents.DOCUMENT_COLUMNS)
    return documents.merge((read_base(spark, base), True), (deltas, True))


def changed_documents(state_sets: list[DataFrame], candidates: DataFrame) -> DataFrame:
    """Documents of ``candidates``, one per id, that win against the existing sets: one batch's delta.

    Only positions decide who wins, so the texts of existing documents are neither
    read nor shuffled.  Candidates that were just grouped by id are joined where
    they are.
    """
    positions = [(s.withColumn("source", F.lit(None).cast("string")), True) for s in state_sets]
    existing = documents.merge(*positions).select("id", documents.position().alias("_existing"))
    newer = F.col("_existing").isNull() | (documents.position() > F.col("_existing"))
    return candidates.join(existing, "id", "left").filter(newer).select(*documents.DOCUMENT_COLUMNS)


def upsert_batch(spark: SparkSession, base: str, versions: str, records: DataFrame, batch_id: int,
                 counted: Observation | None = None) -> DataFrame:
    """Write the batch's changed documents as version ``batch_id``; returns what
    was written, read back.  ``counted`` gets their number as ``written``."""
    deltas = read_versions(spark, versions, below=batch_id).select(*documents.DOCUMENT_COLUMNS)
    delta = changed_documents([read_base(spark, base), deltas], documents.latest_by_id(records))
    if counted is not None:
        delta = delta.observe(counted, F.count(F.lit(1)).alias("written"))
    target = f"{versions}/batch_id={batch_id}"
    delta.write.mode("overwrite").option("compression", "snappy").parquet(target)
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(target)


def compact(spark: SparkSession, base: str, versions: str, new_base: str) -> str:
    """Write the current index as a new base table (versions are then not needed)."""
    current(spark, base, versions).write.mode("errorifexists").parquet(new_base)
    return new_base
