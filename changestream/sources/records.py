"""Record tables: topics stored as Parquet with the record envelope.

A record table is a directory (or file) of rows ``key, value, partition,
offset, timestamp``.  Batch reads and streaming reads use the same declared
schema, never inference, so a stream over a folder of record files starts
without scanning them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_records(spark: SparkSession, *paths: str) -> DataFrame:
    """Batch read of one or more record tables with the envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(*paths).select(*ENVELOPE_COLUMNS)


def stream_records(spark: SparkSession, path: str, *, files_per_trigger: int | None = None,
                   glob: str | None = None, schema: T.StructType = ENVELOPE) -> DataFrame:
    """Read a record table continuously; every new file becomes part of a micro-batch.

    ``path`` is a directory, or a pattern that matches files or directories.  ``glob`` restricts the files read (for a
    folder that holds other tables too); ``files_per_trigger`` bounds the size
    of a micro-batch.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(path).select(*[f.name for f in schema.fields])


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as a stream of envelope rows, keys and values decoded as UTF-8.

    Needs Spark's Kafka connector on the classpath.  ``starting_offsets`` is
    ``earliest`` (replay), ``latest`` (tail) or a JSON map of partition offsets;
    ``max_offsets_per_trigger`` bounds each micro-batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(raw.key.cast("string").alias("key"), raw.value.cast("string").alias("value"),
                      "partition", "offset", "timestamp")


def stream_table(spark: SparkSession, tables_dir: str, name: str, **kw) -> DataFrame:
    """Stream one named table of a folder of tables, a single file or a folder of part files."""
    schema = kw.pop("schema", None) or read_table(spark, tables_dir, name).schema
    # A path with a pattern may match a file or a folder; a plain one must be a folder.
    return stream_records(spark, f"{tables_dir}/{name}[.]parquet", schema=schema, **kw)
