"""Repeated runs of the document indexer, each from where the last one committed.

A run reads the records at or after its start positions, upserts them into the index
that the last run left, and then logs per topic partition what it did.  That
log is also the commit: a run that fails before it is not in the log, and the
next attempt repeats it under the same number, replacing its output.  So no
record is read by two finished runs, and none is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream import session
from changestream.names import CHANGE_TOPIC
from changestream.operators import documents, topic
from changestream.sinks import index as doc_index

RUN = "partition int, start_offset long, committed_offset long, received long, indexed long"


@dataclass
class IndexerRuns:
    """Runs of one consumer group over one topic.

    ``base`` is the index before the first run.  ``out_dir`` belongs to the runs and
    holds a ``batch_id=<run>`` folder of each in its ``versions`` of the index, its
    ``rejects`` (records without a usable id) and the ``log``.
    """

    spark: SparkSession
    base: str
    out_dir: str
    group: str = "doc-indexer"
    topic_name: str = CHANGE_TOPIC

    def log(self) -> DataFrame:
        """``run`` and the columns of ``RUN``, for every finished run and partition."""
        rows = doc_index.read_folder(self.spark, f"{self.out_dir}/log", f"{RUN}, batch_id int")
        return rows.select(F.col("batch_id").alias("run"), *(field.split()[0] for field in RUN.split(", ")))

    def index(self) -> DataFrame:
        """The index that the last run left."""
        return doc_index.current(self.spark, self.base, f"{self.out_dir}/versions")

    def start_positions(self, records: DataFrame, commits: DataFrame, last_run: int) -> DataFrame:
        """``partition, start_offset, log_end`` for every partition with records: from the last run's
        commit, else the group's in ``commits``, else the partition's end."""
        own = self.log().filter(F.col("run") == last_run).select("partition", F.col("committed_offset").alias("own"))
        others = (topic.committed_positions(commits, self.topic_name, self.group)
                  .select("partition", F.col("committed_offset").alias("other")))
        return (topic.log_end(records).join(own, "partition", "left").join(others, "partition", "left")
                .select("partition", F.coalesce("own", "other", "log_end").alias("start_offset"), "log_end"))

    def run(self, records: DataFrame, commits: DataFrame) -> int:
        """Index what ``records``, the topic so far, holds since the last run; the number of this run."""
        session.prepare(self.spark)
        last_run = self.log().agg(F.max("run")).first()[0] or 0
        number = last_run + 1
        # One row per topic partition; kept, as finding the partitions' ends reads the whole topic.
        starts = self.start_positions(records, commits, last_run).persist()
        fresh = topic.resume_from(records, starts.withColumnRenamed("start_offset", "committed_offset"))
        # Each value is parsed once; counts, rejects and documents read the result.
        fresh = documents.annotate(fresh).persist()
        try:
            documents.rejects(fresh).write.mode("overwrite").parquet(f"{self.out_dir}/rejects/batch_id={number}")
            doc_index.upsert_batch(self.spark, self.base, f"{self.out_dir}/versions", fresh, number)
            counts = fresh.groupBy("partition").agg(F.count("*").alias("received"), F.count("id").alias("indexed"))
            log = starts.join(counts, "partition", "left").select(
                "partition", "start_offset", F.greatest("start_offset", "log_end").alias("committed_offset"),
                F.coalesce("received", F.lit(0)).alias("received"), F.coalesce("indexed", F.lit(0)).alias("indexed"))
            # One file, but the batch is counted by many tasks: coalesce(1) would count it in the writing task.
            log.repartition(1).write.mode("overwrite").parquet(f"{self.out_dir}/log/batch_id={number}")
        finally:
            fresh.unpersist()
            starts.unpersist()
        return number
