"""The document indexer: a stream of change records upserted by ``meta.id``.

Each micro-batch, inside ``foreachBatch``:

1. records without a usable id go to the rejects table (or fail the job in
   strict mode);
2. the documents the batch changes are written as version ``batch_id`` of
   the index (:mod:`changestream.sinks.index`);
3. one row of received and written counts goes to the batch-count table;
4. only then are the group's positions written to the commit log.

Spark records the batch as done in its checkpoint only after the function
returns, so a failure anywhere replays the same batch under the same id:
every write above overwrites that batch's own folder, and the index, the
rejects and the counts end exactly as after one clean run (at-least-once
delivery, made idempotent by the last-write-wins merge).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from changestream import session
from changestream.operators import documents, topic
from changestream.sinks import index as doc_index


class InjectedFailure(RuntimeError):
    """Raised on purpose after a batch's write and before its commit."""


@dataclass
class DocumentIndexer:
    """``foreachBatch`` function upserting each batch into a document index.

    ``base`` is the index's base table and ``out_dir`` holds its versions plus
    the rejects, batch counts and commit tables.  The indexer owns ``out_dir``:
    it writes only ``batch_id=<n>`` folders there, and replaces one only when
    the same batch is replayed.  ``fail_before_commit`` lists
    batch ids whose first attempt fails after writing, for recovery drills.
    """

    base: str
    out_dir: str
    group: str = "doc-indexer"
    topic_name: str = topic.CHANGE_TOPIC
    strict: bool = False
    fail_before_commit: set[int] = field(default_factory=set)

    @property
    def versions(self) -> str:
        return f"{self.out_dir}/versions"

    @property
    def rejects_path(self) -> str:
        return f"{self.out_dir}/rejects"

    @property
    def counts_path(self) -> str:
        return f"{self.out_dir}/batch_counts"

    @property
    def commits_path(self) -> str:
        return f"{self.out_dir}/commits"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        session.prepare(spark)
        # Ids are derived once and kept with the batch: rejects, documents and
        # positions all read the persisted annotation.
        batch = documents.annotate(batch).persist()
        try:
            received = batch.count()
            if received == 0:
                return
            (documents.rejects(batch, self.strict)
             .write.mode("overwrite").parquet(f"{self.rejects_path}/batch_id={batch_id}"))
            counted = Observation()
            doc_index.upsert_batch(spark, self.base, self.versions, batch, batch_id, counted)
            (spark.createDataFrame([(received, counted.get["written"])], "received long, written long")
             .write.mode("overwrite").parquet(f"{self.counts_path}/batch_id={batch_id}"))
            if batch_id in self.fail_before_commit:
                self.fail_before_commit.discard(batch_id)
                raise InjectedFailure(f"batch {batch_id} stopped after its write")
            (topic.next_positions(batch, self.group, self.topic_name)
             .write.mode("overwrite").parquet(f"{self.commits_path}/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    def index(self) -> DataFrame:
        """The index as it stands."""
        return doc_index.current(SparkSession.active(), self.base, self.versions)

    def batch_counts(self) -> DataFrame:
        """``batch_id, received, written`` for every finished batch; no rows if there was none."""
        spark = SparkSession.active()
        try:
            counts = spark.read.parquet(self.counts_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], "batch_id long, received long, written long")
        return counts.select(F.col("batch_id").cast("long"), "received", "written")


def start(stream: DataFrame, indexer: DocumentIndexer, checkpoint: str, available_now: bool = True):
    """Start the indexing query; its checkpoint holds the positions Spark resumes from."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .queryName(f"document-indexer-{uuid.uuid4().hex[:8]}").foreachBatch(indexer))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
