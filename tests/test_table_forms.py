"""Tables stored as one file or as a folder of part files, and topics that are appended to."""

import pytest

from changestream.plans import streams
from changestream.sinks import records as sinks
from changestream.streaming.indexer import DocumentIndexer


@pytest.fixture()
def folder_tables(spark, data_dir, scratch):
    change = spark.read.parquet(f"{data_dir}/sf0.001/change_records.parquet")
    change.repartition(5).write.parquet(f"{scratch}/change_records.parquet")
    return scratch


def test_streams_read_folders_like_files(spark, data_dir, folder_tables):
    rows = [sorted(map(str, streams.stream_scan(spark, path).collect())) for path in (folder_tables, f"{data_dir}/sf0.001")]
    assert rows[0] == rows[1] != []


def test_second_append_goes_on_after_the_first(spark, scratch):
    values = spark.createDataFrame([(f"k{i % 5}", str(i), i) for i in range(40)], "key string, value string, seq long")
    for publish in (
        lambda path: sinks.publish_unkeyed(values.select("value"), path, 3),
        lambda path: sinks.publish_keyed(values, path, ["seq"], 3),
    ):
        path = f"{scratch}/topic-{id(publish)}"
        publish(path)
        publish(path)
        topic = spark.read.parquet(path)
        assert topic.count() == topic.select("partition", "offset").distinct().count() == 80


def test_no_finished_batch_gives_no_counts(spark, scratch):
    indexer = DocumentIndexer(base=f"{scratch}/index", out_dir=f"{scratch}/unused")
    assert indexer.batch_counts().count() == 0
