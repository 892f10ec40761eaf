import os
import re

from pyspark.sql import functions as F

import payload_rules as rules
from changestream.operators import documents
from changestream.sinks import index as doc_index
from changestream.sources.records import read_records, table_path

# Two made-up upsert batches on one partition: a document replaced, a repeated id, no id.
UPSERT_BATCHES = [
    [(0, '{"meta":{"id":"a"},"n":1,"old":true}'), (1, '{"meta":{"id":"b"},"n":1}'),
     (2, '{"meta":{"id":"b"},"n":2}')],
    [(3, '{"meta":{"id":"a"},"n":2}'), (4, '{"meta":{}}')],
]


def _batch(spark, rows):
    return spark.createDataFrame([(None, v, 0, o, None) for o, v in rows],
                                 "key string, value string, partition int, offset long, timestamp timestamp")


def test_upserts_by_batch_and_replay(spark, scratch):
    base = f"{scratch}/base"
    assert doc_index.ensure(spark, base) is True
    assert doc_index.ensure(spark, base) is False
    versions = f"{scratch}/versions"
    for i, rows in enumerate(UPSERT_BATCHES):
        doc_index.upsert_batch(spark, base, versions, _batch(spark, rows), i)
    state = {r.id: (r.src_offset, r.source) for r in doc_index.current(spark, base, versions).collect()}
    assert state == {"a": (3, '{"meta":{"id":"a"},"n":2}'), "b": (2, '{"meta":{"id":"b"},"n":2}')}
    rejects = documents.rejects(_batch(spark, UPSERT_BATCHES[1])).collect()
    assert [(r.offset, r.value) for r in rejects] == [(4, '{"meta":{}}')]
    for i, rows in enumerate(UPSERT_BATCHES):
        doc_index.upsert_batch(spark, base, versions, _batch(spark, rows), i)
    again = {r.id: (r.src_offset, r.source) for r in doc_index.current(spark, base, versions).collect()}
    assert again == state


def test_existing_document_wins_ties_and_null_positions_lose(spark):
    index = spark.createDataFrame([("x", "old-x", 0, 5), ("y", "old-y", None, None)],
                                  "id string, source string, src_partition int, src_offset long")
    records = _batch(spark, [(5, '{"meta":{"id":"x"}}'), (1, '{"meta":{"id":"y"}}')])
    got = {r.id: r.source for r in documents.upsert(index, records).collect()}
    assert got == {"x": "old-x", "y": '{"meta":{"id":"y"}}'}


def test_only_positions_decide_which_documents_change(spark, scratch):
    # Made-up index: documents stored twice, without a position or without an id.
    stored = [("behind", "old", 0, 5), ("behind", "old", 0, 5), ("equal", "old", 0, 5), ("ahead", "old", 1, 5),
              ("unplaced", "old", None, 5), ("untouched", "old", 0, 1), (None, "old", 0, 1)]
    spark.createDataFrame(stored, doc_index.DOCUMENT_SCHEMA).write.parquet(f"{scratch}/base")
    records = [("behind", 6), ("behind", 7), ("equal", 5), ("ahead", 5), ("unplaced", 0), ("new", None), ("new", None)]
    batch = _batch(spark, [(o, f'{{"meta":{{"id":"{i}"}}}}') for i, o in records] + [(9, "{}"), (9, None)])
    delta = doc_index.changed_documents([doc_index.read_base(spark, f"{scratch}/base")], documents.latest_by_id(batch))
    assert sorted((r.id, r.src_offset) for r in delta.collect()) == [("behind", 7), ("new", None), ("unplaced", 0)]
    plan = delta._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert read and not any("source" in columns for columns in read)


def test_an_upsert_writes_each_document_once(spark, scratch):
    doc_index.ensure(spark, f"{scratch}/base")
    doc_index.upsert_batch(spark, f"{scratch}/base", f"{scratch}/index/versions", _batch(spark, UPSERT_BATCHES[0]), 0)
    assert os.listdir(f"{scratch}/index".removeprefix("file:")) == ["versions"]


def test_latest_by_id_matches_brute_force(spark, odd_dir):
    records = read_records(spark, table_path(odd_dir, "change_records"))
    best = {}
    for r in records.select("value", "partition", "offset").collect():
        i = rules.doc_id(r.value)
        if i is None:
            continue
        pos = (r.offset, r.partition)
        if i not in best or pos > best[i][0]:
            best[i] = (pos, r.value)
    got = {r.id: ((r.src_offset, r.src_partition), r.source) for r in documents.latest_by_id(records).collect()}
    assert got == best


def test_upsert_matches_brute_force_and_is_idempotent(spark, odd_dir):
    records = read_records(spark, table_path(odd_dir, "change_records"))
    index = spark.read.parquet(table_path(odd_dir, "index_docs")).select(*documents.DOCUMENT_COLUMNS)
    best = {}
    for r in index.collect():
        key = (r.src_offset is not None and r.src_partition is not None, r.src_offset or 0, r.src_partition or 0, 1)
        best[r.id] = (key, r.source)
    for r in records.select("value", "partition", "offset").collect():
        i = rules.doc_id(r.value)
        if i is None:
            continue
        key = (True, r.offset, r.partition, 0)
        if i not in best or key > best[i][0]:
            best[i] = (key, r.value)
    once = documents.upsert(index, records)
    assert {r.id: r.source for r in once.collect()} == {i: s for i, (_, s) in best.items()}
    twice = documents.upsert(once, records)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_strict_rejects_fail(spark):
    import pytest
    with pytest.raises(Exception, match="usable meta.id"):
        documents.rejects(_batch(spark, [(0, "{}")]), strict=True).collect()


def test_to_documents_keeps_source_bytes(spark, odd_dir):
    records = read_records(spark, table_path(odd_dir, "change_records"))
    docs = documents.to_documents(records)
    joined = docs.join(records, ["partition", "offset"]).filter(F.col("source") != F.col("value"))
    assert joined.count() == 0


def test_compaction_keeps_the_index(spark, scratch):
    base = f"{scratch}/cbase"
    doc_index.ensure(spark, base)
    versions = f"{scratch}/cversions"
    for i, rows in enumerate(UPSERT_BATCHES):
        doc_index.upsert_batch(spark, base, versions, _batch(spark, rows), i)
    before = sorted(map(tuple, doc_index.current(spark, base, versions).collect()))
    new_base = doc_index.compact(spark, base, versions, f"{scratch}/cbase2")
    after = sorted(map(tuple, doc_index.current(spark, new_base, f"{scratch}/no_versions").collect()))
    assert after == before


def test_resent_events_match_brute_force(spark, odd_dir):
    records = read_records(spark, table_path(odd_dir, "change_records"))
    positions = {}
    for r in records.select("value", "partition", "offset").collect():
        i = rules.doc_id(r.value)
        if i is not None:
            positions.setdefault(i, {})[(r.partition, r.offset)] = r.value
    expected = {i: (len(p), len(set(p.values())), min(o for _, o in p), max(o for _, o in p))
                for i, p in positions.items() if len(p) > 1}
    got = {r.id: (r.deliveries, r.versions, r.first_offset, r.last_offset)
           for r in documents.resent_events(records).collect()}
    assert expected and got == expected


def test_compaction_job_equals_upsert(spark, odd_dir):
    from changestream.plans import batch
    compacted = sorted(map(tuple, batch.index_compaction(spark, odd_dir).collect()), key=repr)
    upserted = sorted(map(tuple, batch.index_upsert(spark, odd_dir).collect()), key=repr)
    assert compacted == upserted
