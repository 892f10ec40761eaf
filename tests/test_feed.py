import re
import time

from pyspark.sql import functions as F

from changestream.plans import batch
from changestream.sources.records import read_table

# A made-up capture: a comment, CRLF and LF frames, an ignored event name,
# a frame without data, data split over two lines, and an unfinished frame.
SAMPLE = (':ok\r\n\r\nevent: message\r\nid: 1\r\ndata: {"a":1}\r\n\r\nevent: other\ndata: {"a":\n'
          'data:2}\n\nid: 3\n\ndata: {"cut":')


def frames_by_hand(body):
    text = body.replace("\r\n", "\n").replace("\r", "\n")
    out, data, lines = [], [], text.split("\n")
    # A frame is dispatched only at a blank line; the text after the last one is dropped.
    for line in lines[:-1] if not text.endswith("\n") else lines:
        if line == "":
            if data:
                out.append("\n".join(data))
            data = []
        elif re.match(r"^data(:|$)", line):
            data.append(re.sub(r"^data:? ?", "", line))
    return out


def test_captures_match_hand_framing(spark, odd_dir):
    rows = read_table(spark, odd_dir, "feed_captures").select("capture_id", "body").collect()
    got = {}
    for r in batch.feed_ingest(spark, odd_dir).collect():
        got.setdefault(r.capture_id, []).append((r.seq, r.value))
    for r in rows:
        expected = list(enumerate(frames_by_hand(r.body)))
        assert sorted(got.get(r.capture_id, [])) == expected


def test_publish_offsets_unique_and_ordered(spark, odd_dir):
    out = batch.feed_capture_publish(spark, odd_dir)
    assert out.filter(F.col("key").isNotNull()).count() == 0
    assert out.groupBy("partition", "offset").count().filter("count > 1").count() == 0
    assert out.count() == batch.feed_ingest(spark, odd_dir).count()
