import datetime as dt
import os

from pyspark.sql import functions as F

from changestream.sinks import records as sinks
from changestream.streaming.stats import run_available

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _put(folder, name, body, second):
    # Made-up capture file.
    path = f"{folder.removeprefix('file:')}/{name}"
    with open(f"{path}.part", "w", newline="") as file:
        file.write(body)
    closed = BASE.timestamp() + second
    os.utime(f"{path}.part", (closed, closed))
    os.rename(f"{path}.part", path)


def test_a_batch_is_published_once(spark, scratch):
    rows = spark.range(3).select(F.col("id").cast("string").alias("value"))
    for _ in range(2):
        sinks.publish_once(rows, f"{scratch}/topic", 4)
    assert spark.read.parquet(f"{scratch}/topic").count() == 3
