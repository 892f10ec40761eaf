"""Find repeated windows in a corpus by way of their minimisers.

First every text sends the minimisers of its windows.  A window whose minimiser
occurs only once in the corpus cannot be repeated, so just the
stretches with a repeated minimiser then travel, each as one packed string, to
the bucket of that minimiser.  Buckets are read in order, one minimiser after
the other, and what they find returns to the texts as ranges of units.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changestream.llm import windows
from changestream.llm.scale import cut_lineage, join_lookup
from changestream.llm.windows import Stretches, Texts, Units

#: From packed strings in order of minimiser, id and place, and the rows they are from: which
#: string has something repeated, and the first unit and the end of it there.
Bucket = Callable[[Texts, pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]
Split = Callable[[Texts], Units]
#: Bytes of packed strings that a bucket's task compares at once; one minimiser's strings stay together.
CHUNK = 4 << 20
#: One text in ``SAMPLE`` is looked at to find the minimisers with about ``FREQUENT`` strings or more.
SAMPLE, FREQUENT = 64, 50_000
#: The most minimisers that take the way for frequent ones; each of them is 8 bytes in every task.
MOST_FREQUENT = 1_000_000


def _send_minimisers(texts: DataFrame, split: Split, length: int, part: int, skipped: np.ndarray) -> DataFrame:
    """``id`` and ``minimiser`` of every stretch of windows, twice where it may repeat itself."""
    schema = T.StructType([texts.schema["id"]]).add("minimiser", "long")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data in windows.text_slices(batch, "text"):
                found = windows.stretches(split(data), length, part)
                times = (1 + found.recurs) * ~_among(found.minimiser, skipped)
                ids = rows["id"].take(pa.array(np.repeat(found.text, times)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.repeat(found.minimiser, times))], schema.names)

    return texts.mapInArrow(send, schema)


def _among(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in ``chosen``, which is sorted."""
    if not len(chosen):
        return np.zeros(len(values), bool)
    return chosen[np.minimum(np.searchsorted(chosen, values), len(chosen) - 1)] == values


def _frequent_minimisers(texts: DataFrame, split: Split, length: int, part: int) -> np.ndarray:
    """The minimisers that a sample of the texts finds to be frequent, sorted."""
    sample = texts.filter(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0)
    counts = _send_minimisers(sample, split, length, part, np.zeros(0, np.int64)).groupBy("minimiser").count()
    frequent = counts.filter(F.col("count") * SAMPLE >= FREQUENT).orderBy(F.desc("count")).limit(MOST_FREQUENT)
    return np.sort(frequent.select("minimiser").toPandas()["minimiser"].to_numpy(np.int64))


def _repeated_minimisers(texts: DataFrame, split: Split, length: int, part: int, skipped: np.ndarray) -> DataFrame:
    """``id`` and ``minimisers``: those of the text that occur elsewhere or again, without the ``skipped``."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sent, held = None, False, None
        for batch in batches:
            if not batch.num_rows:
                continue
            value = batch["minimiser"].to_numpy()
            equal = value[1:] == value[:-1]
            joins = last is not None and value[0] == last
            keep = np.concatenate([[joins], equal]) | np.concatenate([equal, [False]])
            if joins and not sent:
                yield held
            yield batch.filter(pa.array(keep))
            last, sent, held = value[-1], bool(keep[-1]), batch.slice(batch.num_rows - 1)

    sent = _send_minimisers(texts, split, length, part, skipped)
    sorted_rows = sent.repartition("minimiser").sortWithinPartitions("minimiser")
    return sorted_rows.mapInArrow(repeated, sent.schema).groupBy("id").agg(F.collect_set("minimiser").alias("minimisers"))


def _packed(
    rows: pa.RecordBatch, data: Texts, units: Units, found: Stretches, chosen: np.ndarray, length: int
) -> Iterator[dict[str, pa.Array]]:
    """The chosen stretches as packed strings, at most about a slice of bytes at a time."""
    first, text = found.first[chosen], found.text[chosen]
    ends = first + found.windows[chosen] + length - 1
    size = np.cumsum(units.ends[ends - 1] - units.starts[first]) // windows.SLICE if len(chosen) else first
    for group in np.split(np.arange(len(chosen)), np.flatnonzero(np.diff(size)) + 1):
        strings = windows.gather(data.data, units.starts[first[group]], units.ends[ends[group] - 1])
        yield {
            "id": rows["id"].take(pa.array(text[group])),
            "minimiser": pa.array(found.minimiser[chosen[group]]),
            "first": pa.array(first[group] - units.bounds[text[group]]),
            "end": pa.array(ends[group] - units.bounds[text[group]]),
            "units": windows.binary_array(*strings),
        }


def _repeated_places(places: DataFrame, first_too: bool) -> DataFrame:
    """``id``, ``first`` and ``end`` of the places whose ``key`` an earlier, or any other, place has.

    Keys are counted before they are shuffled, and the places of a frequent key are dealt over many tasks.
    """
    place = F.struct("id", "first")
    counts = places.groupBy("key").agg(F.min(place).alias("earliest"), F.count("*").alias("times"))
    found = join_lookup(places, cut_lineage(counts.filter("times > 1")), "key", place)
    return (found if first_too else found.filter(place > F.col("earliest"))).select("id", "first", "end")


def _frequent_ranges(
    texts: DataFrame, split: Split, length: int, part: int, frequent: np.ndarray, first_too: bool
) -> DataFrame:
    """``id``, ``begin`` and ``end`` of what is repeated among the windows with a frequent minimiser.

    Strings that are equal as a whole are settled first.  The earliest of each
    then stands for all of them when single windows are compared.
    """
    places = [texts.schema["id"], *(T.StructField(name, T.LongType()) for name in ("minimiser", "first", "end"))]
    packed = T.StructType([*places, T.StructField("units", T.BinaryType())])
    single = T.StructType([*places, T.StructField("window", T.LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data in windows.text_slices(batch, "text"):
                units = split(data)
                found = windows.stretches(units, length, part)
                chosen = np.flatnonzero(_among(found.minimiser, frequent))
                for columns in _packed(rows, data, units, found, chosen, length):
                    yield pa.RecordBatch.from_arrays([columns[name] for name in packed.names], packed.names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data in windows.text_slices(batch, "units"):
                units = split(data)
                text, first = windows.window_places(units, length)
                begin = rows["first"].to_numpy()[text] + first - units.bounds[text]
                hashes = windows.window_hashes(units, length)[first].view(np.int64)
                columns = [*(rows[name].take(pa.array(text)) for name in ("id", "minimiser")), begin, begin + length, hashes]
                yield pa.RecordBatch.from_arrays([*columns[:2], *map(pa.array, columns[2:])], single.names)

    strings = cut_lineage(texts.filter("id is not null").mapInArrow(pack, packed))
    strings = strings.withColumn("key", F.struct("minimiser", F.xxhash64("units").alias("hash")))
    earliest = strings.groupBy("key").agg(F.min(F.struct("id", "first", "end", "minimiser", "units")).alias("s"))
    cuts = cut_lineage(earliest.select(*(f"s.{name}" for name in packed.names)).mapInArrow(cut, single))
    cuts = cuts.withColumn("key", F.struct("minimiser", "window"))
    found = _repeated_places(strings.drop("units"), first_too).union(_repeated_places(cuts, first_too))
    return found.withColumnRenamed("first", "begin")


def repeated_ranges(
    texts: DataFrame, split: Split, length: int, part: int, bucket: Bucket, first_too: bool
) -> DataFrame:
    """For each ``id`` with repeated windows: ``begins`` and ``ends`` of the units they cover.

    ``texts`` has ``id`` and ``text``.  Ranges of one text may overlap.  With
    ``first_too`` the first place of a window counts as repeated like the later
    ones; ``bucket`` must see it the same way.
    """
    packed = T.StructType([texts.schema["id"]]).add("minimiser", "long").add("first", "long").add("units", "binary")
    ranges = T.StructType([texts.schema["id"]]).add("begin", "long").add("end", "long")
    frequent = _frequent_minimisers(texts, split, length, part)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data in windows.text_slices(batch.filter(batch["minimisers"].is_valid()), "text"):
                units = split(data)
                found = windows.stretches(units, length, part)
                active = np.unique(rows["minimisers"].flatten().to_numpy())
                chosen = np.flatnonzero(np.isin(found.minimiser, active))
                for columns in _packed(rows, data, units, found, chosen, length):
                    yield pa.RecordBatch.from_arrays([columns[name] for name in packed.names], packed.names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "minimiser"):
            for_bucket = table["units"].cast(pa.large_binary())
            bounds = np.frombuffer(for_bucket.buffers()[1], np.int64)[for_bucket.offset : for_bucket.offset + len(for_bucket) + 1]
            data = np.frombuffer(for_bucket.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
            string, begin, end = bucket(Texts(data, bounds - bounds[0]), table)
            first = table["first"].to_numpy()[string]
            columns = [table["id"].take(pa.array(string)), pa.array(first + begin), pa.array(first + end)]
            yield pa.RecordBatch.from_arrays(columns, ranges.names)

    # Joined like the final ranges, so that both read one exchange of the texts.
    active = texts.join(_repeated_minimisers(texts, split, length, part, frequent), "id", "left")
    buckets = active.mapInArrow(pack, packed).repartition("minimiser").sortWithinPartitions("minimiser", "id", "first")
    found = buckets.mapInArrow(compare, ranges)
    if len(frequent):
        found = found.union(_frequent_ranges(texts, split, length, part, frequent, first_too))
    return found.groupBy("id").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Join and cut sorted batches to about ``CHUNK`` bytes, with all rows of a key in one."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= CHUNK:
            table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
            held = [table.slice(cut)]
            size = held[0].nbytes
    rest = pa.Table.from_batches(held).combine_chunks().to_batches() if held else []
    yield from (table for table in rest if table.num_rows)


def with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """All texts with the ``begins`` and ``ends`` found for their id, null where there are none."""
    return texts.join(ranges, "id", "left")


def removed_units(rows: pa.RecordBatch, units: Units) -> np.ndarray:
    """Which units of the texts of ``rows`` lie in their ranges."""
    text = np.repeat(np.arange(rows.num_rows), np.nan_to_num(rows["begins"].value_lengths().to_numpy(False)).astype(np.int64))
    offset = units.bounds[text]
    begins, ends = (rows[name].flatten().to_numpy() + offset for name in ("begins", "ends"))
    return windows.covered(len(units.starts), begins, np.minimum(ends, units.bounds[text + 1]))
