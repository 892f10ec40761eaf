"""The fields that JSON records carry, at any depth, with their types."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
FOUND = "path string, type string, records long, first_us long, last_us long"


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Numbers only matter by type, and very long ones cannot be read as integers.
_DECODER = json.JSONDecoder(parse_constant=_not_json, parse_int=float)


def json_fields(text: str | None) -> set[tuple[str, str]]:
    """Path and type of every value in a JSON text.

    The whole value has the empty path, a field its parent's path, ``/`` and its name
    with ``~`` written ``~0`` and ``/`` written ``~1``; all elements of an array share
    its path and ``/*``.  Of a repeated field the last counts, and text after one
    complete value is ignored.  Anything else gives the type ``invalid``.
    """
    try:
        value, _ = _DECODER.raw_decode((text or "").lstrip(" \t\r\n"))
    except (ValueError, RecursionError):
        return {("", "invalid")}
    found, waiting = set(), [("", value)]
    while waiting:
        path, value = waiting.pop()
        found.add((path, TYPES[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}/*", inner) for inner in value]
    return found


def payload_fields(records: DataFrame) -> DataFrame:
    """``path, type, records, first_seen, last_seen`` over all records (see :func:`json_fields`).

    Each batch of records is summed up where it is read, so only one row per path
    and type leaves it.
    """

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, str], list[int]] = {}
            for text, us in zip(batch["value"].to_pylist(), batch["us"].to_pylist(), strict=True):
                for key in json_fields(text):
                    entry = seen.setdefault(key, [0, us, us])
                    entry[:] = entry[0] + 1, min(entry[1], us), max(entry[2], us)
            rows = [(*key, *entry) for key, entry in seen.items()]
            names = [field.split()[0] for field in FOUND.split(", ")]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema=pa.schema(
                list(zip(names, [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()], strict=True))))

    found = records.select("value", F.unix_micros("timestamp").alias("us")).mapInArrow(sum_up, FOUND)
    return found.groupBy("path", "type").agg(
        F.sum("records").alias("records"), F.timestamp_micros(F.min("first_us")).alias("first_seen"),
        F.timestamp_micros(F.max("last_us")).alias("last_seen"))
