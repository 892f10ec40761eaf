"""Wire formats: text and bytes, JSON result values, windowed keys, templates.

Results stay typed inside the engine; these expressions are applied only
where a record leaves it, at a sink or a report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_bytes(text) -> Column:
    """UTF-8 bytes of a string column; null stays null."""
    return F.encode(_col(text), "UTF-8")


def to_text(data) -> Column:
    """Decode UTF-8 bytes back to a string; null stays null."""
    return F.decode(_col(data), "UTF-8")


def hex_upper(data) -> Column:
    """Upper-case hexadecimal of a binary column."""
    return F.upper(F.hex(_col(data)))


def decode_wire(records: DataFrame, data: str = "data") -> DataFrame:
    """Records whose value arrived as bytes: ``partition, offset``, the bytes as
    upper-case hex (``value_hex``) and decoded as UTF-8 text (``value_text``);
    null stays null."""
    return records.select("partition", "offset", hex_upper(data).alias("value_hex"),
                          to_text(data).alias("value_text"))


def windowed_key(key, window_start_ms) -> Column:
    """Binary key of a windowed result: UTF-8 key bytes, then the window start
    in epoch milliseconds as a signed 64-bit big-endian integer."""
    start_bytes = F.unhex(F.lpad(F.hex(_col(window_start_ms).cast("long")), 16, "0"))
    return F.concat(to_bytes(key), start_bytes)


def label_count_json(label="label", count="count") -> Column:
    """``{"<label>":<count>}``: a JSON object whose only field name is the label."""
    return F.to_json(F.create_map(_col(label), _col(count)))


def website_count_json(website="website", count="count") -> Column:
    """``{"website":"<site>","count":<n>}``; the window is not part of the value."""
    return F.to_json(F.struct(_col(website).alias("website"), _col(count).alias("count")))


def timeseries_json(start_time="start_time", end_time="end_time",
                    window_size="window_size", event_count="event_count") -> Column:
    """``{"start_time":..,"end_time":..,"window_size":..,"event_count":..}``."""
    return F.to_json(F.struct(
        _col(start_time).alias("start_time"),
        _col(end_time).alias("end_time"),
        _col(window_size).alias("window_size"),
        _col(event_count).alias("event_count"),
    ))


def fill_template(template: str, number) -> Column:
    """A key or value from a ``%s`` template filled with a number in decimal."""
    return F.format_string(template, _col(number).cast("string"))
