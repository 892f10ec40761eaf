"""Tumbling windows on the record timestamp, as epoch numbers and ISO text.

Windows are epoch-aligned and half-open, ``[start, end)``.  The arithmetic is
done on epoch microseconds with integer ``pmod``, so a timestamp exactly on
a boundary starts the new window and nothing depends on the session time
zone.  Text bounds are UTC ``yyyy-MM-ddTHH:mm:ssZ``, always with seconds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_MS = {
    "ms": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
    "m": 60_000, "min": 60_000, "minute": 60_000, "minutes": 60_000,
    "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
    "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
}


def size_ms(size) -> int:
    """Window size in milliseconds from an int (ms) or text like ``"10 seconds"``."""
    if isinstance(size, int):
        if size <= 0:
            raise ValueError("window size must be positive")
        return size
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", str(size))
    if not m or m.group(2).lower() not in _UNITS_MS:
        raise ValueError(f"cannot read window size {size!r}")
    ms = int(m.group(1)) * _UNITS_MS[m.group(2).lower()]
    if ms <= 0:
        raise ValueError("window size must be positive")
    return ms


def spark_interval(size) -> str:
    """The size as an interval string that ``F.window`` accepts."""
    return f"{size_ms(size)} milliseconds"


def epoch_micros(ts="timestamp") -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def window_start_ms(ts="timestamp", size=60_000) -> Column:
    """Start of the record's window in epoch milliseconds."""
    us = epoch_micros(ts)
    width = size_ms(size) * 1000
    # The difference is a multiple of 1000 well below 2**53, so the division is exact.
    return ((us - F.pmod(us, F.lit(width))) / 1000).cast("long")


def window_end_micros(ts="timestamp", size=60_000) -> Column:
    """End of the record's window in epoch microseconds (exclusive)."""
    us = epoch_micros(ts)
    width = size_ms(size) * 1000
    return us - F.pmod(us, F.lit(width)) + F.lit(width)


def iso_from_ms(ms: Column) -> Column:
    """Epoch milliseconds as UTC ``yyyy-MM-ddTHH:mm:ssZ`` (fraction dropped)."""
    seconds = F.floor(ms / 1000).cast("long")
    local = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def ms_from_window_bound(bound: Column) -> Column:
    """A ``TIMESTAMP`` window bound (from ``F.window``) as epoch milliseconds."""
    return F.unix_millis(bound)
