"""Column expressions for event time kept as epoch milliseconds.

Stored events carry their time as ``bigint`` milliseconds.  Window bounds are
computed with integer arithmetic on those values, which keeps them exact, works
for instants before 1970 and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to a ``timestamp`` instant."""
    return F.timestamp_millis(col_of(ms))


def ts_to_ms(ts: Column | str) -> Column:
    """A ``timestamp`` to epoch milliseconds, truncating sub-millisecond digits."""
    return F.unix_millis(col_of(ts))


def floor_to(ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the tumbling window of ``size_ms`` that holds ``ms``.

    Windows start at ``offset_ms + k * size_ms``; the floor is taken toward
    negative infinity, so instants before the epoch land in the right window.
    """
    c = col_of(ms)
    return c - F.pmod(c - F.lit(offset_ms), F.lit(size_ms))


def utc_hour_folder(ts: Column | str) -> Column:
    """``yyyy-MM-dd--HH`` of an instant in UTC, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), col_of(ts).cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd--HH")
