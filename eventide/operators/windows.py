"""Event-time window aggregates over clicks.

Inputs carry the event time twice: ``ts_ms`` (epoch milliseconds) and ``ts``
(the same instant as a ``timestamp``).  Tumbling and sliding windows are
half-open ``[start, end)`` and aligned to the epoch; empty windows give no
row.  Window bounds come out as epoch-millisecond ``bigint`` columns.

The functions are written with ``F.window`` and ``F.session_window`` so the
same code runs as a watermarked streaming aggregation; on tables Spark plans
them as an expand followed by a partial/final hash aggregation, so hot keys
are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import floor_to, ms_to_ts
from eventide.operators.prefix import Prefix, find_hot_keys, running_aggregate


def duration(ms: int) -> str:
    return f"{int(ms)} milliseconds"


def with_event_time(df: DataFrame, ts_ms: str = "ts_ms", ts: str = "ts") -> DataFrame:
    """Add the ``timestamp`` form of an epoch-millisecond column."""
    return df.withColumn(ts, ms_to_ts(ts_ms))


def _bounds(window: str = "window") -> list[Column]:
    return [
        F.unix_millis(F.col(f"{window}.start")).alias("window_start"),
        F.unix_millis(F.col(f"{window}.end")).alias("window_end"),
    ]


def windowed(df: DataFrame, size_ms: int, slide_ms: int | None = None, ts: str = "ts",
             offset_ms: int = 0) -> Column:
    """The window column for tumbling (no slide) or sliding windows."""
    slide = duration(slide_ms or size_ms)
    start = duration(offset_ms) if offset_ms else None
    if start:
        return F.window(ts, duration(size_ms), slide, start)
    return F.window(ts, duration(size_ms), slide)


def window_count(df: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int | None = None,
                 ts: str = "ts", offset_ms: int = 0) -> DataFrame:
    """Rows per key and window (tumbling when ``slide_ms`` is omitted)."""
    w = windowed(df, size_ms, slide_ms, ts, offset_ms)
    counted = df.groupBy(w.alias("window"), *keys).agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select(*keys, *_bounds(), "cnt")


def window_distinct(df: DataFrame, user: str, size_ms: int, slide_ms: int | None = None,
                    ts: str = "ts") -> DataFrame:
    """Exact distinct users per window, with the view count.

    Written as two aggregations (per window and user, then per window) so
    that no window's user set is buffered in one place and the same plan is
    valid on a stream, where ``count(distinct)`` is not supported.
    """
    w = windowed(df, size_ms, slide_ms, ts)
    per_user = df.groupBy(w.alias("window"), user).agg(F.count(F.lit(1)).alias("views"))
    per_window = per_user.groupBy("window").agg(
        F.sum("views").alias("pv"), F.count(F.lit(1)).alias("uv")
    )
    return per_window.select(*_bounds(), "pv", "uv")


def window_pv_per_uv(df: DataFrame, user: str, size_ms: int, slide_ms: int,
                     ts: str = "ts") -> DataFrame:
    """Views, distinct users and views per distinct user for each window."""
    res = window_distinct(df, user, size_ms, slide_ms, ts)
    return res.withColumn("pv_per_uv", F.col("pv").cast("double") / F.col("uv").cast("double"))


def approx_window_distinct(df: DataFrame, keys: Sequence[str], user: str, size_ms: int,
                           ts_ms: str = "ts_ms", lg_config_k: int = 14,
                           start_name: str = "window_start",
                           end_name: str | None = "window_end") -> DataFrame:
    """HyperLogLog estimate of distinct users per key and tumbling window.

    ``lg_config_k = 14`` gives a relative standard error near 0.8%.  The
    sketch stays a short list for small groups and is merged map-side, so
    memory per group is bounded whatever its size; the sketches could also be
    kept and unioned into coarser windows.
    """
    start = floor_to(ts_ms, size_ms)
    res = df.groupBy(*keys, start.alias(start_name)).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(user, lg_config_k)).cast("long").alias("approx_uv")
    )
    cols = [*keys, start_name]
    if end_name:
        cols.append((F.col(start_name) + F.lit(size_ms)).alias(end_name))
    return res.select(*cols, "approx_uv")


def bucket_count(df: DataFrame, key: str, size_ms: int, ts_ms: str = "ts_ms") -> DataFrame:
    """Rows per key in fixed buckets ``[floor(ts / size) * size, + size)``."""
    start = floor_to(ts_ms, size_ms)
    res = df.groupBy(key, start.alias("bucket_start")).agg(F.count(F.lit(1)).alias("cnt"))
    return res.select(key, "bucket_start", (F.col("bucket_start") + size_ms).alias("bucket_end"),
                      "cnt")


def hourly_pv_uv(df: DataFrame, key: str, user: str, ts_ms: str = "ts_ms") -> DataFrame:
    """Views and exact distinct users per key and UTC hour, in two
    aggregation levels so hot keys are pre-combined."""
    hour = floor_to(ts_ms, 3_600_000)
    per_user = df.groupBy(key, hour.alias("hour_start"), user).agg(
        F.count(F.lit(1)).alias("views")
    )
    return per_user.groupBy(key, "hour_start").agg(
        F.sum("views").alias("pv"), F.count(F.lit(1)).alias("uv")
    )


def session_window_count(df: DataFrame, key: str, gap_ms: int, ts: str = "ts") -> DataFrame:
    """Sessions per key with Spark's session windows (a session closes after
    ``gap_ms`` without rows).  Used on streams; tables use :func:`sessions`."""
    res = df.groupBy(key, F.session_window(ts, duration(gap_ms)).alias("window")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return res.select(
        key,
        F.unix_millis(F.col("window.start")).alias("session_start"),
        F.unix_millis(F.col("window.end")).alias("session_end"),
        "cnt",
    )


def session_ids(df: DataFrame, key: str, gap_ms: int, ts_ms: str = "ts_ms",
                tie: str = "seq", hot_rows: int | None = None) -> DataFrame:
    """Tag every row with ``session_start``: rows of a key sorted by time,
    consecutive rows at most ``gap_ms`` apart sharing a session.

    Two running passes (previous time, then latest session start) that split
    hot keys, instead of one window holding a key's whole history.
    """
    order = [ts_ms, tie]
    hot_keys = find_hot_keys(df, [key], hot_rows)
    prev = running_aggregate(df, [key], order, {"__prev": Prefix("max", F.col(ts_ms))},
                             exclusive=True, hot_keys=hot_keys)
    starts = prev.withColumn(
        "__start",
        F.when(
            F.col("__prev").isNull() | (F.col(ts_ms) - F.col("__prev") > gap_ms), F.col(ts_ms)
        ),
    )
    tagged = running_aggregate(
        starts, [key], order, {"session_start": Prefix("max", F.col("__start"))},
        hot_keys=hot_keys,
    )
    return tagged.drop("__prev", "__start")


def sessions(df: DataFrame, key: str, gap_ms: int, ts_ms: str = "ts_ms",
             hot_rows: int | None = None) -> DataFrame:
    """One row per session: ``session_start`` (first time), ``session_end``
    (last time + gap) and ``cnt``.

    Rows in one time slice as wide as the gap always share a session, so they are counted before
    the running passes.  A key then has at most one row per slice, however busy it is.
    """
    width = max(gap_ms, 1)
    slices = df.groupBy(key, floor_to(ts_ms, width).alias("__slice")).agg(
        F.min(ts_ms).alias("__first"), F.max(ts_ms).alias("__last"), F.count(F.lit(1)).alias("__n"))
    most = F.least(F.count(F.lit(1)), F.floor((F.max(ts_ms) - F.min(ts_ms)) / width) + 2)
    hot_keys = find_hot_keys(df, [key], hot_rows, most)
    order, last = ["__slice"], {"__prev": Prefix("max", F.col("__last"))}
    prev = running_aggregate(slices, [key], order, last, exclusive=True, hot_keys=hot_keys)
    opens = F.col("__prev").isNull() | (F.col("__first") - F.col("__prev") > gap_ms)
    starts = {"session_start": Prefix("max", F.when(opens, F.col("__first")))}
    res = running_aggregate(prev, [key], order, starts, hot_keys=hot_keys).groupBy(key, "session_start").agg(
        F.max("__last").alias("__end"), F.sum("__n").alias("cnt"))
    return res.select(key, "session_start", (F.col("__end") + gap_ms).alias("session_end"), "cnt")
