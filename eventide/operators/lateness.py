"""Watermarks, lateness tiers and window firing on stored event logs.

A stream processor that reads a log in arrival order keeps a watermark: the
greatest event time seen so far minus an allowed delay (and minus 1 ms).  This
module reproduces, on a table, what such a processor would have done:

* :func:`with_watermark_trace` gives every row the watermark it saw on arrival
  (``greatest earlier ts - delay - 1``; null for the first row);
* :func:`tier` classifies a row for its tumbling window as ``on_time``,
  ``late`` (within the allowed lateness) or ``too_late``;
* :func:`window_close_points` finds, for every window end, the row whose
  arrival first pushed the watermark past the window (the firing row).

All three are distributed: the watermark is a keyless running maximum split
into ordered chunks, and the firing row of a window with end ``E`` is the
first row in arrival order whose own time is at least ``E + delay`` (the
running maximum first reaches a threshold at a row that sets it), found from
per-bucket minima and a suffix minimum over the small bucket table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_to
from eventide.operators.prefix import Prefix, running_aggregate
from eventide.session import materialize

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def with_watermark_trace(df: DataFrame, order: str = "seq", ts_ms: str = "ts_ms",
                         delay_ms: int = 2000, out: str = "wm") -> DataFrame:
    """Add the watermark each row saw: greatest ``ts_ms`` of rows earlier in
    ``order`` minus ``delay_ms + 1``; null for the first row."""
    res = running_aggregate(df, [], [order], {"__max": Prefix("max", F.col(ts_ms))},
                            exclusive=True)
    return res.withColumn(out, F.col("__max") - F.lit(delay_ms + 1)).drop("__max")


def tier(wm: Column, window_end: Column, lateness_ms: int) -> Column:
    """``on_time`` while the window is open for the row (``wm < end - 1`` or no
    watermark yet), ``too_late`` once ``wm >= end - 1 + lateness``, else ``late``."""
    return (
        F.when(wm.isNull() | (wm < window_end - 1), F.lit(ON_TIME))
        .when(wm >= window_end - 1 + lateness_ms, F.lit(TOO_LATE))
        .otherwise(F.lit(LATE))
    )


def with_tiers(df: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int,
               order: str = "seq", ts_ms: str = "ts_ms") -> DataFrame:
    """Watermark, tumbling window bounds and lateness tier for every row."""
    traced = with_watermark_trace(df, order, ts_ms, delay_ms)
    start = floor_to(ts_ms, size_ms)
    return (
        traced.withColumn("window_start", start)
        .withColumn("window_end", F.col("window_start") + size_ms)
        .withColumn("tier", tier(F.col("wm"), F.col("window_end"), lateness_ms))
    )


def window_close_points(df: DataFrame, size_ms: int, delay_ms: int, order: str = "seq",
                        ts_ms: str = "ts_ms") -> DataFrame:
    """For each tumbling window that holds rows, the row at which it fires.

    Returns ``window_end``, ``close_seq`` (the firing row's ``order`` value)
    and ``close_wm`` (the watermark right after it); both null when the
    watermark never passes the window.  The firing row is the first row in
    ``order`` with ``ts >= window_end + delay``.
    """
    shift = delay_ms % size_ms
    skip = delay_ms - shift
    bucket = floor_to(ts_ms, size_ms)
    point = F.struct(F.col(order).alias("seq"), F.col(ts_ms).alias("ts"))
    per_bucket = materialize(df.where(F.col(ts_ms).isNotNull()).groupBy(bucket.alias("b")).agg(
        F.min(point).alias("first_all"),
        F.min(F.when(F.col(ts_ms) - bucket >= shift, point)).alias("first_tail"),
    ), "window-buckets")
    # Query rows: for window end E the threshold E + delay lies in bucket E + skip.
    queries = per_bucket.select(
        (F.col("b") + size_ms).alias("window_end"),
        (F.col("b") + size_ms + skip).alias("b"),
    )
    data_pts = per_bucket.select(F.lit(None).cast("long").alias("window_end"), "b", "first_all")
    both = queries.select("window_end", "b", F.lit(None).cast(per_bucket.schema["first_all"].dataType)
                          .alias("first_all"), F.lit(0).alias("kind")).unionByName(
        data_pts.withColumn("kind", F.lit(1))
    )
    # Suffix minimum over buckets strictly after the query's bucket.
    later = running_aggregate(
        both.withColumn("neg_b", -F.col("b")), [], ["neg_b", "kind"],
        {"after": Prefix("min", F.col("first_all"))}, exclusive=True,
    ).where(F.col("kind") == 0)
    tails = per_bucket.select("b", "first_tail")
    closes = later.join(tails, "b", "left").select(
        "window_end", F.least(F.col("first_tail"), F.col("after")).alias("close")
    )
    return closes.select(
        "window_end",
        F.col("close.seq").alias("close_seq"),
        (F.col("close.ts") - F.lit(delay_ms + 1)).alias("close_wm"),
    )


def window_activity(df: DataFrame, key: str, size_ms: int, delay_ms: int, order: str = "seq",
                    ts_ms: str = "ts_ms") -> DataFrame:
    """Rows per key and tumbling window, dropping rows that arrived after
    their window fired, with ``fired_wm``: the watermark when it fired."""
    tiered = with_tiers(df, size_ms, delay_ms, 0, order, ts_ms)
    kept = tiered.where(F.col("tier") == ON_TIME)
    counts = kept.groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    closes = window_close_points(df, size_ms, delay_ms, order, ts_ms)
    return counts.join(closes, "window_end", "left").select(
        key, "window_start", "window_end", "cnt", F.col("close_wm").alias("fired_wm")
    )


def count_with_lateness(df: DataFrame, key: str, size_ms: int, delay_ms: int, lateness_ms: int,
                        order: str = "seq", ts_ms: str = "ts_ms") -> DataFrame:
    """Per key and tumbling window: one ``close`` row with the on-time count at
    the firing row, then one ``late`` row per accepted late row with the
    corrected count (on-time plus late rows up to it).  Too-late rows are not
    counted."""
    group = [key, "window_start", "window_end"]
    tiered = materialize(with_tiers(df, size_ms, delay_ms, lateness_ms, order, ts_ms)
                         .select(*group, order, "tier"), "tiered-rows")
    on_time = tiered.where(F.col("tier") == ON_TIME).groupBy(*group).agg(
        F.count(F.lit(1)).alias("on_time")
    )
    closes = window_close_points(df, size_ms, delay_ms, order, ts_ms)
    close_rows = on_time.join(closes, "window_end", "left").select(
        *group, F.lit("close").alias("kind"), F.col("close_seq").alias("at_seq"),
        F.col("on_time").alias("cnt"),
    )
    # A (key, window) group holds one window's late rows for one key, so it is
    # bounded by the arrival rate over a single window; a plain window suffices.
    late = tiered.where(F.col("tier") == LATE).select(*group, order)
    late_run = late.withColumn(
        "late_so_far", F.row_number().over(Window.partitionBy(*group).orderBy(order)).cast("long"))
    late_rows = late_run.join(on_time, group, "left").select(
        *group, F.lit("late").alias("kind"), F.col(order).alias("at_seq"),
        (F.coalesce(F.col("on_time"), F.lit(0)) + F.col("late_so_far")).alias("cnt"),
    )
    return close_rows.unionByName(late_rows)


def late_counts(df: DataFrame, key: str, size_ms: int, delay_ms: int, lateness_ms: int,
                order: str = "seq", ts_ms: str = "ts_ms") -> DataFrame:
    """Final counts per key and window: ``cnt`` (on-time plus late rows) and
    ``late_cnt``; too-late rows are left out."""
    tiered = with_tiers(df, size_ms, delay_ms, lateness_ms, order, ts_ms)
    return (
        tiered.where(F.col("tier") != TOO_LATE)
        .groupBy(key, "window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.count(F.when(F.col("tier") == LATE, F.lit(1))).alias("late_cnt"),
        )
    )


def event_time_followups(df: DataFrame, key: str, after_ms: int, delay_ms: int,
                         order: str = "seq", ts_ms: str = "ts_ms") -> DataFrame:
    """Each row as an ``arrival`` at its own time, plus one ``followup`` per
    distinct (key, watermark seen + ``after_ms``); equal follow-ups merge."""
    traced = with_watermark_trace(df, order, ts_ms, delay_ms)
    arrivals = traced.select(
        F.lit("arrival").alias("kind"), key, F.col(ts_ms).alias("at_ms"), F.col(order).alias("seq")
    )
    followups = (
        traced.where(F.col("wm").isNotNull())
        .select(F.lit("followup").alias("kind"), key, (F.col("wm") + after_ms).alias("at_ms"))
        .distinct()
        .withColumn("seq", F.lit(None).cast("long"))
    )
    return arrivals.unionByName(followups)


def processing_time_followups(df: DataFrame, key: str, after_ms: int, arrival: str = "arrival_ts",
                              order: str = "seq") -> DataFrame:
    """Each row as an ``arrival`` at its arrival time (epoch ms), plus one
    ``followup`` per distinct (key, arrival + ``after_ms``)."""
    at = df.select(key, order, F.unix_millis(F.col(arrival)).alias("at_ms"))
    arrivals = at.select(F.lit("arrival").alias("kind"), key, "at_ms", F.col(order).alias("seq"))
    followups = (
        at.select(F.lit("followup").alias("kind"), key, (F.col("at_ms") + after_ms).alias("at_ms"))
        .distinct()
        .withColumn("seq", F.lit(None).cast("long"))
    )
    return arrivals.unionByName(followups)


def with_ascending_time(df: DataFrame, ts_ms: str = "ts_ms", out: str = "ts") -> DataFrame:
    """Event time for rows that arrive in time order: the timestamp column,
    and on a stream a watermark with no allowance for disorder."""
    return with_bounded_disorder(df, 0, ts_ms, out)


def with_bounded_disorder(df: DataFrame, delay_ms: int, ts_ms: str = "ts_ms",
                          out: str = "ts") -> DataFrame:
    """Event time with a watermark ``delay_ms`` behind the latest time seen.
    On a table nothing is dropped; on a stream Spark evicts state and drops
    rows once the watermark passes them."""
    res = df.withColumn(out, F.timestamp_millis(F.col(ts_ms)))
    if res.isStreaming:
        res = res.withWatermark(out, f"{int(delay_ms)} milliseconds")
    return res
