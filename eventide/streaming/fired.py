"""A caller's function over each window of a stream, run once when the window fires.

A window fires at the first row, in ``seq`` order, that brings the watermark to its end.
Clicks of windows that have not fired yet wait in a table, which each micro-batch reads from
the one before it and writes anew, so the bounds of batches change no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import floor_to
from eventide.operators.lateness import ON_TIME, tier, window_close_points, with_watermark_trace
from eventide.operators.udfs import call_per_group
from eventide.streaming.jobs import write_batch_partition
from eventide.streaming.late import previous_watermark

WINDOW_COLUMNS = ["window_start", "window_end", "fired_wm"]


class FiredWindows:
    """Windows of ``size_ms`` per ``keys``, each handed whole to ``fn`` once it fires.

    ``fn(window, rows)`` gets the keys, ``window_start``, ``window_end`` and ``fired_wm``, the watermark at
    that moment, as fields of ``window``, and the window's rows as named tuples.  It returns tuples of
    ``schema``.  Rows behind the watermark are dropped.  The tables lie below ``path``;
    :meth:`handle` is the ``foreachBatch`` function.
    """

    def __init__(self, path: str, keys: Sequence[str], size_ms: int, delay_ms: int,
                 fn: Callable[[tuple, list[tuple]], Iterable[tuple]], schema: str):
        self.path, self.keys, self.size, self.delay = path, list(keys), size_ms, delay_ms
        self.fn, self.schema = fn, schema

    def _apply(self, rows: DataFrame) -> DataFrame:
        return call_per_group(rows, [*self.keys, *WINDOW_COLUMNS], self.fn, self.schema)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark, columns = batch.sparkSession, batch.columns
        before = previous_watermark(spark, self.path, batch_id)
        batch = batch.persist()
        newest = batch.agg(F.max("ts_ms") - (self.delay + 1)).first()[0]
        after = max((w for w in (before, newest) if w is not None), default=None)
        end = floor_to("ts_ms", self.size) + self.size
        wm = F.greatest("wm", F.lit(before).cast("long"))
        kept = with_watermark_trace(batch, delay_ms=self.delay).where(tier(wm, end, 0) == ON_TIME).select(columns)
        if batch_id:
            kept = kept.union(spark.read.schema(batch.schema).parquet(f"{self.path}/open/batch_id={batch_id - 1}"))
        kept = kept.withColumn("window_end", end).persist()
        fires = F.coalesce(F.col("window_end") - 1 <= F.lit(after), F.lit(False))

        # clicks of earlier batches brought no waiting window to its end, so they only name windows here
        points = batch.select("seq", "ts_ms").union(kept.select("seq", "ts_ms")).distinct()
        closes = window_close_points(points, self.size, self.delay).select("window_end", F.col("close_wm").alias("fired_wm"))
        fired = kept.where(fires).join(closes, "window_end").withColumn("window_start", F.col("window_end") - self.size)
        write_batch_partition(self._apply(fired), f"{self.path}/fired", batch_id)
        write_batch_partition(kept.where(~fires).select(columns), f"{self.path}/open", batch_id)
        write_batch_partition(spark.createDataFrame([(after,)], "wm long"), f"{self.path}/watermark", batch_id)
        for table in (kept, batch):
            table.unpersist()

    def read(self, spark: SparkSession, rows_schema: str) -> DataFrame:
        """All results; windows that are open after the last batch fire now, without a watermark."""
        fired = spark.read.schema(self.schema).parquet(f"{self.path}/fired").drop("batch_id")
        last = spark.read.schema("wm long, batch_id int").parquet(f"{self.path}/watermark").agg(F.max("batch_id")).first()[0]
        start = floor_to("ts_ms", self.size)
        waiting = spark.read.schema(rows_schema).parquet(f"{self.path}/open/batch_id={last}").withColumns({
            "window_start": start, "window_end": start + self.size, "fired_wm": F.lit(None).cast("long")})
        return fired.unionByName(self._apply(waiting))
