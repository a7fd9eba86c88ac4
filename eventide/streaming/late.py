"""Counting events on a stream by how late they arrive, with side outputs.

Spark drops rows behind the watermark without telling anyone, and has no side output.  These
jobs therefore judge every row in ``foreachBatch`` by the watermark of the rows before it,
carried from batch to batch in a one-row table.  Every write replaces the batch's own folder, so
a replayed batch leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import parse_click_line
from eventide.functions.time import floor_to
from eventide.operators.lateness import LATE, ON_TIME, TOO_LATE, tier, with_watermark_trace
from eventide.streaming.jobs import read_latest, write_batch_partition


def previous_watermark(spark: SparkSession, path: str, batch_id: int):
    if batch_id == 0:
        return None
    return spark.read.parquet(f"{path}/watermark/batch_id={batch_id - 1}").first()["wm"]


COUNTS = "{key} string, window_start long, close_cnt long, cnt long, last_late_seq long"


def corrected_counts_handler(path: str, key: str, size_ms: int, delay_ms: int, lateness_ms: int):
    """The ``foreachBatch`` function that counts rows per key and window and corrects closed windows.

    Every row is judged by the watermark of the rows before it in ``seq`` order, so the bounds
    of micro-batches change no final count.  A batch writes below its own number

    * ``too_late``: rows behind the allowed lateness,
    * ``counts``: windows that closed in this batch, and closed ones with new late rows,
    * ``open``: all windows that later rows can still change, for the next batch,
    * ``watermark``: the watermark after its rows.
    """
    schema = COUNTS.format(key=key)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = previous_watermark(spark, path, batch_id)
        batch = batch.persist()
        start = floor_to("ts_ms", size_ms)
        wm = F.greatest("wm", F.lit(before).cast("long"))
        tagged = with_watermark_trace(batch, delay_ms=delay_ms).withColumn("window_start", start)
        tagged = tagged.withColumn("tier", tier(wm, start + size_ms, lateness_ms)).drop("wm").persist()
        newest = batch.agg(F.max("ts_ms") - (delay_ms + 1)).first()[0]
        after = max((w for w in (before, newest) if w is not None), default=None)

        late = F.col("tier") == LATE
        fresh = tagged.where(F.col("tier") != TOO_LATE).groupBy(key, "window_start").agg(
            F.count_if(F.col("tier") == ON_TIME).alias("close_cnt"), F.count(F.lit(1)).alias("cnt"),
            F.max(F.when(late, F.col("seq"))).alias("last_late_seq"), F.count_if(late).alias("new"))
        held = spark.createDataFrame([], schema) if batch_id == 0 else spark.read.schema(schema).parquet(
            f"{path}/open/batch_id={batch_id - 1}")
        totals = fresh.unionByName(held.withColumn("new", F.lit(0))).groupBy(key, "window_start").agg(
            *(F.sum(c).alias(c) for c in ("close_cnt", "cnt", "new")),
            F.max("last_late_seq").alias("last_late_seq")).persist()
        last = F.col("window_start") + (size_ms - 1)
        closed = F.coalesce(last <= F.lit(after), F.lit(False))
        was_closed = F.coalesce(last <= F.lit(before), F.lit(False))
        columns = [key, "window_start", "close_cnt", "cnt", "last_late_seq"]
        for name, rows in (
            ("too_late", tagged.where(F.col("tier") == TOO_LATE).drop("tier")),
            ("counts", totals.where(closed & (~was_closed | (F.col("new") > 0))).select(columns)),
            ("open", totals.where(F.coalesce(last + lateness_ms > F.lit(after), F.lit(True))).select(columns)),
            ("watermark", spark.createDataFrame([(after,)], "wm bigint")),
        ):
            write_batch_partition(rows, f"{path}/{name}", batch_id)
        for table in (totals, tagged, batch):
            table.unpersist()

    return handle


def read_corrected_counts(spark: SparkSession, path: str, key: str, size_ms: int) -> DataFrame:
    """The latest count of every window, those included that are open after the last batch."""
    schema = COUNTS.format(key=key) + ", batch_id int"
    closed = read_latest(spark, f"{path}/counts", [key, "window_start"], schema=schema)
    end = spark.read.schema("wm long, batch_id int").parquet(f"{path}/watermark").orderBy(F.desc("batch_id")).first()
    still_open = spark.read.schema(schema).parquet(f"{path}/open").where(F.col("batch_id") == end["batch_id"])
    if end["wm"] is not None:
        still_open = still_open.where(F.col("window_start") + (size_ms - 1) > end["wm"])
    return closed.unionByName(still_open.drop("batch_id")).select(
        key, "window_start", (F.col("window_start") + size_ms).alias("window_end"), "close_cnt", "cnt",
        "last_late_seq")


def feed_counts_handler(path: str, size_ms: int, delay_ms: int, lateness_ms: int):
    """The ``foreachBatch`` function that counts raw feed lines (``line_id``, ``line``) per URL and window.

    Malformed lines go to ``quarantine``; the others are counted in the order of their ids as by
    :func:`corrected_counts_handler`, which writes the too-late ones to ``too_late``.
    """
    count = corrected_counts_handler(path, "url", size_ms, delay_ms, lateness_ms)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select("line_id", "line", parse_click_line("line").alias("p")).persist()
        write_batch_partition(parsed.where("NOT p.ok").select("line_id", "line"), f"{path}/quarantine", batch_id)
        count(parsed.where("p.ok").select(F.col("line_id").alias("seq"), "p.user_id", "p.url", "p.ts_ms"), batch_id)
        parsed.unpersist()

    return handle


def read_feed_counts(spark: SparkSession, path: str, size_ms: int) -> DataFrame:
    """Views per URL and window: ``cnt`` with late lines, and ``late_cnt``, those alone."""
    counts = read_corrected_counts(spark, path, "url", size_ms)
    return counts.select("url", "window_start", "window_end", "cnt", (F.col("cnt") - F.col("close_cnt")).alias("late_cnt"))


def watermark_trace_handler(path: str, size_ms: int, delay_ms: int, lateness_ms: int):
    """The ``foreachBatch`` function that writes every row to ``trace`` with the watermark it saw and its tier."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, columns = batch.sparkSession, batch.columns
        before = previous_watermark(spark, path, batch_id)
        wm = F.greatest("wm", F.lit(before).cast("long"))
        traced = with_watermark_trace(batch, delay_ms=delay_ms).select(*columns, wm.alias("wm"))
        end = floor_to("ts_ms", size_ms) + size_ms
        write_batch_partition(traced.withColumn("tier", tier(F.col("wm"), end, lateness_ms)), f"{path}/trace", batch_id)
        newest = batch.agg(F.max("ts_ms") - (delay_ms + 1)).first()[0]
        after = max((w for w in (before, newest) if w is not None), default=None)
        write_batch_partition(spark.createDataFrame([(after,)], "wm bigint"), f"{path}/watermark", batch_id)

    return handle
