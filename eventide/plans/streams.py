"""Streaming jobs that replay the stored tables as streams.

Each job reads its table(s) as a stream, runs with a checkpoint below the
session's checkpoint folder (one new folder per run) using an
``availableNow`` trigger, and returns what its sink holds afterwards.  In
production the same functions run with a processing-time trigger against
folders or topics that keep growing; rerunning with the same checkpoint
resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import event_record
from eventide.functions.time import utc_hour_folder
from eventide.session import run_folder
from eventide.plans.common import VALID_CLICK
from eventide.sinks.files import one_line, read_text_buckets
from eventide.sources.tables import read_table, stream_table
from eventide.streaming import jobs
from eventide.streaming.fired import FiredWindows
from eventide.streaming.carried import FullBatches, HistoryPages
from eventide.streaming.late import (
    corrected_counts_handler, feed_counts_handler, read_corrected_counts, read_feed_counts, watermark_trace_handler,
)

BEFORE_MS, AFTER_MS, LONG_DELAY_MS = -5_000, 10_000, 3 * 86_400_000
TTL_MS = 10_000


def finish(query) -> None:
    """Wait until an ``availableNow`` query has read all its input; raise if it fails."""
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()


def stream_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and clicks read as streams and interval-joined (-5 s .. +10 s)."""
    run = run_folder(spark, "stream_interval_join")
    clicks = stream_table(spark, folder, "click_log").where("user_id IS NOT NULL AND ts_ms IS NOT NULL")
    finish(jobs.start_interval_join(stream_table(spark, folder, "order_events"), clicks, BEFORE_MS, AFTER_MS,
                                    LONG_DELAY_MS, f"{run}/tables", f"{run}/checkpoint"))
    return spark.read.schema(jobs.PAIRS).parquet(f"{run}/tables/pairs").drop("batch_id")


def stream_click_file_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks streamed into hourly text folders, exactly once; read back."""
    run = run_folder(spark, "stream_click_file_sink")
    log = stream_table(spark, folder, "click_log")
    lines = log.select(utc_hour_folder("arrival_ts").alias("bucket"),
                       one_line(event_record("user_id", "url", "ts_ms")).alias("line"))
    finish(jobs.start_append(lines.select("line", "bucket"), f"{run}/out", f"{run}/checkpoint",
                             fmt="text", partition_by=["bucket"]))
    return read_text_buckets(spark, f"{run}/out")


def stream_latest_url_kv(spark: SparkSession, folder: str) -> DataFrame:
    """Hash ``clicks`` kept current from the click stream, one upsert per batch."""
    run = run_folder(spark, "stream_latest_url_kv")
    log = stream_table(spark, folder, "click_log").where(
        F.col("user_id").isNotNull() & F.col("url").isNotNull())
    finish(jobs.start_hash_upserts(log, "user_id", "url", "seq", f"{run}/checkpoint",
                                   table=f"{run}/hash"))
    return jobs.read_latest(spark, f"{run}/hash", ["user_id"], ("batch_id", "seq")).select(
        "user_id", "url")


def stream_action_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive user actions matched, per micro-batch, against the rule
    table as it is when the batch runs (rule changes apply to all users)."""
    run = run_folder(spark, "stream_action_patterns")
    actions = stream_table(spark, folder, "user_actions")
    query = jobs.start_pattern_matching(
        actions, lambda session: read_table(session, folder, "action_rules"),
        f"{run}/matches", f"{run}/checkpoint")
    finish(query)
    return spark.read.parquet(f"{run}/matches").drop("batch_id")


def ingest_click_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw line feed merged into a clean click table keyed by ``line_id``;
    malformed lines go to a quarantine table."""
    run = run_folder(spark, "ingest_click_lines")
    lines = stream_table(spark, folder, "click_lines")
    finish(jobs.start_line_ingest(lines, f"{run}/clicks", f"{run}/quarantine", f"{run}/checkpoint"))
    return jobs.read_latest(spark, f"{run}/clicks", ["line_id"]).select("line_id", "user_id", "url", "ts_ms")


def stream_late_data_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Views per URL and 10 s window from the streamed line feed, corrected for lines up to 1 min
    late; later lines and malformed ones go to side tables."""
    run = run_folder(spark, "stream_late_data_url_counts")
    lines = stream_table(spark, folder, "click_lines").select("line_id", "line")
    handler = feed_counts_handler(f"{run}/tables", 10_000, 2_000, 60_000)
    finish(jobs.start_batches(lines, f"{run}/checkpoint", handler, mode="append"))
    return read_feed_counts(spark, f"{run}/tables", 10_000)


def stream_watermark_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Each streamed click with the watermark it saw, and whether it was on time, late or too late."""
    run = run_folder(spark, "stream_watermark_trace")
    log = stream_table(spark, folder, "click_log").where(VALID_CLICK).select("seq", "ts_ms")
    handler = watermark_trace_handler(f"{run}/tables", 10_000, 2_000, 60_000)
    finish(jobs.start_batches(log, f"{run}/checkpoint", handler, mode="append"))
    return spark.read.parquet(f"{run}/tables/trace").drop("batch_id")


def stream_history_join_payments(spark: SparkSession, folder: str) -> DataFrame:
    """App and provider payments of the same order, however far apart they stream in."""
    run = run_folder(spark, "stream_history_join_payments")
    pairs = jobs.history_join_stream(
        stream_table(spark, folder, "app_payments").withColumnRenamed("ts_ms", "app_ts_ms"),
        stream_table(spark, folder, "provider_payments").withColumnRenamed("ts_ms", "provider_ts_ms"), "order_id")
    finish(jobs.start_append(pairs, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out").select(
        "order_id", "channel", "app_ts_ms", "provider", "status", "provider_ts_ms")


def _discard():
    """Stands in for a store: takes each batch and keeps nothing."""
    return lambda number, rows: None


def stream_buffered_click_sink(spark: SparkSession, folder: str, writer_factory=_discard) -> DataFrame:
    """Clicks written to an external store in full batches of ten, whatever the micro-batches hold."""
    run = run_folder(spark, "stream_buffered_click_sink")
    log = stream_table(spark, folder, "click_log").select("seq", "user_id", "url", "ts_ms")
    batches = FullBatches(f"{run}/tables", 10, writer_factory)
    finish(jobs.start_batches(log, f"{run}/checkpoint", batches.handle, mode="append"))
    return batches.flush(spark, log.schema)


def stream_user_event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's full click history in pages of 10,000, built while clicks stream in."""
    run = run_folder(spark, "stream_user_event_history")
    log = stream_table(spark, folder, "click_log").where(F.col("user_id").isNotNull())
    pages = HistoryPages(f"{run}/tables")
    finish(jobs.start_batches(log, f"{run}/checkpoint", pages.handle, mode="append"))
    return pages.read(spark)


def stream_running_visit_count(spark: SparkSession, folder: str) -> DataFrame:
    """For every click (non-null user) streamed in arrival order, how many
    clicks its user has made so far; kept as one small state row per user."""
    run = run_folder(spark, "stream_running_visit_count")
    log = stream_table(spark, folder, "click_log").where(F.col("user_id").isNotNull())
    totals = jobs.running_totals_stream(log, "user_id", "ts_ms")
    finish(jobs.start_append(totals, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out").select("seq", F.col("key").alias("user_id"), "cnt")


def stream_count_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """At every second click of a user, the count over the user's last ten clicks."""
    run = run_folder(spark, "stream_count_window_counts")
    log = stream_table(spark, folder, "click_log").where(F.col("user_id").isNotNull())
    totals = jobs.running_totals_stream(log, "user_id", "ts_ms").where("cnt % 2 = 0")
    windows = totals.select("seq", F.col("key").alias("user_id"), F.col("cnt").alias("k"),
                            F.least("cnt", F.lit(10)).cast("long").alias("cnt"))
    finish(jobs.start_append(windows, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def stream_latest_event_with_ttl(spark: SparkSession, folder: str) -> DataFrame:
    """Each streamed click with its user's latest earlier click, if that arrived
    less than 10 s before."""
    run = run_folder(spark, "stream_latest_event_with_ttl")
    log = stream_table(spark, folder, "click_log").where(F.col("user_id").isNotNull())
    found = jobs.latest_with_expiry_stream(log, TTL_MS, LONG_DELAY_MS)
    finish(jobs.start_append(found, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def stream_count_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Views per URL and 10 s window, corrected for late clicks; too-late ones go to a side table."""
    run = run_folder(spark, "stream_count_with_lateness")
    log = stream_table(spark, folder, "click_log").where(VALID_CLICK).select("seq", "user_id", "url", "ts_ms")
    handler = corrected_counts_handler(f"{run}/tables", "url", 10_000, 2_000, 60_000)
    finish(jobs.start_batches(log, f"{run}/checkpoint", handler, mode="append"))
    return read_corrected_counts(spark, f"{run}/tables", "url", 10_000)


def stream_deduplicated_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """A table that holds every click of the at-least-once log once."""
    run = run_folder(spark, "stream_deduplicated_clicks")
    log = stream_table(spark, folder, "click_log").where(VALID_CLICK)
    finish(jobs.start_deduplicated_clicks(log, f"{run}/clicks", f"{run}/checkpoint"))
    table = spark.read.schema(jobs.CLICK_TABLE).parquet(f"{run}/clicks")
    return table.select("seq", "user_id", "url", "ts_ms")


VISIT_SCHEMA = "seq long, user_id string, ts_ms long"
ACTIVITY_SCHEMA = "user_id string, window_start long, window_end long, cnt long, fired_wm long"


def count_window(window, clicks: list[tuple]) -> list[tuple]:
    """One row with the number of a user's clicks in a window."""
    return [(window.user_id, window.window_start, window.window_end, len(clicks), window.fired_wm)]


def stream_watermark_window_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user and 10 s window, reported when it fires, with the watermark at that moment."""
    run = run_folder(spark, "stream_watermark_window_activity")
    log = stream_table(spark, folder, "click_log").where(VALID_CLICK).select("seq", "user_id", "ts_ms")
    windows = FiredWindows(f"{run}/tables", ["user_id"], 10_000, 2_000, count_window, ACTIVITY_SCHEMA)
    finish(jobs.start_batches(log, f"{run}/checkpoint", windows.handle, mode="append"))
    return windows.read(spark, VISIT_SCHEMA)


# --- Reference SQL (DuckDB dialect) -------------------------------------------

DEDUPLICATED_CLICKS_SQL = f"""
SELECT min(seq) AS seq, user_id, url, ts_ms FROM click_log WHERE {VALID_CLICK} GROUP BY ALL
"""

LIVE_EVENT_BEFORE_EACH_CLICK_SQL = """
SELECT seq, user_id, CASE WHEN live THEN before.seq END AS live_seq,
       CASE WHEN live THEN before.url END AS live_url, CASE WHEN live THEN before.ts_ms END AS live_ts_ms
FROM (SELECT *, arrival_ts < before.arrival_ts + INTERVAL 10 SECOND AS live
      FROM (SELECT seq, user_id, arrival_ts,
                   lag({'seq': seq, 'url': url, 'ts_ms': ts_ms, 'arrival_ts': arrival_ts})
                       OVER (PARTITION BY user_id ORDER BY seq) AS before
            FROM click_log WHERE user_id IS NOT NULL))
"""
