"""Window analytics over the click log: page views, unique visitors, top
pages, sessions and per-user activity.

Each job reads the folder holding ``click_log`` and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over a view named
``click_log``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import DAY_MS, HOUR_MS, floor_to
from eventide.operators.ranking import top_n_per_window, top_n_report
from eventide.operators.running import count_window
from eventide.operators.windows import (
    approx_window_distinct,
    bucket_count,
    hourly_pv_uv,
    sessions,
    window_count,
    window_distinct,
    window_pv_per_uv,
)
from eventide.plans.common import VALID_CLICK, clicks
from eventide.sources.tables import read_table

WINDOW_MS, SLIDE_MS, PV_SLIDE_MS, GAP_MS = 10_000, 5_000, 2_000, 10_000
UTC8_OFFSET_MS = -8 * HOUR_MS


def url_view_counts_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Views per URL in sliding windows of 10 s every 5 s."""
    return window_count(clicks(spark, folder), ["url"], WINDOW_MS, SLIDE_MS)


def tumbling_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user in tumbling 10 s windows."""
    return window_count(clicks(spark, folder), ["user_id"], WINDOW_MS)


def tumbling_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per tumbling 10 s window."""
    return window_distinct(clicks(spark, folder), "user_id", WINDOW_MS).drop("pv")


def sliding_pv_per_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Views, distinct users and views per user in windows of 10 s every 2 s."""
    return window_pv_per_uv(clicks(spark, folder), "user_id", WINDOW_MS, PV_SLIDE_MS)


def top_urls_sliding_window(spark: SparkSession, folder: str) -> DataFrame:
    """The two most viewed URLs per sliding window of 10 s every 5 s."""
    return top_n_per_window(clicks(spark, folder), "url", 2, WINDOW_MS, SLIDE_MS)


def top_urls_report(spark: SparkSession, folder: str) -> DataFrame:
    """A text block per window listing its two most viewed URLs."""
    return top_n_report(top_urls_sliding_window(spark, folder), "url")


def bucket_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Views per URL in fixed 10 s buckets keyed by their start."""
    return bucket_count(clicks(spark, folder, with_ts=False), "url", WINDOW_MS)


def session_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user session; a session ends after 10 s without clicks."""
    return sessions(clicks(spark, folder, with_ts=False), "user_id", GAP_MS)


def count_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """At every second click of a user, how many of its last ten clicks exist."""
    log = read_table(spark, folder, "click_log").where(F.col("user_id").isNotNull())
    res = count_window(log.select("seq", "user_id"), "user_id", ["seq"], size=10, slide=2)
    return res.select("seq", "user_id", "k", "cnt")


def daily_offset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user per calendar day in UTC+8, by arrival time."""
    log = read_table(spark, folder, "click_log").where(F.col("user_id").isNotNull())
    arrival_ms = F.unix_millis(F.col("arrival_ts"))
    return log.groupBy("user_id", floor_to(arrival_ms, DAY_MS, UTC8_OFFSET_MS).alias("day_start")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def url_pv_uv_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Views and distinct visitors per URL and UTC hour."""
    return hourly_pv_uv(clicks(spark, folder, with_ts=False), "url", "user_id")


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: clicks, distinct pages, first and last event time, sessions."""
    log = clicks(spark, folder, with_ts=False)
    per_user = log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("url").alias("distinct_urls"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
    )
    per_session = sessions(log, "user_id", GAP_MS).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    return per_user.join(per_session, "user_id", "inner")


def approx_window_uv(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per one-minute window (HyperLogLog sketches)."""
    return approx_window_distinct(clicks(spark, folder, with_ts=False), [], "user_id", 60_000)


def approx_url_uv_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per URL and UTC day."""
    return approx_window_distinct(
        clicks(spark, folder, with_ts=False), ["url"], "user_id", DAY_MS,
        start_name="day_start", end_name=None,
    )


# --- Reference SQL (DuckDB dialect; a view named click_log) -------------------

_CLICKS = f"SELECT * FROM click_log WHERE {VALID_CLICK}"


def _floor(expr: str, size: int) -> str:
    return f"({expr} - ((({expr}) % {size}) + {size}) % {size})"


def _sliding(size: int, slide: int) -> str:
    last = _floor("ts_ms", slide)
    return (
        f"SELECT c.*, unnest(range({last} - {size - slide}, {last} + 1, {slide})) AS window_start "
        f"FROM ({_CLICKS}) c"
    )


URL_VIEW_COUNTS_SLIDING_SQL = f"""
SELECT url, window_start, window_start + 10000 AS window_end, count(*) AS cnt
FROM ({_sliding(10000, 5000)}) GROUP BY url, window_start
"""

TUMBLING_USER_COUNTS_SQL = f"""
SELECT user_id, {_floor('ts_ms', 10000)} AS window_start,
       {_floor('ts_ms', 10000)} + 10000 AS window_end, count(*) AS cnt
FROM ({_CLICKS}) GROUP BY ALL
"""

TUMBLING_UNIQUE_VISITORS_SQL = f"""
SELECT {_floor('ts_ms', 10000)} AS window_start, {_floor('ts_ms', 10000)} + 10000 AS window_end,
       count(DISTINCT user_id) AS uv
FROM ({_CLICKS}) GROUP BY ALL
"""

SLIDING_PV_PER_UV_SQL = f"""
SELECT window_start, window_start + 10000 AS window_end, count(*) AS pv,
       count(DISTINCT user_id) AS uv, count(*)::DOUBLE / count(DISTINCT user_id) AS pv_per_uv
FROM ({_sliding(10000, 2000)}) GROUP BY window_start
"""

TOP_URLS_SLIDING_WINDOW_SQL = f"""
SELECT window_start, window_end, rank::INTEGER AS rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url) AS rank
  FROM ({URL_VIEW_COUNTS_SLIDING_SQL})
) WHERE rank <= 2
"""

TOP_URLS_REPORT_SQL = f"""
SELECT window_start, window_end,
       'window: [' || window_start || ', ' || window_end || ')' || chr(10) ||
       string_agg('No.' || rank || ' url: ' || url || ' views: ' || cnt, chr(10) ORDER BY rank) AS report
FROM ({TOP_URLS_SLIDING_WINDOW_SQL}) GROUP BY window_start, window_end
"""

BUCKET_URL_COUNTS_SQL = f"""
SELECT url, {_floor('ts_ms', 10000)} AS bucket_start, {_floor('ts_ms', 10000)} + 10000 AS bucket_end,
       count(*) AS cnt
FROM ({_CLICKS}) GROUP BY ALL
"""

_SESSION_TAGS = f"""
SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 10000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS sid
FROM (SELECT *, lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS prev FROM ({_CLICKS}))
"""

SESSION_COUNTS_SQL = f"""
SELECT user_id, min(ts_ms) AS session_start, max(ts_ms) + 10000 AS session_end, count(*) AS cnt
FROM ({_SESSION_TAGS}) GROUP BY user_id, sid
"""

COUNT_WINDOW_COUNTS_SQL = """
SELECT seq, user_id, k, least(k, 10) AS cnt FROM (
  SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS k
  FROM click_log WHERE user_id IS NOT NULL
) WHERE k % 2 = 0
"""

DAILY_OFFSET_COUNTS_SQL = f"""
SELECT user_id, {_floor('(epoch_us(arrival_ts) // 1000 + 28800000)', 86400000)} - 28800000 AS day_start,
       count(*) AS cnt
FROM click_log WHERE user_id IS NOT NULL GROUP BY ALL
"""

URL_PV_UV_HOURLY_SQL = f"""
SELECT url, {_floor('ts_ms', 3600000)} AS hour_start, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM ({_CLICKS}) GROUP BY ALL
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS clicks, count(DISTINCT url) AS distinct_urls,
       min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(DISTINCT sid) AS sessions
FROM ({_SESSION_TAGS}) GROUP BY user_id
"""
