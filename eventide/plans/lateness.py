"""Late-data handling over the click log, replayed in arrival order.

The jobs use a watermark delay of 2 s, 10 s tumbling windows and 60 s of
allowed lateness.  They answer the questions a team asks of a stream job's
late-data settings: which rows each window counted, which it corrected
afterwards and which it dropped, and when each window fired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import parse_click_line
from eventide.functions.time import HOUR_MS, floor_to
from eventide.operators import lateness as L
from eventide.plans.common import VALID_CLICK, clicks
from eventide.sources.tables import read_table

WINDOW_MS, DELAY_MS, LATENESS_MS, FOLLOWUP_MS = 10_000, 2_000, 60_000, 5_000


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return clicks(spark, folder, with_ts=False).select("seq", "user_id", "url", "ts_ms", "arrival_ts")


def _tiered(spark: SparkSession, folder: str) -> DataFrame:
    return L.with_tiers(_clicks(spark, folder), WINDOW_MS, DELAY_MS, LATENESS_MS)


def watermark_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Every click with the watermark it saw and its lateness tier."""
    return _tiered(spark, folder).select("seq", "ts_ms", "wm", "tier")


def late_rows_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """The clicks that came too late for their window, as a side output."""
    return _tiered(spark, folder).where(F.col("tier") == L.TOO_LATE).select(
        "seq", "user_id", "url", "ts_ms")


def write_late_rows(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Split the tiered clicks once: write too-late rows to ``path`` (their own
    table, a folder that must not exist yet) and return the rows that are counted."""
    tiered = _tiered(spark, folder)
    tiered.where(F.col("tier") == L.TOO_LATE).select("seq", "user_id", "url", "ts_ms").write.mode(
        "errorifexists").parquet(path)
    return tiered.where(F.col("tier") != L.TOO_LATE)


def count_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """URL counts per 10 s window when it fires, then one correction per late click."""
    return L.count_with_lateness(_clicks(spark, folder), "url", WINDOW_MS, DELAY_MS, LATENESS_MS)


def watermark_window_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user and 10 s window with the watermark when the window fired."""
    return L.window_activity(_clicks(spark, folder), "user_id", WINDOW_MS, DELAY_MS)


def lateness_audit_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival hour, how many clicks were on time, late or too late."""
    tiered = _tiered(spark, folder)
    hour = floor_to(F.unix_millis(F.col("arrival_ts")), HOUR_MS)
    return tiered.groupBy(hour.alias("hour_start"), "tier").agg(F.count(F.lit(1)).alias("cnt"))


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``click_lines`` parsed; ``ok`` tells whether the line was well formed."""
    lines = read_table(spark, folder, "click_lines")
    return lines.select("line_id", "received_at", parse_click_line("line").alias("p")).select(
        "line_id", "received_at", "p.user_id", "p.url", "p.ts_ms", "p.ok")


def late_data_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """From the raw line feed: views per URL and 10 s window, on-time plus
    late lines, with the late ones counted separately; malformed and too-late
    lines are left out."""
    good = parsed_lines(spark, folder).where(F.col("ok"))
    return L.late_counts(good, "url", WINDOW_MS, DELAY_MS, LATENESS_MS, order="line_id")


def event_time_followups(spark: SparkSession, folder: str) -> DataFrame:
    """Every click echoed, plus a follow-up 5 s after the watermark it saw."""
    return L.event_time_followups(_clicks(spark, folder), "user_id", FOLLOWUP_MS, DELAY_MS)


def processing_time_followups(spark: SparkSession, folder: str) -> DataFrame:
    """Every click echoed at its arrival, plus a follow-up 5 s after it."""
    log = read_table(spark, folder, "click_log").where(F.col("user_id").isNotNull())
    return L.processing_time_followups(log, "user_id", FOLLOWUP_MS)


# --- Reference SQL (DuckDB dialect) -------------------------------------------

_TRACE = f"""
SELECT *, w_end - 10000 AS window_start,
       CASE WHEN wm IS NULL OR wm < w_end - 1 THEN 'on_time'
            WHEN wm >= w_end - 1 + 60000 THEN 'too_late' ELSE 'late' END AS tier
FROM (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm,
         ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS w_end
  FROM click_log WHERE {VALID_CLICK})
"""

WATERMARK_TRACE_SQL = f"SELECT seq, ts_ms, wm, tier FROM ({_TRACE})"

LATE_ROWS_SIDE_OUTPUT_SQL = f"SELECT seq, user_id, url, ts_ms FROM ({_TRACE}) WHERE tier = 'too_late'"

LATENESS_AUDIT_HOURLY_SQL = f"""
SELECT a - ((a % 3600000) + 3600000) % 3600000 AS hour_start, tier, count(*) AS cnt
FROM (SELECT epoch_us(arrival_ts) // 1000 AS a, tier FROM ({_TRACE})) GROUP BY ALL
"""

# Firing row of a window: first click in seq order with ts_ms >= end + 2000.
_FIRED = f"""
SELECT e.w_end, (SELECT arg_min(ts_ms, seq) FROM click_log c
                 WHERE {VALID_CLICK} AND c.ts_ms >= e.w_end + 2000) AS fire_ts,
                (SELECT min(seq) FROM click_log c
                 WHERE {VALID_CLICK} AND c.ts_ms >= e.w_end + 2000) AS fire_seq
FROM (SELECT DISTINCT w_end FROM ({_TRACE})) e
"""

WATERMARK_WINDOW_ACTIVITY_SQL = f"""
SELECT t.user_id, t.window_start, t.w_end AS window_end, count(*) AS cnt, f.fire_ts - 2001 AS fired_wm
FROM ({_TRACE}) t JOIN ({_FIRED}) f ON t.w_end = f.w_end
WHERE t.tier = 'on_time'
GROUP BY t.user_id, t.window_start, t.w_end, f.fire_ts
"""

COUNT_WITH_LATENESS_SQL = f"""
WITH t AS ({_TRACE}), f AS ({_FIRED}),
ot AS (SELECT url, window_start, w_end, count(*) AS n FROM t WHERE tier = 'on_time' GROUP BY ALL)
SELECT ot.url, ot.window_start, ot.w_end AS window_end, 'close' AS kind, f.fire_seq AS at_seq, ot.n AS cnt
FROM ot JOIN f ON ot.w_end = f.w_end
UNION ALL
SELECT l.url, l.window_start, l.w_end, 'late', l.seq,
       coalesce(ot.n, 0) + count(*) OVER (PARTITION BY l.url, l.window_start ORDER BY l.seq)
FROM (SELECT * FROM t WHERE tier = 'late') l
LEFT JOIN ot ON ot.url = l.url AND ot.window_start = l.window_start
"""

CORRECTED_COUNTS_SQL = f"""
SELECT url, window_start, w_end AS window_end, count(*) FILTER (WHERE tier = 'on_time') AS close_cnt,
       count(*) AS cnt, max(seq) FILTER (WHERE tier = 'late') AS last_late_seq
FROM ({_TRACE}) WHERE tier <> 'too_late' GROUP BY ALL
"""

EVENT_TIME_FOLLOWUPS_SQL = f"""
SELECT 'arrival' AS kind, user_id, ts_ms AS at_ms, seq FROM ({_TRACE})
UNION ALL
SELECT DISTINCT 'followup', user_id, wm + 5000, NULL::BIGINT FROM ({_TRACE}) WHERE wm IS NOT NULL
"""

PROCESSING_TIME_FOLLOWUPS_SQL = """
SELECT 'arrival' AS kind, user_id, epoch_us(arrival_ts) // 1000 AS at_ms, seq
FROM click_log WHERE user_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'followup', user_id, epoch_us(arrival_ts) // 1000 + 5000, NULL::BIGINT
FROM click_log WHERE user_id IS NOT NULL
"""

# Lines parsed as the feed parser does: split at commas, strip characters up
# to U+0020 from the first three fields, a signed decimal millisecond value.
PARSED_LINES_SQL = r"""
SELECT line_id, received_at, line,
       len(f) >= 3 AND regexp_full_match(m, '[+-]?[0-9]+') AND TRY_CAST(m AS BIGINT) IS NOT NULL AS ok,
       u, r, TRY_CAST(m AS BIGINT) AS ms
FROM (
  SELECT *, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
            regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r,
            regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS m
  FROM (SELECT *, string_split(line, ',') AS f FROM click_lines))
"""

PARSE_CLICK_LINES_SQL = f"""
SELECT line_id, CASE WHEN ok THEN u END AS user_id, CASE WHEN ok THEN r END AS url,
       CASE WHEN ok THEN ms END AS ts_ms, coalesce(ok, false) AS ok
FROM ({PARSED_LINES_SQL})
"""

LATE_DATA_URL_COUNTS_SQL = f"""
SELECT url, window_start, window_start + 10000 AS window_end, count(*) AS cnt,
       count(*) FILTER (WHERE tier = 'late') AS late_cnt
FROM (
  SELECT r AS url, w_end - 10000 AS window_start,
         CASE WHEN wm IS NULL OR wm < w_end - 1 THEN 'on_time'
              WHEN wm >= w_end - 1 + 60000 THEN 'too_late' ELSE 'late' END AS tier
  FROM (
    SELECT *, max(ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm,
           ms - ((ms % 10000) + 10000) % 10000 + 10000 AS w_end
    FROM ({PARSED_LINES_SQL}) WHERE ok))
WHERE tier <> 'too_late'
GROUP BY url, window_start
"""

INGEST_CLICK_LINES_SQL = f"""
SELECT DISTINCT line_id, u AS user_id, r AS url, ms AS ts_ms FROM ({PARSED_LINES_SQL}) WHERE ok
"""
