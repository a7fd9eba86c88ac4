"""Row-level jobs on the click feed: loading, projecting, filtering, routing,
rendering and parsing clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import event_record
from eventide.functions.time import ms_to_ts
from eventide.operators.transforms import (
    expand_by_rule as expand_rows,
)
from eventide.operators.transforms import (
    filter_contains,
    filter_equals,
    project,
    route_by_value,
    union_mapped,
    write_routes,
)
from eventide.plans.common import is_valid_click
from eventide.plans.lateness import parsed_lines
from eventide.sources.tables import read_table

# Users the demo routing and expansion jobs single out.
FIRST_USER = "usr_0f5e2c9a71"
SECOND_USER = "usr_fa2171f62d"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_log")


def load_clicks(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Stored clicks with the event time as a timestamp; rows missing the user,
    URL or time are set aside (written to ``quarantine_path``, which must not
    exist yet, when given)."""
    log = _log(spark, folder)
    if quarantine_path:
        log.where(~is_valid_click()).write.mode("errorifexists").parquet(quarantine_path)
    return log.where(is_valid_click()).select("seq", "user_id", "url", ms_to_ts("ts_ms").alias("ts"))


def project_click_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each click reduced to its user and event time."""
    return project(_log(spark, folder), "seq", "user_id", "ts_ms")


def filter_user(spark: SparkSession, folder: str, user: str = FIRST_USER) -> DataFrame:
    """The clicks of one user, compared exactly."""
    return filter_equals(_log(spark, folder), "user_id", user).select("seq", "user_id", "url", "ts_ms")


def filter_url_contains(spark: SparkSession, folder: str, text: str = "ph") -> DataFrame:
    """The clicks whose URL contains ``text`` literally."""
    return filter_contains(_log(spark, folder), "url", text).select("seq", "user_id", "url", "ts_ms")


def expand_by_rule(spark: SparkSession, folder: str, first_user: str = FIRST_USER,
                   second_user: str = SECOND_USER) -> DataFrame:
    """The first user's clicks give their user id; the second user's give the
    user id and the URL; other clicks give nothing."""
    rules = [(first_user, ["user_id"]), (second_user, ["user_id", "url"])]
    return expand_rows(_log(spark, folder), "user_id", rules, keep=("seq",))


def split_by_user(spark: SparkSession, folder: str, first_user: str = FIRST_USER,
                  second_user: str = SECOND_USER, path: str | None = None) -> DataFrame:
    """Route each click to ``first``, ``second`` or ``other``; with ``path``,
    each route is also written to its own folder."""
    routed = route_by_value(_log(spark, folder), "user_id",
                            [(first_user, "first"), (second_user, "second")], "other")
    if path:
        write_routes(routed, path)
    return routed.select("seq", "route")


def format_click_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each click rendered as ``Event(user,url,millis)``."""
    log = _log(spark, folder)
    return log.select("seq", event_record("user_id", "url", "ts_ms").alias("record"))


def union_mapped_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and user actions in one shape, duplicates kept."""
    actions = read_table(spark, folder, "user_actions")
    shape = ["seq", "user_id", "detail", "ts_ms"]
    return union_mapped(
        _log(spark, folder), actions,
        [F.lit("click").alias("source"), "seq", "user_id", F.col("url").alias("detail"), "ts_ms"],
        [F.lit("action").alias("source"), "seq", "user_id", F.col("action").alias("detail"), "ts_ms"],
    ).select("source", *shape)


def assign_event_time(spark: SparkSession, folder: str, delay_ms: int = 0) -> DataFrame:
    """Clicks with an event-time timestamp.  On a table no row is late, so the
    delay (0 or 2 s) only matters when the same code runs on a stream, where it
    becomes the watermark delay."""
    log = _log(spark, folder).where(F.col("ts_ms").isNotNull())
    res = log.select("seq", "user_id", "url", ms_to_ts("ts_ms").alias("event_ts"))
    if res.isStreaming:
        res = res.withWatermark("event_ts", f"{int(delay_ms)} milliseconds")
    return res


def parse_click_lines(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Raw ``user,url,millis`` lines as typed clicks; ``ok`` marks parsed lines.

    With ``on_error="fail"`` a malformed line stops the job (raising on the
    first bad line) instead of being tagged.
    """
    parsed = parsed_lines(spark, folder).select("line_id", "user_id", "url", "ts_ms", "ok")
    if on_error == "fail":
        parsed = parsed.withColumn(
            "ok", F.when(F.col("ok"), F.col("ok")).otherwise(
                F.raise_error(F.concat(F.lit("malformed click line "), F.col("line_id").cast("string"))))
        )
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
    return parsed


def topic_click_reader(spark: SparkSession, folder: str) -> DataFrame:
    """The click line feed as text messages (stands in for a topic's values)."""
    return read_table(spark, folder, "click_lines").select("line_id", F.col("line").alias("value"))


# --- Reference SQL (DuckDB dialect) -------------------------------------------

LOAD_CLICKS_SQL = """
SELECT seq, user_id, url, make_timestamp(ts_ms * 1000) AS ts FROM click_log
WHERE user_id IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
"""

PROJECT_CLICK_FIELDS_SQL = "SELECT seq, user_id, ts_ms FROM click_log"

FILTER_USER_SQL = f"SELECT seq, user_id, url, ts_ms FROM click_log WHERE user_id = '{FIRST_USER}'"

FILTER_URL_CONTAINS_SQL = "SELECT seq, user_id, url, ts_ms FROM click_log WHERE contains(url, 'ph')"

EXPAND_BY_RULE_SQL = f"""
SELECT seq, 0 AS pos, user_id AS value FROM click_log WHERE user_id IN ('{FIRST_USER}', '{SECOND_USER}')
UNION ALL
SELECT seq, 1 AS pos, url AS value FROM click_log WHERE user_id = '{SECOND_USER}'
"""

SPLIT_BY_USER_SQL = f"""
SELECT seq, CASE WHEN user_id = '{FIRST_USER}' THEN 'first'
                 WHEN user_id = '{SECOND_USER}' THEN 'second' ELSE 'other' END AS route
FROM click_log
"""

FORMAT_CLICK_RECORDS_SQL = """
SELECT seq, 'Event(' || coalesce(user_id, 'null') || ',' || coalesce(url, 'null') || ','
            || coalesce(ts_ms::VARCHAR, 'null') || ')' AS record
FROM click_log
"""

UNION_MAPPED_EVENTS_SQL = """
SELECT 'click' AS source, seq, user_id, url AS detail, ts_ms FROM click_log
UNION ALL
SELECT 'action', seq, user_id, action, ts_ms FROM user_actions
"""

ASSIGN_EVENT_TIME_SQL = """
SELECT seq, user_id, url, make_timestamp(ts_ms * 1000) AS event_ts FROM click_log WHERE ts_ms IS NOT NULL
"""

TOPIC_CLICK_READER_SQL = "SELECT line_id, line AS value FROM click_lines"
