"""Per-user running metrics and keyed state over orders and clicks.

Running results follow the order the rows happened in (order time, or arrival
``seq`` for clicks) and give one row per input row.  The ``*_SQL`` constants
state the same results with plain window functions over views named like the
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.running import (
    aggregate_last,
    every_nth_average,
    running_count,
    running_extreme,
    running_extreme_by,
    running_first,
    running_sum,
)
from eventide.operators.state import (
    event_history,
    event_history_pages,
    latest_with_ttl,
    periodic_count,
)
from eventide.plans.common import VALID_CLICK, clicks
from eventide.sources.tables import read_table

ORDER_ORDER = ["ts_ms", "order_id"]
TTL_MS, PERIOD_MS = 10_000, 10_000


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_events").select("order_id", "user_id", "ts_ms",
                                                             "amount_cents")


def running_sum_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its buyer's total order amount so far."""
    res = running_sum(_orders(spark, folder), "user_id", "amount_cents", ORDER_ORDER,
                      out="running_amount")
    return res.select("order_id", "user_id", "running_amount")


def running_max_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its buyer's largest amount so far and first order time."""
    res = running_extreme(_orders(spark, folder), "user_id", "amount_cents", ORDER_ORDER, "max",
                          "max_amount", first_of=["ts_ms"])
    return res.select("order_id", "user_id", "max_amount", "first_ts_ms")


def running_min_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its buyer's smallest amount so far and first order time."""
    res = running_extreme(_orders(spark, folder), "user_id", "amount_cents", ORDER_ORDER, "min",
                          "min_amount", first_of=["ts_ms"])
    return res.select("order_id", "user_id", "min_amount", "first_ts_ms")


def running_max_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the buyer's largest order so far (earliest wins ties)."""
    res = running_extreme_by(_orders(spark, folder), "user_id", "amount_cents", ORDER_ORDER, "max",
                             carry=["order_id", "amount_cents"], prefix="best")
    return res.select("order_id", "user_id", "best_order_id",
                      F.col("best_amount_cents").alias("best_amount"))


def running_min_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the buyer's smallest order so far (earliest wins ties)."""
    res = running_extreme_by(_orders(spark, folder), "user_id", "amount_cents", ORDER_ORDER, "min",
                             carry=["order_id", "amount_cents"], prefix="least")
    return res.select("order_id", "user_id", "least_order_id",
                      F.col("least_amount_cents").alias("least_amount"))


def _user_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_log").where(F.col("user_id").isNotNull())


def running_visit_count(spark: SparkSession, folder: str) -> DataFrame:
    """For every click, how many clicks its user has made so far (by arrival)."""
    res = running_count(_user_rows(spark, folder).select("seq", "user_id"), "user_id", ["seq"])
    return res.select("seq", "user_id", "cnt")


def running_first_url(spark: SparkSession, folder: str) -> DataFrame:
    """For every click, its user's first URL beside the click's own time."""
    rows = _user_rows(spark, folder).select("seq", "user_id", "url", "ts_ms")
    res = running_first(rows, "user_id", "url", ["seq"], "first_url")
    return res.select("seq", "user_id", "first_url", "ts_ms")


def every_fifth_avg_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """At every fifth click of a user, the integer mean of all its times so far."""
    log = clicks(spark, folder, with_ts=False).select("seq", "user_id", "ts_ms")
    res = every_nth_average(log, "user_id", "ts_ms", ["seq"], 5)
    return res.select("seq", "user_id", "k", F.col("avg_ts_ms").alias("avg_ts"))


def user_event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's full click history in arrival order."""
    return event_history(_user_rows(spark, folder), "user_id")


def user_event_history_pages(spark: SparkSession, folder: str, page_rows: int = 10_000) -> DataFrame:
    """Each user's click history in arrival order, cut into pages of at most
    ``page_rows`` clicks, so even a crawler's history spreads over many rows
    and tasks."""
    return event_history_pages(_user_rows(spark, folder), "user_id", page_rows=page_rows)


def latest_event_with_ttl(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Users written to in the last 10 s before ``as_of`` and their latest click."""
    return latest_with_ttl(_user_rows(spark, folder), "user_id", TTL_MS, as_of)


def periodic_user_pv(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's cumulative clicks at 10 s deadlines armed by its own clicks."""
    log = clicks(spark, folder, with_ts=False).select("seq", "user_id", "ts_ms")
    return periodic_count(log, "user_id", PERIOD_MS)


def recent_order_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """At every second order of a buyer: total, mean and largest amount of their last ten orders."""
    amount = F.col("amount_cents")
    recent = aggregate_last(_orders(spark, folder), "user_id", ORDER_ORDER, 10, 2, {
        "total_cents": F.sum(amount), "mean_cents": F.avg(amount), "max_cents": F.max(amount)})
    return recent.select("order_id", "user_id", "k", "total_cents", "mean_cents", "max_cents")


# --- Reference SQL (DuckDB dialect) -------------------------------------------

_BY_ORDER = "PARTITION BY user_id ORDER BY ts_ms, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

RUNNING_SUM_AMOUNT_SQL = f"""
SELECT order_id, user_id, sum(amount_cents) OVER ({_BY_ORDER})::BIGINT AS running_amount
FROM order_events
"""

RUNNING_MAX_AMOUNT_SQL = f"""
SELECT order_id, user_id, max(amount_cents) OVER ({_BY_ORDER}) AS max_amount,
       first_value(ts_ms) OVER ({_BY_ORDER}) AS first_ts_ms
FROM order_events
"""

RUNNING_MIN_AMOUNT_SQL = f"""
SELECT order_id, user_id, min(amount_cents) OVER ({_BY_ORDER}) AS min_amount,
       first_value(ts_ms) OVER ({_BY_ORDER}) AS first_ts_ms
FROM order_events
"""

RUNNING_MAX_BY_AMOUNT_SQL = f"""
SELECT order_id, user_id, best.o AS best_order_id, best.a AS best_amount FROM (
  SELECT order_id, user_id,
         min({{'n': -amount_cents, 't': ts_ms, 'o': order_id, 'a': amount_cents}}) OVER ({_BY_ORDER}) AS best
  FROM order_events)
"""

RUNNING_MIN_BY_AMOUNT_SQL = f"""
SELECT order_id, user_id, best.o AS least_order_id, best.a AS least_amount FROM (
  SELECT order_id, user_id,
         min({{'n': amount_cents, 't': ts_ms, 'o': order_id, 'a': amount_cents}}) OVER ({_BY_ORDER}) AS best
  FROM order_events)
"""

RUNNING_VISIT_COUNT_SQL = """
SELECT seq, user_id, count(*) OVER (PARTITION BY user_id ORDER BY seq) AS cnt
FROM click_log WHERE user_id IS NOT NULL
"""

RUNNING_FIRST_URL_SQL = """
SELECT seq, user_id, first_value(url) OVER (PARTITION BY user_id ORDER BY seq) AS first_url, ts_ms
FROM click_log WHERE user_id IS NOT NULL
"""

EVERY_FIFTH_AVG_TIMESTAMP_SQL = f"""
SELECT seq, user_id, k, (s // k)::BIGINT AS avg_ts FROM (
  SELECT seq, user_id,
         count(*) OVER (PARTITION BY user_id ORDER BY seq) AS k,
         sum(ts_ms::HUGEINT) OVER (PARTITION BY user_id ORDER BY seq) AS s
  FROM click_log WHERE {VALID_CLICK}
) WHERE k % 5 = 0
"""

LATEST_EVENT_WITH_TTL_SQL = """
WITH u AS (SELECT * FROM click_log WHERE user_id IS NOT NULL),
a AS (SELECT max(arrival_ts) AS as_of FROM u)
SELECT user_id, max_by(seq, seq) AS seq, max_by(url, seq) AS url, max_by(ts_ms, seq) AS ts_ms
FROM u, a
WHERE arrival_ts > as_of - INTERVAL 10 SECOND AND arrival_ts <= as_of
GROUP BY user_id
"""

PERIODIC_USER_PV_SQL = f"""
WITH RECURSIVE c AS (
  SELECT user_id, ts_ms, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS i
  FROM click_log WHERE {VALID_CLICK}
),
chain(user_id, deadline) AS (
  SELECT user_id, min(ts_ms) + 10000 FROM c GROUP BY user_id
  UNION ALL
  SELECT ch.user_id, (SELECT min(c.ts_ms) FROM c WHERE c.user_id = ch.user_id AND c.ts_ms > ch.deadline) + 10000
  FROM chain ch
  WHERE EXISTS (SELECT 1 FROM c WHERE c.user_id = ch.user_id AND c.ts_ms > ch.deadline)
)
SELECT ch.user_id, ch.deadline,
       (SELECT count(*) FROM c WHERE c.user_id = ch.user_id AND c.ts_ms <= ch.deadline) AS cnt
FROM chain ch
"""

USER_EVENT_HISTORY_SQL = """
SELECT user_id, count(*) AS n,
       list({'seq': seq, 'url': url, 'ts_ms': ts_ms} ORDER BY seq) AS history
FROM click_log WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_EVENT_HISTORY_PAGES_SQL = """
SELECT user_id, (k - 1) // 10000 AS page,
       list({'seq': seq, 'url': url, 'ts_ms': ts_ms} ORDER BY seq) AS history
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS k
      FROM click_log WHERE user_id IS NOT NULL)
GROUP BY user_id, page
"""

RECENT_ORDER_AMOUNTS_SQL = """
SELECT order_id, user_id, k, total_cents, mean_cents, max_cents
FROM (SELECT order_id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, order_id) AS k,
             (sum(amount_cents) OVER recent)::BIGINT AS total_cents, avg(amount_cents) OVER recent AS mean_cents,
             max(amount_cents) OVER recent AS max_cents
      FROM order_events
      WINDOW recent AS (PARTITION BY user_id ORDER BY ts_ms, order_id ROWS 9 PRECEDING))
WHERE k % 2 = 0
"""
