"""Joins between clicks, orders and payment records.

* orders with nearby clicks (interval join) and same-window clicks;
* app and provider payments over all history;
* reconciliation of the two payment feeds within a tolerance;
* action-pair pattern detection against time-versioned rules;
* per-order click attribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import HOUR_MS, floor_to
from eventide.operators.joins import history_join, interval_join, match_pattern, reconcile, window_join
from eventide.plans.common import VALID_CLICK
from eventide.sources.tables import read_table

BEFORE_MS, AFTER_MS = -5_000, 10_000
JOIN_WINDOW_MS = 5_000
TOLERANCE_MS = 5_000


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_events").select(
        "order_id", "user_id", F.col("ts_ms").alias("order_ts_ms")
    )


def _timed_clicks(spark: SparkSession, folder: str) -> DataFrame:
    log = read_table(spark, folder, "click_log").where(
        F.col("user_id").isNotNull() & F.col("ts_ms").isNotNull()
    )
    return log.select("user_id", F.col("seq").alias("click_seq"), "url",
                      F.col("ts_ms").alias("click_ts_ms"))


def interval_join_orders_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Each order paired with its buyer's clicks from 5 s before to 10 s after."""
    pairs = interval_join(_orders(spark, folder), _timed_clicks(spark, folder), "user_id",
                          BEFORE_MS, AFTER_MS, "order_ts_ms", "click_ts_ms")
    return pairs.select("order_id", "user_id", "order_ts_ms", "click_seq", "url", "click_ts_ms")


def window_join_clicks_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every click and order of one user inside the same 5 s tumbling window."""
    pairs = window_join(_timed_clicks(spark, folder), _orders(spark, folder), "user_id",
                        JOIN_WINDOW_MS, left_ts="click_ts_ms", right_ts="order_ts_ms")
    return pairs.select("window_start", "user_id", "click_seq", "order_id")


def _app(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_payments").select(
        "order_id", "channel", F.col("ts_ms").alias("app_ts_ms"))


def _provider(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "provider_payments").select(
        "order_id", "provider", "status", F.col("ts_ms").alias("provider_ts_ms"))


def history_join_payments(spark: SparkSession, folder: str) -> DataFrame:
    """App and provider payment rows of the same order, every pair once."""
    pairs = history_join(_app(spark, folder), _provider(spark, folder), "order_id")
    return pairs.select("order_id", "channel", "app_ts_ms", "provider", "status", "provider_ts_ms")


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of app and provider rows within 5 s, and every unmatched row."""
    return reconcile(_app(spark, folder), _provider(spark, folder), "order_id", TOLERANCE_MS,
                     left_ts="app_ts_ms", right_ts="provider_ts_ms")


def reconciliation_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation rows per UTC hour and status."""
    rec = payment_reconciliation(spark, folder)
    hour = floor_to(F.coalesce(F.col("app_ts_ms"), F.col("provider_ts_ms")), HOUR_MS)
    return rec.groupBy(hour.alias("hour_start"), "status").agg(F.count(F.lit(1)).alias("cnt"))


def action_pattern_match(spark: SparkSession, folder: str) -> DataFrame:
    """User actions whose previous action and own action form the rule in force."""
    actions = read_table(spark, folder, "user_actions").select("seq", "user_id", "action", "ts_ms")
    rules = read_table(spark, folder, "action_rules")
    hits = match_pattern(actions, rules)
    return hits.select("user_id", "seq", "rule_id", "action1", "action2")


def order_click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: the buyer's clicks near it and the last page viewed before it."""
    orders = _orders(spark, folder)
    near = _timed_clicks(spark, folder).where(F.col("url").isNotNull())
    pairs = interval_join(orders.select("order_id", "user_id", "order_ts_ms"), near, "user_id",
                          BEFORE_MS, AFTER_MS, "order_ts_ms", "click_ts_ms")
    last = F.when(F.col("click_ts_ms") <= F.col("order_ts_ms"),
                  F.struct("click_ts_ms", "click_seq", "url"))
    per_order = pairs.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("near_clicks"), F.max(last).alias("__last")
    )
    return orders.join(per_order, "order_id", "left").select(
        "order_id", "user_id",
        F.coalesce(F.col("near_clicks"), F.lit(0)).cast("long").alias("near_clicks"),
        F.col("__last.url").alias("last_url"),
    )


def hourly_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour: distinct visitors (users with a valid click), distinct
    buyers, orders, and orders per visitor (null in hours without visitors).

    Each side is counted in two aggregation levels (per hour and user, then
    per hour), so busy users are combined map-side; the two small per-hour
    tables are then joined.
    """
    log = read_table(spark, folder, "click_log").where(
        F.col("user_id").isNotNull() & F.col("url").isNotNull() & F.col("ts_ms").isNotNull())
    visits = log.groupBy(floor_to("ts_ms", HOUR_MS).alias("hour_start"), "user_id").agg(
        F.count(F.lit(1)).alias("clicks")).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("visitors"))
    orders = read_table(spark, folder, "order_events")
    buys = orders.groupBy(floor_to("ts_ms", HOUR_MS).alias("hour_start"), "user_id").agg(
        F.count(F.lit(1)).alias("n")).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("n").alias("orders"))
    both = visits.join(buys, "hour_start", "full_outer")
    visitors = F.coalesce(F.col("visitors"), F.lit(0)).cast("long")
    n_orders = F.coalesce(F.col("orders"), F.lit(0)).cast("long")
    return both.select(
        "hour_start", visitors.alias("visitors"),
        F.coalesce(F.col("buyers"), F.lit(0)).cast("long").alias("buyers"), n_orders.alias("orders"),
        F.when(visitors > 0, n_orders.cast("double") / visitors.cast("double")).alias("orders_per_visitor"),
    )


# --- Reference SQL (DuckDB dialect) -------------------------------------------

INTERVAL_JOIN_ORDERS_CLICKS_SQL = """
SELECT o.order_id, o.user_id, o.ts_ms AS order_ts_ms, c.seq AS click_seq, c.url, c.ts_ms AS click_ts_ms
FROM order_events o JOIN click_log c
  ON c.user_id = o.user_id AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
"""

WINDOW_JOIN_CLICKS_ORDERS_SQL = """
SELECT c.ts_ms - ((c.ts_ms % 5000) + 5000) % 5000 AS window_start, c.user_id, c.seq AS click_seq, o.order_id
FROM click_log c JOIN order_events o
  ON c.user_id = o.user_id
 AND c.ts_ms - ((c.ts_ms % 5000) + 5000) % 5000 = o.ts_ms - ((o.ts_ms % 5000) + 5000) % 5000
"""

HISTORY_JOIN_PAYMENTS_SQL = """
SELECT a.order_id, a.channel, a.ts_ms AS app_ts_ms, p.provider, p.status, p.ts_ms AS provider_ts_ms
FROM app_payments a JOIN provider_payments p ON a.order_id = p.order_id
"""

PAYMENT_RECONCILIATION_SQL = """
SELECT coalesce(a.order_id, p.order_id) AS order_id,
       CASE WHEN a.order_id IS NOT NULL AND p.order_id IS NOT NULL THEN 'matched'
            WHEN a.order_id IS NOT NULL THEN 'missing_right' ELSE 'missing_left' END AS status,
       a.ts_ms AS app_ts_ms, p.ts_ms AS provider_ts_ms
FROM app_payments a FULL OUTER JOIN provider_payments p
  ON a.order_id = p.order_id AND abs(a.ts_ms - p.ts_ms) <= 5000
"""

RECONCILIATION_HOURLY_SUMMARY_SQL = f"""
SELECT t - ((t % 3600000) + 3600000) % 3600000 AS hour_start, status, count(*) AS cnt
FROM (SELECT coalesce(app_ts_ms, provider_ts_ms) AS t, status FROM ({PAYMENT_RECONCILIATION_SQL}))
GROUP BY ALL
"""

ACTION_PATTERN_MATCH_SQL = """
WITH a AS (
  SELECT *, lag(action) OVER (PARTITION BY user_id ORDER BY seq) AS prev FROM user_actions
),
r AS (
  SELECT *, epoch_us(active_from) // 1000 AS from_ms,
         lead(epoch_us(active_from) // 1000) OVER (ORDER BY active_from) AS until_ms
  FROM action_rules
)
SELECT a.user_id, a.seq, r.rule_id, r.action1, r.action2
FROM a JOIN r ON a.ts_ms >= r.from_ms AND (r.until_ms IS NULL OR a.ts_ms < r.until_ms)
WHERE a.prev = r.action1 AND a.action = r.action2
"""

ORDER_CLICK_ATTRIBUTION_SQL = f"""
SELECT o.order_id, o.user_id, count(c.seq) AS near_clicks,
       arg_max(c.url, (c.ts_ms, c.seq)) FILTER (WHERE c.ts_ms <= o.ts_ms) AS last_url
FROM order_events o LEFT JOIN (SELECT * FROM click_log WHERE {VALID_CLICK}) c
  ON c.user_id = o.user_id AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
GROUP BY o.order_id, o.user_id
"""

HOURLY_CONVERSION_SQL = f"""
WITH v AS (
  SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS hour_start, count(DISTINCT user_id) AS visitors
  FROM click_log WHERE {VALID_CLICK} GROUP BY 1),
o AS (
  SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS hour_start,
         count(DISTINCT user_id) AS buyers, count(*) AS orders
  FROM order_events GROUP BY 1)
SELECT coalesce(v.hour_start, o.hour_start) AS hour_start, coalesce(visitors, 0) AS visitors,
       coalesce(buyers, 0) AS buyers, coalesce(orders, 0) AS orders,
       CASE WHEN coalesce(visitors, 0) > 0 THEN coalesce(orders, 0)::DOUBLE / visitors END AS orders_per_visitor
FROM v FULL OUTER JOIN o ON v.hour_start = o.hour_start
"""
