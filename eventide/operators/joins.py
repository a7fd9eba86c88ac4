"""Stream-style joins written as DataFrame joins.

* window join: equal key and equal tumbling window;
* interval join: equal key and the right time within ``[l + lower, l + upper]``;
* history join: plain equi-join over all rows;
* reconciliation: full outer interval join reporting unmatched rows;
* pattern matching: previous action per user against the rule in force.

Interval conditions are never evaluated per key alone: both sides also join on
a time bucket of the interval's width, so a hot key (a crawler) meets only the
rows of neighbouring buckets instead of its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_to
from eventide.operators.running import previous_value


def window_join(left: DataFrame, right: DataFrame, key: str, size_ms: int,
                left_ts: str = "ts_ms", right_ts: str = "ts_ms") -> DataFrame:
    """Every left/right pair with the same key in the same tumbling window.

    Both sides must have distinct column names apart from ``key``; the result
    carries ``window_start``.
    """
    lw = left.withColumn("window_start", floor_to(left_ts, size_ms))
    rw = right.withColumn("window_start", floor_to(right_ts, size_ms))
    return lw.join(rw, [key, "window_start"], "inner")


def interval_join(left: DataFrame, right: DataFrame, key: str, lower_ms: int, upper_ms: int,
                  left_ts: str, right_ts: str) -> DataFrame:
    """Pairs with equal ``key`` and ``right_ts`` in ``[left_ts + lower, left_ts + upper]``.

    The right side is bucketed by ``floor(right_ts / width)`` with
    ``width = upper - lower + 1``; each left row is expanded to the (at most
    two) buckets its range touches.  Each right row sits in one bucket and the
    left row's buckets are distinct, so every pair appears once.  Column names
    of the two sides must differ apart from ``key``.
    """
    width = upper_ms - lower_ms + 1
    lo = F.col(left_ts) + F.lit(lower_ms)
    hi = F.col(left_ts) + F.lit(upper_ms)
    buckets = F.sequence(floor_to(lo, width), floor_to(hi, width), F.lit(width).cast("long"))
    lx = left.withColumn("__bucket", F.explode(buckets))
    rx = right.withColumn("__bucket", floor_to(right_ts, width))
    cond = (
        (lx[key] == rx[key])
        & (lx["__bucket"] == rx["__bucket"])
        & rx[right_ts].between(lx[left_ts] + lower_ms, lx[left_ts] + upper_ms)
    )
    joined = lx.join(rx, cond)
    return joined.select(
        lx[key].alias(key),
        *[lx[c] for c in left.columns if c != key],
        *[rx[c] for c in right.columns if c != key],
    )


def history_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join over all rows on both sides, each pair once."""
    return left.join(right, key, "inner")


def reconcile(left: DataFrame, right: DataFrame, key: str, tolerance_ms: int,
              left_ts: str = "left_ts_ms", right_ts: str = "right_ts_ms",
              matched: str = "matched", missing_left: str = "missing_left",
              missing_right: str = "missing_right") -> DataFrame:
    """Match two record sets on ``key`` within ``tolerance_ms`` (inclusive).

    Returns one row per matching pair with status ``matched``, one per left
    row without a partner (``missing_right``) and one per right row without a
    partner (``missing_left``); the missing side's time is null.  A sort-merge
    full outer join with the time condition does this in one shuffle.
    """
    l = left.select(F.col(key).alias("__lk"), F.col(left_ts).alias(left_ts))
    r = right.select(F.col(key).alias("__rk"), F.col(right_ts).alias(right_ts))
    cond = (l["__lk"] == r["__rk"]) & (F.abs(l[left_ts] - r[right_ts]) <= tolerance_ms)
    joined = l.join(r, cond, "full_outer")
    status = (
        F.when(l["__lk"].isNotNull() & r["__rk"].isNotNull(), F.lit(matched))
        .when(l["__lk"].isNotNull(), F.lit(missing_right))
        .otherwise(F.lit(missing_left))
    )
    return joined.select(
        F.coalesce(l["__lk"], r["__rk"]).alias(key), status.alias("status"),
        l[left_ts], r[right_ts],
    )


def rules_in_force(rules: DataFrame, active_from: str = "active_from") -> DataFrame:
    """Give each rule its validity ``[from_ms, until_ms)``, until the next rule.

    The rule table is small by nature (a handful of operator-maintained rows),
    so the single ordered window over it is cheap.
    """
    w = Window.orderBy(F.col(active_from))
    from_ms = F.unix_millis(F.col(active_from))
    return rules.select(
        "*",
        from_ms.alias("from_ms"),
        F.lead(from_ms).over(w).alias("until_ms"),
    )


def match_pattern(actions: DataFrame, rules: DataFrame, key: str = "user_id",
                  action: str = "action", order: str = "seq", ts_ms: str = "ts_ms",
                  hot_rows: int | None = None) -> DataFrame:
    """Rows whose previous action (same key, just before in ``order``) and own
    action equal ``action1`` and ``action2`` of the rule in force at ``ts_ms``.

    The previous action comes from the skew-safe running aggregate; the rule
    table is broadcast and joined on both actions, with the validity range as
    a condition.
    """
    with_prev = previous_value(actions, key, action, [order], "__prev", hot_rows=hot_rows)
    ranged = F.broadcast(rules_in_force(rules))
    cond = (
        (with_prev["__prev"] == ranged["action1"])
        & (with_prev[action] == ranged["action2"])
        & (with_prev[ts_ms] >= ranged["from_ms"])
        & (ranged["until_ms"].isNull() | (with_prev[ts_ms] < ranged["until_ms"]))
    )
    return with_prev.join(ranged, cond, "inner").drop("__prev", "from_ms", "until_ms")
