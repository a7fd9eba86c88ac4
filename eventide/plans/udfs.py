"""Jobs that plug a caller's own Python logic into Spark.

Each job shows one extension point on the click data with a small, useful
function; callers substitute their own.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import udfs
from eventide.operators.carts import Visits
from eventide.operators.keyed import process_ordered
from eventide.plans.common import clicks
from eventide.sources.tables import read_table

VISIT_GAP_MS = 30 * 60_000


def canonical_page(urls: pd.Series) -> pd.Series:
    """The page a URL names: blanks stripped, lower case, query and trailing
    slash removed (``' ./Home/'`` and ``./home?x=1`` both give ``./home``)."""
    s = urls.str.strip().str.lower().str.split("?", n=1).str[0]
    return s.where(~s.str.endswith("/", na=False) | (s.str.len() <= 2), s.str.rstrip("/"))


def apply_scalar(spark: SparkSession, folder: str) -> DataFrame:
    """Every click with the canonical page of its URL (a per-row function)."""
    log = read_table(spark, folder, "click_log").select("seq", "url")
    return udfs.apply_scalar(log, canonical_page, ["url"], "string", "page")


_SEGMENT = re.compile(r"[^/?]+")


def url_segments(url: str | None):
    """The path segments of a URL with their positions, one output row each."""
    if url is not None:
        yield from enumerate(_SEGMENT.findall(url.split("?", 1)[0]))


def apply_table_function(spark: SparkSession, folder: str) -> DataFrame:
    """Every click expanded to one row per path segment of its URL."""
    log = read_table(spark, folder, "click_log").select("seq", "url")
    return udfs.apply_table_function(log, url_segments, "pos int, segment string", ["url"], keep=["seq"])


def _open_task(index: int) -> dict:
    return {"task": index, "rows": 0}


def _event_times(state: dict, pdf: pd.DataFrame) -> pd.DataFrame:
    state["rows"] += len(pdf)
    return pdf[["seq", "ts_ms"]]


def _close_task(state: dict, index: int) -> None:
    state["closed"] = True


def map_with_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Every click mapped to its event time, with per-task setup and teardown."""
    log = read_table(spark, folder, "click_log").select("seq", "ts_ms")
    return udfs.map_with_lifecycle(log, _open_task, _event_times, _close_task,
                                   "seq bigint, ts_ms bigint")


def aggregate_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL and sliding window of 10 s every 5 s: views, distinct users and
    the first and last event time (incremental aggregates)."""
    log = clicks(spark, folder)
    return udfs.aggregate_window(
        log, ["url"], 10_000, 5_000,
        [F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users"),
         F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms")],
    )


class Rhythm:
    """How evenly clicks are spread: their number, mean time and standard deviation.

    States hold count, mean and summed squared distance from the mean, which merge without the
    loss of digits that sums of squares would have.
    """

    state = "views bigint, mean double, apart double"
    result = "views bigint, mean_ms double, spread_ms double"

    def start(self, rows: pd.DataFrame) -> pd.DataFrame:
        since = (rows["ts_ms"] - rows["window_start"]).astype("float64")
        return pd.DataFrame({"views": 1, "mean": since, "apart": 0.0}, index=rows.index)

    def merge(self, states) -> pd.DataFrame:
        rows = states.obj
        views = states["views"].sum()
        mean = (rows["mean"] * rows["views"]).groupby(states.ngroup()).sum() / views
        off = rows["mean"] - mean.reindex(states.ngroup()).to_numpy()
        apart = (rows["apart"] + rows["views"] * off**2).groupby(states.ngroup()).sum()
        return pd.DataFrame({"views": views, "mean": mean, "apart": apart})

    def finish(self, states: pd.DataFrame) -> pd.DataFrame:
        spread = (states["apart"] / states["views"]) ** 0.5
        return pd.DataFrame({"views": states["views"], "mean_ms": states["mean"], "spread_ms": spread})


def window_click_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL and sliding window of 10 s every 5 s, how evenly its clicks are spread.

    ``mean_ms`` counts from the start of the window.  A busy URL's clicks are merged where they are read.
    """
    log = clicks(spark, folder).select("url", "ts", "ts_ms")
    return udfs.accumulate_window(log, ["url"], 10_000, 5_000, Rhythm())


def _window_visitors(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({
        "window_start": [int(pdf["window_start"].iloc[0])],
        "window_end": [int(pdf["window_end"].iloc[0])],
        "pv": [len(pdf)],
        "uv": [int(pdf["user_id"].nunique())],
    })


def process_window(spark: SparkSession, folder: str) -> DataFrame:
    """Views and distinct users per tumbling 10 s window, computed by a
    function that sees all rows of the window and its bounds."""
    log = clicks(spark, folder).select("user_id", "ts")
    return udfs.process_window(log, [], 10_000, None, _window_visitors,
                               "window_start bigint, window_end bigint, pv bigint, uv bigint")


def process_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of each user over clicks and orders together, by a function that keeps the open visit
    as its state and reports it from a timer, once 30 minutes pass without either."""
    c = clicks(spark, folder, with_ts=False).select("user_id", "ts_ms", F.lit(0).alias("is_order"))
    o = read_table(spark, folder, "order_events").select("user_id", "ts_ms", F.lit(1).alias("is_order"))
    return process_ordered(c.union(o), ["user_id"], ["ts_ms", "is_order"], Visits(VISIT_GAP_MS))


APPLY_TABLE_FUNCTION_SQL = """
SELECT seq, (pos - 1)::INTEGER AS pos, segment FROM (
  SELECT seq, unnest(s) AS segment, unnest(range(1, len(s) + 1)) AS pos
  FROM (SELECT seq, regexp_extract_all(split_part(url, '?', 1), '[^/?]+') AS s
        FROM click_log WHERE url IS NOT NULL))
"""

PROCESS_WINDOW_SQL = """
SELECT ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start,
       ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM click_log WHERE user_id IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
"""

PROCESS_KEYED_SQL = """
SELECT user_id, min(ts_ms) AS started_ms, max(ts_ms) AS last_ms,
       count(*) FILTER (NOT is_order) AS clicks, count(*) FILTER (is_order) AS orders
FROM (SELECT *, sum(CASE WHEN ts_ms - before <= 1800000 THEN 0 ELSE 1 END) OVER (
                  PARTITION BY user_id ORDER BY ts_ms, is_order ROWS UNBOUNDED PRECEDING) AS visit
      FROM (SELECT *, lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, is_order) AS before
            FROM (SELECT user_id, ts_ms, false AS is_order FROM click_log
                  WHERE user_id IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
                  UNION ALL SELECT user_id, ts_ms, true FROM order_events)))
GROUP BY user_id, visit
"""

WINDOW_CLICK_RHYTHM_SQL = """
SELECT url, s AS window_start, s + 10000 AS window_end, count(*) AS views, avg(ts_ms - s) AS mean_ms,
       stddev_pop(ts_ms - s) AS spread_ms
FROM (SELECT url, ts_ms, unnest([b, b - 5000]) AS s
      FROM (SELECT url, ts_ms, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS b FROM click_log
            WHERE user_id IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL)) GROUP BY ALL
"""
