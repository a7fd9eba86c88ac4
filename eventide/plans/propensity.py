"""How likely each visitor is to order soon, learned from earlier clicks and orders."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import DAY_MS
from eventide.plans.common import clicks
from eventide.session import materialize
from eventide.sources.tables import read_table

HORIZON_MS, HISTORY_MS = 2 * DAY_MS, 14 * DAY_MS
# pages that tell how close a visitor is to buying
PAGES = {"products": "./prod?", "carts": "./cart", "confirmed": "./order/confirm"}


def visitor_profiles(clicked: DataFrame, ordered: DataFrame, at: int, history_ms: int) -> DataFrame:
    """One row per visitor seen before ``at``: recent clicks, pages and orders, each on a log scale.

    Only the last ``history_ms`` before ``at`` count, so that profiles taken at different times compare.
    """
    recent = F.col("ts_ms") >= at - history_ms
    days = F.floor((at - F.col("ts_ms") - 1) / DAY_MS)

    def log_count(rows: Column) -> Column:
        return F.log1p(F.count_if(recent & rows).cast("double"))

    seen = clicked.where(F.col("ts_ms") < at).groupBy("user_id").agg(
        log_count(F.lit(True)).alias("clicks"), log_count(days == 0).alias("last_day"),
        *[log_count(F.col("url").startswith(page)).alias(name) for name, page in PAGES.items()])
    bought = ordered.where(F.col("ts_ms") < at).groupBy("user_id").agg(log_count(F.lit(True)).alias("orders"))
    return seen.join(bought, "user_id", "left").fillna(0.0, ["orders"])


def shared_history(clicked: DataFrame, at: int, longest_ms: int = HISTORY_MS) -> int:
    """How far back from ``at`` the log is filled, ``longest_ms`` at most.

    The log begins where a hundredth of its clicks before ``at`` lie behind: a few clicks often
    carry much older times.
    """
    begin = clicked.where(F.col("ts_ms") < at).agg(F.percentile_approx("ts_ms", 0.01)).first()[0]
    return longest_ms if begin is None else min(longest_ms, at - begin)


def score_visitors(clicked: DataFrame, ordered: DataFrame, cutoff: int, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """``user_id`` and ``score``, the probability of an order within ``horizon_ms`` after ``cutoff``.

    A logistic regression learns from profiles taken one horizon earlier, whose outcome was known
    at ``cutoff``.  If nobody ordered in that time, all scores are 0.
    """
    earlier = cutoff - horizon_ms
    history_ms = shared_history(clicked, earlier)
    buyers = ordered.where(F.col("ts_ms").between(earlier, cutoff - 1)).select("user_id").distinct()
    known = visitor_profiles(clicked, ordered, earlier, history_ms).join(buyers.withColumn("label", F.lit(1.0)), "user_id", "left")
    known = materialize(known.fillna(0.0, ["label"]), "known-visitors")  # the fit reads it many times
    now = visitor_profiles(clicked, ordered, cutoff, history_ms)
    if known.where("label = 1").isEmpty():
        return now.select("user_id", F.lit(0.0).alias("score"))
    features = VectorAssembler(inputCols=["clicks", "last_day", *PAGES, "orders"], outputCol="features")
    model = LogisticRegression(regParam=1e-3).fit(features.transform(known))
    chance = vector_to_array("probability")[1].alias("score")
    return model.transform(features.transform(now)).select("user_id", chance)


def purchase_propensity(spark: SparkSession, folder: str, cutoff: int = 1_709_942_400_000) -> DataFrame:
    """Each visitor's probability of ordering in the two days after ``cutoff`` (epoch ms)."""
    return score_visitors(clicks(spark, folder, with_ts=False), read_table(spark, folder, "order_events"), cutoff)
