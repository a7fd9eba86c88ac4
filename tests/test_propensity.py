"""Order predictions rank buyers first, match their share and ignore all that comes after the cutoff."""

from pyspark.sql import functions as F

from eventide.functions.time import DAY_MS
from eventide.plans.common import clicks
from eventide.plans.propensity import HORIZON_MS, purchase_propensity, score_visitors
from eventide.sources.tables import read_table

CUTOFF = 1_709_942_400_000
CLICK, ORDER = "user_id string, url string, ts_ms long", "order_id string, user_id string, ts_ms long"


def test_buyers_score_higher_and_the_mean_fits(spark, sf001):
    orders = read_table(spark, sf001, "order_events")
    buyers = {r[0] for r in orders.where(F.col("ts_ms").between(CUTOFF, CUTOFF + HORIZON_MS - 1)).select("user_id").collect()}
    scores = {r["user_id"]: r["score"] for r in purchase_propensity(spark, sf001).collect()}
    seen = clicks(spark, sf001, with_ts=False).where(F.col("ts_ms") < CUTOFF).select("user_id").distinct()
    assert scores.keys() == {r[0] for r in seen.collect()}
    bought = [s for u, s in scores.items() if u in buyers]
    others = [s for u, s in scores.items() if u not in buyers]
    ahead = sum((b > o) + (b == o) / 2 for b in bought for o in others)
    assert ahead >= 0.7 * len(bought) * len(others)
    share = len(bought) / len(scores)
    assert abs(sum(scores.values()) / len(scores) - share) <= 0.2 * share


def made_up_shop(spark):
    """Ten visitors over ten days, of whom every second one clicks more and orders daily."""
    clicked = [(f"u{u}", "./prod?id=1", d * DAY_MS + 60_000 * i) for u in range(10) for d in range(10)
               for i in range(1 + 5 * (u % 2))]
    ordered = [(f"{u}-{d}", f"u{u}", d * DAY_MS + 1) for u in range(1, 10, 2) for d in range(10)]
    return spark.createDataFrame(clicked, CLICK), spark.createDataFrame(ordered, ORDER)


def test_later_rows_change_no_score(spark):
    clicked, ordered = made_up_shop(spark)
    cutoff = 7 * DAY_MS
    whole = score_visitors(clicked, ordered, cutoff).collect()
    cut = score_visitors(clicked.where(F.col("ts_ms") < cutoff), ordered.where(F.col("ts_ms") < cutoff), cutoff).collect()
    rounded = [sorted((r["user_id"], round(r["score"], 9)) for r in rows) for rows in (whole, cut)]
    assert rounded[0] == rounded[1]
    assert all((score > 0.5) == (int(user[1]) % 2 == 1) for user, score in rounded[0])


def test_without_earlier_orders_or_clicks(spark):
    clicked, ordered = made_up_shop(spark)
    assert {r["score"] for r in score_visitors(clicked, ordered.limit(0), 7 * DAY_MS).collect()} == {0.0}
    assert score_visitors(clicked.limit(0), ordered, 7 * DAY_MS).collect() == []
