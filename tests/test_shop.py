"""Daily shop reports agree with SQL and with small cases made up for the tests."""

import pytest

from eventide.plans import shop
from eventide.sources.tables import SCHEMAS
from tests.oracle import assert_same

CASES = [
    (shop.page_transitions, shop.PAGE_TRANSITIONS_SQL),
    (shop.visitor_retention_daily, shop.VISITOR_RETENTION_DAILY_SQL),
    (shop.action_funnel_daily, shop.ACTION_FUNNEL_DAILY_SQL),
    (shop.provider_revenue_daily, shop.PROVIDER_REVENUE_DAILY_SQL),
    (shop.order_journeys, shop.ORDER_JOURNEYS_SQL),
    (shop.search_terms_daily, shop.SEARCH_TERMS_DAILY_SQL),
    (shop.visitor_directory, shop.VISITOR_DIRECTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert assert_same(job(spark, path), path, sql) > 0


def _store(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_transitions_cross_stretches_and_end_with_the_session(spark, tmp_path):
    times = [("a", 590_000), ("b", 600_000), ("a", 610_001), ("a", 610_002), ("a", 610_002)]
    _store(spark, tmp_path, "click_log", [(i, "u", url, ts, None) for i, (url, ts) in enumerate(times)])
    got = shop.page_transitions(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [("a", "a", 1, 1), ("a", "b", 1, 1)]


def test_payment_before_the_cart_is_no_purchase(spark, tmp_path):
    steps = {"u": ["cart", "view", "pay", "cart"], "v": ["view", "cart", "cart", "pay"], "w": ["pay", "view"], "x": ["cart"]}
    rows = [(10 * i + n, user, action, n) for i, (user, actions) in enumerate(steps.items()) for n, action in enumerate(actions)]
    _store(spark, tmp_path, "user_actions", rows)
    assert [tuple(r) for r in shop.action_funnel_daily(spark, str(tmp_path)).collect()] == [(0, 3, 2, 1)]


def test_clicks_lead_to_the_next_order(spark, tmp_path):
    clicked = [("a", 10), ("b", 0), ("a", 11), ("a", 11), ("c", 21)]
    _store(spark, tmp_path, "click_log", [(i, "u", url, ts, None) for i, (url, ts) in enumerate(clicked)])
    _store(spark, tmp_path, "order_events", [("o2", "u", 10, 5), ("o1", "u", 10, 5), ("o3", "u", 20, 5), ("o4", "v", 1, 5)])
    for hot in ("1000", "2"):  # the second time, the buyer's rows are split
        spark.conf.set("eventide.hotKeyRows", hot)
        try:
            got = sorted(tuple(r) for r in shop.order_journeys(spark, str(tmp_path)).collect())
        finally:
            spark.conf.unset("eventide.hotKeyRows")
        assert got == [("o1", "u", 1, 2, 2, "b", 10), ("o2", "u", 2, 0, 0, None, None),
                       ("o3", "u", 3, 1, 1, "a", 9), ("o4", "v", 1, 0, 0, None, None)]


def test_searches_lead_to_products_across_stretches(spark, tmp_path):
    clicked = [("./search?q=Red+shoe+red&p=2", 599_000), ("./prod?id=1", 600_500), ("./search?q=+shoe", 601_000), ("./prod?id=1", 611_001)]
    _store(spark, tmp_path, "click_log", [(i, "u", url, ts, None) for i, (url, ts) in enumerate(clicked)])
    got = sorted(tuple(r) for r in shop.search_terms_daily(spark, str(tmp_path)).collect())
    assert got == [(0, "red", 1, 1, 1), (0, "shoe", 2, 1, 1)]
