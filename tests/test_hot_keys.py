"""The same queries with a tiny hot-key threshold, so every busy user, word
and window is split into ordered chunks; results must not change."""

import pytest
from pyspark.sql import functions as F

from eventide.operators.prefix import HOT_ROWS_CONF, count_so_far, running_aggregate
from eventide.plans import clicks as C
from eventide.plans import joins as J
from eventide.plans import lateness as L
from eventide.plans import running as R
from eventide.plans import sinks as S
from eventide.plans import windows as W
from eventide.plans import words as T
from tests.oracle import assert_same

CASES = [
    (R.running_visit_count, R.RUNNING_VISIT_COUNT_SQL),
    (R.running_first_url, R.RUNNING_FIRST_URL_SQL),
    (R.every_fifth_avg_timestamp, R.EVERY_FIFTH_AVG_TIMESTAMP_SQL),
    (R.running_max_by_amount, R.RUNNING_MAX_BY_AMOUNT_SQL),
    (R.running_sum_amount, R.RUNNING_SUM_AMOUNT_SQL),
    (R.periodic_user_pv, R.PERIODIC_USER_PV_SQL),
    (T.running_word_count, T.RUNNING_WORD_COUNT_SQL),
    (W.session_counts, W.SESSION_COUNTS_SQL),
    (W.count_window_counts, W.COUNT_WINDOW_COUNTS_SQL),
    (W.user_activity_summary, W.USER_ACTIVITY_SUMMARY_SQL),
    (J.action_pattern_match, J.ACTION_PATTERN_MATCH_SQL),
    (L.count_with_lateness, L.COUNT_WITH_LATENESS_SQL),
    (S.buffered_click_sink, S.BUFFERED_CLICK_SINK_SQL),
    (C.load_clicks, C.LOAD_CLICKS_SQL),
]


@pytest.fixture()
def tiny_hot(spark):
    spark.conf.set(HOT_ROWS_CONF, "40")
    yield
    spark.conf.unset(HOT_ROWS_CONF)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_split_keys_give_same_rows(spark, odd, tiny_hot, job, sql):
    assert assert_same(job(spark, odd), odd, sql) > 0


def test_large_key_with_sparse_order_values(spark):
    """Over a million rows of one user, whose order values span most of a long's range."""
    n, gap = 1_200_000, 50_000_000_000
    rows = spark.range(n).select(
        F.lit("crawler").alias("k"),
        F.when(F.col("id") == n - 1, 9_000_000_000_000_000_000).otherwise(F.col("id") * gap).alias("seq"))
    got = running_aggregate(rows, ["k"], ["seq"], {"cnt": count_so_far()})
    right = F.when(F.col("seq") > n * gap, n).otherwise((F.col("seq") / gap).cast("long") + 1)
    assert got.count() == n and got.where(F.col("cnt") != right).count() == 0


def test_keyless_totals_stay_in_spark(spark):
    """Ranges hold about as many rows each, whatever the order values, and no border is part of the plan."""
    rows = spark.range(40_001).select(F.when(F.col("id") == 40_000, 10**15).otherwise(F.col("id")).alias("t"))
    got = running_aggregate(rows, [], ["t"], {"cnt": count_so_far()})
    assert got.where(F.col("cnt") != F.least("t", F.lit(40_000)) + 1).count() == 0 and got.count() == 40_001
    ranges = spark.read.parquet(*[f for f in got.inputFiles()])
    sizes = [r["count"] for r in ranges.groupBy("__range").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 20_000
