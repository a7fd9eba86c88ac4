import pytest

from eventide.plans import windows as W
from tests.oracle import assert_same

CASES = [
    (W.url_view_counts_sliding, W.URL_VIEW_COUNTS_SLIDING_SQL),
    (W.tumbling_user_counts, W.TUMBLING_USER_COUNTS_SQL),
    (W.tumbling_unique_visitors, W.TUMBLING_UNIQUE_VISITORS_SQL),
    (W.sliding_pv_per_uv, W.SLIDING_PV_PER_UV_SQL),
    (W.top_urls_sliding_window, W.TOP_URLS_SLIDING_WINDOW_SQL),
    (W.top_urls_report, W.TOP_URLS_REPORT_SQL),
    (W.bucket_url_counts, W.BUCKET_URL_COUNTS_SQL),
    (W.session_counts, W.SESSION_COUNTS_SQL),
    (W.count_window_counts, W.COUNT_WINDOW_COUNTS_SQL),
    (W.daily_offset_counts, W.DAILY_OFFSET_COUNTS_SQL),
    (W.url_pv_uv_hourly, W.URL_PV_UV_HOURLY_SQL),
    (W.user_activity_summary, W.USER_ACTIVITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert assert_same(job(spark, path), path, sql) > 0


def test_a_busy_user_is_counted_by_slices_before_sessions(spark, monkeypatch):
    from eventide.operators import prefix, windows
    times = [*range(0, 20_000, 10), 29_990, 39_991]
    rows = spark.createDataFrame([("u", t) for t in times], "user_id string, ts_ms long")

    def split(*args):
        raise AssertionError("2002 clicks in four slices need no splitting")

    monkeypatch.setattr(prefix, "materialize", split)
    found = windows.sessions(rows, "user_id", 10_000, hot_rows=100).collect()
    assert sorted(map(tuple, found)) == [("u", 0, 39_990, 2001), ("u", 39_991, 49_991, 1)]
