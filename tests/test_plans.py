"""Plan shape: no cartesian products or nested-loop joins, and no Python in
the plans of jobs that have built-in forms."""

import pytest

from eventide.plans import clicks, joins, lateness, running, windows, words

BUILT_IN = [
    windows.top_urls_sliding_window, windows.url_view_counts_sliding, windows.tumbling_unique_visitors,
    windows.sliding_pv_per_uv, windows.session_counts, windows.user_activity_summary,
    windows.approx_window_uv, running.running_visit_count, running.every_fifth_avg_timestamp,
    running.running_max_by_amount, words.running_word_count, words.batch_word_count,
    joins.interval_join_orders_clicks, joins.payment_reconciliation, joins.action_pattern_match,
    joins.order_click_attribution, lateness.watermark_trace, lateness.count_with_lateness,
    lateness.late_data_url_counts, clicks.parse_click_lines,
]
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDTF")


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BUILT_IN, ids=[j.__name__ for j in BUILT_IN])
def test_plan_shape(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = plan_of(clicks.filter_user(spark, sf001).select("seq"))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<seq:bigint,user_id:string>" in scan
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id," in scan
