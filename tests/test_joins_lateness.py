import pytest

from eventide.plans import clicks as C
from eventide.plans import joins as J
from eventide.plans import lateness as L
from tests.oracle import assert_same

CASES = [
    (J.interval_join_orders_clicks, J.INTERVAL_JOIN_ORDERS_CLICKS_SQL),
    (J.window_join_clicks_orders, J.WINDOW_JOIN_CLICKS_ORDERS_SQL),
    (J.history_join_payments, J.HISTORY_JOIN_PAYMENTS_SQL),
    (J.payment_reconciliation, J.PAYMENT_RECONCILIATION_SQL),
    (J.reconciliation_hourly_summary, J.RECONCILIATION_HOURLY_SUMMARY_SQL),
    (J.action_pattern_match, J.ACTION_PATTERN_MATCH_SQL),
    (J.order_click_attribution, J.ORDER_CLICK_ATTRIBUTION_SQL),
    (J.hourly_conversion, J.HOURLY_CONVERSION_SQL),
    (L.watermark_trace, L.WATERMARK_TRACE_SQL),
    (L.late_rows_side_output, L.LATE_ROWS_SIDE_OUTPUT_SQL),
    (L.lateness_audit_hourly, L.LATENESS_AUDIT_HOURLY_SQL),
    (L.watermark_window_activity, L.WATERMARK_WINDOW_ACTIVITY_SQL),
    (L.count_with_lateness, L.COUNT_WITH_LATENESS_SQL),
    (L.event_time_followups, L.EVENT_TIME_FOLLOWUPS_SQL),
    (L.processing_time_followups, L.PROCESSING_TIME_FOLLOWUPS_SQL),
    (L.late_data_url_counts, L.LATE_DATA_URL_COUNTS_SQL),
    (C.parse_click_lines, L.PARSE_CLICK_LINES_SQL),
    (C.load_clicks, C.LOAD_CLICKS_SQL),
    (C.project_click_fields, C.PROJECT_CLICK_FIELDS_SQL),
    (C.filter_user, C.FILTER_USER_SQL),
    (C.filter_url_contains, C.FILTER_URL_CONTAINS_SQL),
    (C.expand_by_rule, C.EXPAND_BY_RULE_SQL),
    (C.split_by_user, C.SPLIT_BY_USER_SQL),
    (C.format_click_records, C.FORMAT_CLICK_RECORDS_SQL),
    (C.union_mapped_events, C.UNION_MAPPED_EVENTS_SQL),
    (C.assign_event_time, C.ASSIGN_EVENT_TIME_SQL),
    (C.topic_click_reader, C.TOPIC_CLICK_READER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert assert_same(job(spark, path), path, sql) >= 0
