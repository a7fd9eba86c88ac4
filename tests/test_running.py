import pytest

from eventide.plans import running as R
from eventide.plans import words as T
from tests.oracle import assert_same

CASES = [
    (R.running_sum_amount, R.RUNNING_SUM_AMOUNT_SQL),
    (R.running_max_amount, R.RUNNING_MAX_AMOUNT_SQL),
    (R.running_min_amount, R.RUNNING_MIN_AMOUNT_SQL),
    (R.running_max_by_amount, R.RUNNING_MAX_BY_AMOUNT_SQL),
    (R.running_min_by_amount, R.RUNNING_MIN_BY_AMOUNT_SQL),
    (R.running_visit_count, R.RUNNING_VISIT_COUNT_SQL),
    (R.running_first_url, R.RUNNING_FIRST_URL_SQL),
    (R.every_fifth_avg_timestamp, R.EVERY_FIFTH_AVG_TIMESTAMP_SQL),
    (R.latest_event_with_ttl, R.LATEST_EVENT_WITH_TTL_SQL),
    (T.tokenize_lines, T.TOKENIZE_LINES_SQL),
    (T.batch_word_count, T.BATCH_WORD_COUNT_SQL),
    (T.running_word_count, T.RUNNING_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert assert_same(job(spark, path), path, sql) > 0


def test_history_pages_match_sql(spark, odd):
    from eventide.plans.running import USER_EVENT_HISTORY_PAGES_SQL, user_event_history_pages
    assert assert_same(user_event_history_pages(spark, odd), odd, USER_EVENT_HISTORY_PAGES_SQL) > 0


def test_small_pages_split_the_busiest_user(spark, sf001):
    from eventide.plans.running import user_event_history_pages
    pages = user_event_history_pages(spark, sf001, page_rows=50)
    sizes = [r["n"] for r in pages.selectExpr("size(history) AS n").collect()]
    assert max(sizes) <= 50 and sum(sizes) == spark.read.parquet(f"{sf001}/click_log.parquet").where(
        "user_id IS NOT NULL").count()
