import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators.udfs import accumulate
from eventide.plans import layout as Y
from eventide.plans import sinks as S
from eventide.plans import udfs as U
from tests.oracle import assert_same, duck

CASES = [
    (S.click_text_file_sink, S.CLICK_TEXT_FILE_SINK_SQL),
    (S.click_topic_relay, S.CLICK_TOPIC_RELAY_SQL),
    (S.latest_url_kv_sink, S.LATEST_URL_KV_SINK_SQL),
    (S.buffered_click_sink, S.BUFFERED_CLICK_SINK_SQL),
    (Y.partition_by_id, Y.PARTITION_BY_ID_SQL),
    (U.apply_table_function, U.APPLY_TABLE_FUNCTION_SQL),
    (U.process_window, U.PROCESS_WINDOW_SQL),
    (U.process_keyed, U.PROCESS_KEYED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert assert_same(job(spark, path), path, sql) > 0


def test_search_documents_are_single_member_objects(spark, sf001):
    docs = S.click_search_index_sink(spark, sf001).collect()
    cols, exp = duck(sf001, "SELECT seq, user_id, url FROM click_log WHERE user_id IS NOT NULL")
    want = {str(s): {u: url} for s, u, url in exp}
    assert len(docs) == len(want)
    for d in docs:
        assert json.loads(d["doc"]) == want[d["doc_id"]]


def test_shuffle_rows_is_repeatable_and_placed(spark, sf001):
    one = Y.shuffle_rows(spark, sf001, 4, 7)
    rows = one.collect()
    again = {r["seq"]: r["part"] for r in Y.shuffle_rows(spark, sf001, 4, 7).collect()}
    other = {r["seq"]: r["part"] for r in Y.shuffle_rows(spark, sf001, 4, 8).collect()}
    assert all(again[r["seq"]] == r["part"] for r in rows)
    assert {r["part"] for r in rows} == {0, 1, 2, 3}
    assert sum(other[r["seq"]] == r["part"] for r in rows) < 0.5 * len(rows)


def test_rebalance_rows_is_even(spark, sf001):
    sizes = Y.rebalance_rows(spark, sf001, 4).groupBy("part").count().collect()
    counts = [r["count"] for r in sizes]
    assert len(counts) == 4 and max(counts) - min(counts) <= 8


def test_apply_scalar_canonical_pages(spark, sf001):
    got = U.apply_scalar(spark, sf001).where(F.col("url").isin(" ./home", "./Home", "./home/")).collect()
    assert got and all(r["page"] == "./home" for r in got)


def test_map_with_lifecycle_keeps_rows(spark, sf001):
    path = sf001
    assert assert_same(U.map_with_lifecycle(spark, path), path, "SELECT seq, ts_ms FROM click_log") > 0


def test_aggregate_window_views_match_counts(spark, sf001):
    from eventide.plans import windows as W
    agg = U.aggregate_window(spark, sf001).select("url", "window_start", F.col("views").alias("cnt"))
    base = W.url_view_counts_sliding(spark, sf001).select("url", "window_start", "cnt")
    assert agg.exceptAll(base).count() == 0 and base.exceptAll(agg).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_click_rhythm_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    cols, rows = duck(path, U.WINDOW_CLICK_RHYTHM_SQL)
    want = {r[:4]: r[4:] for r in rows}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in U.window_click_rhythm(spark, path).select(*cols).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k], abs=1e-3) for k in want)


class Longest:
    """The longest name of a group and its number of rows."""

    state = result = "name string, rows bigint"

    def start(self, rows):
        return pd.DataFrame({"name": rows["name"], "rows": 1})

    def merge(self, states):
        rows = states.obj.assign(size=states.obj["name"].str.len(), group=states.ngroup())
        longest = rows.sort_values(["size", "name"]).groupby("group")["name"].last()
        return pd.DataFrame({"name": longest, "rows": states["rows"].sum()})

    def finish(self, states):
        return states


def test_accumulators_merge_before_the_shuffle_and_across_batches(spark):
    rows = spark.range(0, 5000, 1, 3).selectExpr("IF(id % 10 < 8, null, id % 10) AS k", "repeat('x', CAST(id % 97 AS INT)) AS name")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = {r["k"]: (len(r["name"]), r["rows"]) for r in accumulate(rows, ["k"], Longest()).collect()}
        assert accumulate(rows.limit(0), ["k"], Longest()).count() == 0
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {None: (96, 4000), 8: (96, 500), 9: (96, 500)}
