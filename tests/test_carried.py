"""Pages, full batches and traces of streams do not depend on where micro-batches end.

Each run below starts anew from its checkpoint with one more part of the stored clicks.
"""

import pytest
from pyspark.sql import functions as F

from eventide.operators.running import aggregate_last
from eventide.plans import joins, lateness, running, sinks
from eventide.plans.common import VALID_CLICK
from eventide.plans.streams import finish
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming import jobs
from eventide.streaming.carried import FullBatches, HistoryPages
from eventide.streaming.late import watermark_trace_handler
from tests.oracle import assert_same


def test_results_over_several_batches_match_sql(spark, odd, tmp_path):
    log = read_table(spark, odd, "click_log").select("seq", "user_id", "url", "ts_ms")
    ranks = [r["seq"] for r in log.select("seq").orderBy("seq").collect()]
    src, out, calls = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "calls")

    def writer():
        def write(number, rows):
            with open(f"{calls}-{number}", "w") as f:
                f.write(" ".join(str(r["seq"]) for r in rows))
        return write

    batches = FullBatches(f"{out}/batches", 10, writer)
    pages = HistoryPages(f"{out}/pages", page_rows=7)
    trace = watermark_trace_handler(f"{out}/trace", 10_000, 2_000, 60_000)
    cuts = [0, 4, 1003, 1010, len(ranks)]  # the first part does not fill a batch
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        log.where(F.col("seq").between(ranks[a], ranks[b - 1])).coalesce(1).write.parquet(f"{src}/b{i}")
        stream = spark.readStream.schema(log.schema).option("recursiveFileLookup", "true").parquet(src)
        finish(jobs.start_batches(stream, f"{out}/c1", batches.handle, mode="append"))
        finish(jobs.start_batches(stream.where("user_id IS NOT NULL"), f"{out}/c2", pages.handle, mode="append"))
        finish(jobs.start_batches(stream.where(VALID_CLICK).select("seq", "ts_ms"), f"{out}/c3", trace, mode="append"))
    assert assert_same(batches.flush(spark, log.schema), odd, sinks.BUFFERED_CLICK_SINK_SQL) == len(ranks)
    written = [(tmp_path / f"calls-{n}").read_text().split() for n in range(-(-len(ranks) // 10))]
    assert [int(s) for batch in written for s in sorted(batch, key=int)] == ranks and {len(b) for b in written[:-1]} == {10}
    assert assert_same(spark.read.parquet(f"{out}/trace/trace").drop("batch_id"), odd, lateness.WATERMARK_TRACE_SQL) > 0
    seven = running.USER_EVENT_HISTORY_PAGES_SQL.replace("10000", "7")
    assert "7" in seven and assert_same(pages.read(spark), odd, seven) > 0
    left = spark.read.schema(HistoryPages.SCHEMA).parquet(f"{out}/pages/open/batch_id=2")
    assert left.groupBy("user_id").count().where("count > 1").count() == 0 and left.where("size(history) >= 7").count() == 0


def test_payments_that_arrive_apart_pair_once(spark, odd, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    tables = {t: read_table(spark, odd, t) for t in ("app_payments", "provider_payments")}
    for part in range(2):
        for i, (name, table) in enumerate(tables.items()):
            own = table.where(F.pmod(F.xxhash64(*table.columns), F.lit(2)) == (part + i) % 2)
            own.coalesce(1).write.parquet(f"{src}/{name}/{part}")
        app, provider = (
            spark.readStream.schema(SCHEMAS[t]).option("recursiveFileLookup", "true").parquet(f"{src}/{t}").withColumnRenamed("ts_ms", f"{t[:-9]}_ts_ms")
            for t in tables)
        finish(jobs.start_append(jobs.history_join_stream(app, provider, "order_id"), f"{out}/rows", f"{out}/ckpt"))
    assert assert_same(spark.read.parquet(f"{out}/rows"), odd, joins.HISTORY_JOIN_PAYMENTS_SQL) > 0


def test_orders_and_clicks_that_arrive_apart_pair_once(spark, odd, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    tables = {t: read_table(spark, odd, t) for t in ("order_events", "click_log")}
    for part in range(3):
        for i, (name, table) in enumerate(tables.items()):
            own = table.where(F.pmod(F.xxhash64(*table.columns), F.lit(3)) == (part + i) % 3)
            own.coalesce(1).write.parquet(f"{src}/{name}/{part}")
        orders, clicks = (
            spark.readStream.schema(SCHEMAS[t]).option("recursiveFileLookup", "true").parquet(f"{src}/{t}") for t in tables)
        finish(jobs.start_interval_join(orders, clicks, -5_000, 10_000, 30 * 86_400_000, out, f"{out}/ckpt"))
    pairs = spark.read.schema(jobs.PAIRS).parquet(f"{out}/pairs").drop("batch_id")
    assert assert_same(pairs, odd, joins.INTERVAL_JOIN_ORDERS_CLICKS_SQL) > 0


def test_only_rows_that_can_still_pair_are_held(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    # Made-up orders and clicks; the watermark is 100 ms behind the slower stream, so at 900 after the first part.
    parts = [([("o1", 889), ("o2", 890), ("o3", 1000)], [(1, 894), (2, 895), (3, 2000)]), ([("o4", 900)], [(4, 900)])]
    for i, (orders, clicks) in enumerate(parts):
        spark.createDataFrame([(o, "u", t) for o, t in orders], "order_id string, user_id string, ts_ms long").coalesce(
            1).write.parquet(f"{src}/orders/{i}")
        spark.createDataFrame([(c, "u", "./home", t) for c, t in clicks], "seq long, user_id string, url string, ts_ms long"
                              ).coalesce(1).write.parquet(f"{src}/clicks/{i}")
        streams = (spark.readStream.schema(spark.read.parquet(f"{src}/{t}/0").schema).option(
            "recursiveFileLookup", "true").parquet(f"{src}/{t}") for t in ("orders", "clicks"))
        finish(jobs.start_interval_join(*streams, -5, 10, 100, out, f"{out}/ckpt"))
    held = spark.read.parquet(f"{out}/held/batch_id=0").collect()
    assert sorted(r["order_id"] or str(r["seq"]) for r in held) == ["2", "3", "o2", "o3"]
    pairs = spark.read.schema(jobs.PAIRS).parquet(f"{out}/pairs").collect()
    found = sorted((r["batch_id"], r["order_id"], r["click_seq"]) for r in pairs)
    assert found == [(0, "o1", 1), (0, "o1", 2), (0, "o2", 1), (0, "o2", 2), (1, "o2", 4), (1, "o4", 2), (1, "o4", 4)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recent_amounts_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(running.recent_order_amounts(spark, path), path, running.RECENT_ORDER_AMOUNTS_SQL) > 0


def test_last_rows_reach_back_over_blocks(spark):
    rows = spark.range(1, 101).select(F.lit("u").alias("u"), "id")
    found = aggregate_last(rows, "u", ["id"], 10, 1, {"total": F.sum("id")}, hot_rows=20, block_rows=12).collect()
    assert sorted((r["id"], r["total"]) for r in found) == [(i, sum(range(max(1, i - 9), i + 1))) for i in range(1, 101)]
