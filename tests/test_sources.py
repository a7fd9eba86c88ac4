"""Line and click sources, and event-time helpers on tables and streams.
The text lines here are made up for the tests."""

import os
import tempfile

from eventide.operators.lateness import with_ascending_time, with_bounded_disorder
from eventide.plans.streams import finish
from eventide.sources.clicks import read_clicks
from eventide.sources.text import read_lines, stream_lines
from eventide.streaming.jobs import start_append


def test_read_clicks_prunes_and_filters(spark, odd):
    df = read_clicks(spark, odd, columns=["seq", "user_id"])
    assert df.columns == ["seq", "user_id", "ts_ms", "ts"]
    raw = spark.read.parquet(f"{odd}/click_log.parquet")
    assert df.count() == raw.where("user_id IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL").count()
    assert read_clicks(spark, odd, streaming=True).isStreaming


def test_lines_split_only_at_newlines(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("one\rstill one\n\ntwo words\n")
    assert [r[0] for r in read_lines(spark, folder).collect()] == ["one\rstill one", "", "two words"]
    out = tempfile.mkdtemp(prefix="run-")
    finish(start_append(stream_lines(spark, folder), f"{out}/o", f"{out}/c"))
    assert sorted(r[0] for r in spark.read.parquet(f"{out}/o").collect()) == ["", "one\rstill one", "two words"]


def test_event_time_helpers(spark, sf001):
    table = spark.read.parquet(f"{sf001}/click_log.parquet")
    assert with_ascending_time(table).count() == table.count()
    stream = read_clicks(spark, sf001, streaming=True, valid_only=False).drop("ts")
    marked = with_bounded_disorder(stream, 2000)
    assert "EventTimeWatermark" in marked._jdf.queryExecution().logical().toString()


def test_stream_reads_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    from eventide.plans.streams import finish
    from eventide.sources.tables import read_table, stream_table
    orders = read_table(spark, sf001, "order_events")
    orders.repartition(3).write.parquet(f"{tmp_path}/order_events.parquet")
    query = stream_table(spark, str(tmp_path), "order_events").writeStream.format("parquet").option(
        "checkpointLocation", f"{tmp_path}/ckpt").trigger(availableNow=True).start(f"{tmp_path}/out")
    finish(query)
    assert spark.read.parquet(f"{tmp_path}/out").count() == orders.count()


def test_text_sink_keeps_carriage_returns(spark, tmp_path):
    from eventide.sinks.files import read_text_buckets, write_text_buckets
    lines = spark.createDataFrame([("h1", "a\rb"), ("h1", "c\nd"), ("h2", "")], "bucket string, line string")
    write_text_buckets(lines, f"{tmp_path}/out")
    got = sorted(map(tuple, read_text_buckets(spark, f"{tmp_path}/out").collect()))
    assert got == [("h1", "a\rb"), ("h1", "c d"), ("h2", "")]


def test_null_keys_form_their_own_group(spark):
    import pandas as pd

    from eventide.operators.udfs import apply_per_group
    rows = spark.createDataFrame([("a", 1), (None, 2), ("a", 3), (None, 4), ("b", 5)], "k string, v long")
    sizes = apply_per_group(rows, ["k"], lambda g: pd.DataFrame({"n": [len(g)]}), "n long").collect()
    assert sorted(r["n"] for r in sizes) == [1, 2, 2]


def test_canonical_page_of_null_urls():
    import pandas as pd

    from eventide.plans.udfs import canonical_page
    assert canonical_page(pd.Series([" ./Home/", None, "./a?b"], dtype=object)).tolist() == ["./home", None, "./a"]


def test_small_groups_are_handed_over_whole_and_once(spark):
    from eventide.operators.udfs import call_per_group
    rows = spark.range(60_000).selectExpr("if(id % 3 = 0, null, id % 3) AS k", "id div 30000 AS w", "id AS v")
    found = call_per_group(rows, ["k", "w"], lambda group, rows: [(group.k, group.w, len(rows), sum(r.v for r in rows), None)],
                           "k long, w long, n long, total long, note string").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        ((k or None, w, 10_000, sum(range(30_000 * w + k, 30_000 * (w + 1), 3)), None) for k in range(3) for w in range(2)), key=str)
