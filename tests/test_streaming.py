"""Stream forms agree with the table forms, also across a restart.

The clicks, text lines and payments here are made up for the tests.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.operators.joins import reconcile
from eventide.operators.state import periodic_count
from eventide.operators.words import word_count
from eventide.plans import lateness, streams, windows
from eventide.plans.common import VALID_CLICK
from eventide.plans.streams import finish
from eventide.streaming import jobs
from eventide.streaming.fired import FiredWindows
from tests.oracle import assert_same

CLICK = "seq long, user_id string, url string, ts_ms long"
END = 4_102_444_800_000


def _drop(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_periodic_reports_stream_equals_table_across_restart(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "in")
    # Clicks in arrival order, out of event-time order, split over two arrivals.
    first = [(1, "u", "./a", 1000), (2, "u", "./a", 11000), (3, "v", "./b", 500), (4, "u", "./a", 5000)]
    second = [(5, "u", "./a", 11001), (6, "u", "./a", 30000), (7, "v", "./b", 25000)]
    expected = sorted(tuple(r) for r in periodic_count(
        spark.createDataFrame(first + second, CLICK), "user_id", 10_000).collect())

    def start():
        stream = spark.readStream.schema(CLICK).option("recursiveFileLookup", "true").parquet(src)
        clicks = jobs.watermarked_clicks(stream, 3 * 86_400_000)
        return jobs.start_append(jobs.periodic_count_stream(clicks, 10_000), f"{root}/out", f"{root}/ckpt")

    _drop(spark, first, CLICK, src, "a")
    finish(start())
    _drop(spark, second, CLICK, src, "b")
    _drop(spark, [(9, "end", "end", END)], CLICK, src, "c")
    finish(start())
    finish(start())
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").where("user_id <> 'end'").collect())
    assert got == expected


def test_word_count_stream_resumes_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "in")
    os.makedirs(src)
    texts = [["hello river", "", "  "], ["hello  world ", "Hello"], ["a b a"]]
    table = f"{root}/counts"

    def upsert(batch, batch_id):
        jobs.write_batch_partition(batch, table, batch_id)

    def start():
        lines = spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", 1).text(src)
        return jobs.start_batches(jobs.word_count_stream(lines), f"{root}/ckpt", upsert, mode="update")

    for i, lines in enumerate(texts):
        with open(os.path.join(src, f"part-{i}.txt"), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
        finish(start())
    got = {r["word"]: r["cnt"] for r in jobs.read_latest(spark, table, ["word"]).collect()}
    all_lines = spark.createDataFrame([(x,) for t in texts for x in t], "line string")
    want = {r["word"]: r["cnt"] for r in word_count(all_lines).collect()}
    assert got == want


def test_reconcile_stream_reports_missing_sides(spark):
    root = tempfile.mkdtemp(prefix="run-")
    app_rows = [("o1", "app", 1000), ("o2", "app", 2000), ("o4", "web", 50_000)]
    prov_rows = [("o1", "success", "p", 3000), ("o3", "success", "p", 4000), ("o4", "success", "p", 56_000)]
    a_schema = "order_id string, channel string, ts_ms long"
    p_schema = "order_id string, status string, provider string, ts_ms long"
    _drop(spark, app_rows + [("end", None, END)], a_schema, f"{root}/app", "a")
    _drop(spark, prov_rows + [("end", None, "p", END)], p_schema, f"{root}/prov", "a")
    app = spark.readStream.schema(a_schema).option("recursiveFileLookup", "true").parquet(f"{root}/app").select(
        F.col("order_id").alias("a_order"), F.col("ts_ms").alias("app_ts_ms"),
        F.timestamp_millis("ts_ms").alias("a_ts")).withWatermark("a_ts", "1 second")
    prov = spark.readStream.schema(p_schema).option("recursiveFileLookup", "true").parquet(f"{root}/prov").select(
        F.col("order_id").alias("p_order"), F.col("ts_ms").alias("provider_ts_ms"),
        F.timestamp_millis("ts_ms").alias("p_ts")).withWatermark("p_ts", "1 second")
    rec = jobs.reconcile_stream(app, prov, 5_000)
    for _ in range(3):
        finish(jobs.start_append(rec, f"{root}/out", f"{root}/ckpt"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").where("order_id <> 'end'").collect())
    a = spark.createDataFrame(app_rows, a_schema).withColumnRenamed("ts_ms", "left_ts_ms")
    p = spark.createDataFrame(prov_rows, p_schema).withColumnRenamed("ts_ms", "right_ts_ms")
    want = sorted(tuple(r) for r in reconcile(a, p, "order_id", 5_000).collect())
    assert got == want
    assert {r[1] for r in got} == {"matched", "missing_left", "missing_right"}


def test_running_totals_stream_equals_table_across_restart(spark):
    from eventide.operators.running import every_nth_average, running_count, running_extreme_by, running_first
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "in")
    rows = [(1, "a", "./x", 5), (2, "b", "./x", 7), (3, "a", "./y", 5), (4, "a", "./z", 9),
            (5, "b", "./x", 1), (6, "a", "./x", 2), (7, "a", "./x", 9), (8, "a", "./x", 3)]

    def start():
        stream = spark.readStream.schema(CLICK).option("recursiveFileLookup", "true").parquet(src)
        return jobs.start_append(jobs.running_totals_stream(stream, "user_id", "ts_ms"),
                                 f"{root}/out", f"{root}/ckpt")

    _drop(spark, rows[:4], CLICK, src, "a")
    finish(start())
    _drop(spark, rows[4:], CLICK, src, "b")
    finish(start())
    got = {r["seq"]: r for r in spark.read.parquet(f"{root}/out").collect()}
    table = spark.createDataFrame(rows, CLICK)
    counts = {r["seq"]: r["cnt"] for r in running_count(table, "user_id", ["seq"]).collect()}
    firsts = {r["seq"]: r["f"] for r in running_first(table, "user_id", "ts_ms", ["seq"], "f").collect()}
    best = {r["seq"]: r["b_seq"] for r in running_extreme_by(table, "user_id", "ts_ms", ["seq"], "max", ["seq"], "b").collect()}
    least = {r["seq"]: r["l_seq"] for r in running_extreme_by(table, "user_id", "ts_ms", ["seq"], "min", ["seq"], "l").collect()}
    assert len(got) == len(rows)
    for seq, r in got.items():
        assert (r["cnt"], r["first_value"], r["greatest_seq"], r["least_seq"]) == (
            counts[seq], firsts[seq], best[seq], least[seq])
    fifth = every_nth_average(table, "user_id", "ts_ms", ["seq"], 5).collect()
    assert [(r["seq"], r["avg_ts_ms"]) for r in fifth] == [
        (s, got[s]["total"] // got[s]["cnt"]) for s in sorted(got) if got[s]["cnt"] % 5 == 0]
    _drop(spark, [(0, "a", "./y", 4)], CLICK, src, "c")  # a new row that arrives late still counts
    finish(start())
    late = spark.read.parquet(f"{root}/out").where("seq = 0").first()
    assert (late["cnt"], late["least_seq"]) == (7, 6)


def test_stream_top_n_equals_table_across_restart(spark):
    from eventide.operators.ranking import top_n_per_window
    from eventide.operators.windows import with_event_time
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "in")
    first = [(1, "u1", "./a", 1000), (2, "u2", "./b", 2000), (3, "u3", "./a", 6000), (4, "u1", "./c", 7000)]
    second = [(5, "u2", "./c", 7500), (6, "u3", "./b", 3000), (7, "u1", "./c", 12000), (8, "u2", "./a", 14000)]

    def start():
        stream = spark.readStream.schema(CLICK).option("recursiveFileLookup", "true").parquet(src)
        counts = jobs.window_counts_stream(jobs.watermarked_clicks(stream, 5_000), "url", 10_000, 5_000)
        return jobs.start_top_n(counts, "url", 2, f"{root}/out", f"{root}/ckpt")

    _drop(spark, first, CLICK, src, "a")
    finish(start())
    _drop(spark, second, CLICK, src, "b")
    _drop(spark, [(9, "end", "end", END)], CLICK, src, "c")
    finish(start())
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").drop("batch_id")
                 .where("url <> 'end'").collect())
    table = with_event_time(spark.createDataFrame(first + second, CLICK))
    want = sorted(tuple(r) for r in top_n_per_window(table, "url", 2, 10_000, 5_000).collect())
    assert got == want


def test_line_ingest_merges_replays_and_resumes(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "in")
    schema = "line_id long, received_at timestamp, line string"
    # Made-up feed lines: good, malformed, and a replay of line 2 arriving later.
    first = [(1, None, "u1,./a,1000"), (2, None, " u2 , ./b , 2000 "), (3, None, "u3,./c,soon")]
    second = [(2, None, " u2 , ./b , 2000 "), (4, None, "u4,./d,4000,extra")]

    def start():
        lines = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        return jobs.start_line_ingest(lines, f"{root}/clicks", f"{root}/bad", f"{root}/ckpt")

    _drop(spark, first, schema, src, "a")
    finish(start())
    _drop(spark, second, schema, src, "b")
    finish(start())
    table = sorted(tuple(r) for r in jobs.read_latest(spark, f"{root}/clicks", ["line_id"]).collect())
    assert table == [(1, "u1", "./a", 1000), (2, "u2", "./b", 2000), (4, "u4", "./d", 4000)]
    assert [r["line_id"] for r in spark.read.parquet(f"{root}/bad").collect()] == [3]


def test_pattern_rules_can_change_while_running(spark):
    from pyspark.sql import functions as F
    root = tempfile.mkdtemp(prefix="run-")
    src, rules_dir = os.path.join(root, "in"), os.path.join(root, "rules")
    schema = "seq long, user_id string, action string, ts_ms long"
    rule_schema = "rule_id long, action1 string, action2 string, active_from timestamp"

    # Made-up users, actions and rules.
    def add_rule(rule_id, action1, action2, from_ms):
        spark.createDataFrame([(rule_id, action1, action2, from_ms)],
                              "rule_id long, action1 string, action2 string, f long") \
            .select("rule_id", "action1", "action2", F.timestamp_millis("f").alias("active_from")) \
            .write.parquet(os.path.join(rules_dir, f"r{rule_id}"))

    def load_rules(session):
        return session.read.schema(rule_schema).option("recursiveFileLookup", "true").parquet(rules_dir)

    def start():
        actions = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        return jobs.start_pattern_matching(actions, load_rules, f"{root}/out", f"{root}/ckpt")

    add_rule(1, "login", "pay", 0)
    _drop(spark, [(1, "noor", "login", 10), (2, "noor", "pay", 20), (3, "lena", "login", 30)], schema, src, "a")
    finish(start())
    add_rule(2, "login", "buy", 35)
    _drop(spark, [(4, "lena", "buy", 40), (5, "noor", "login", 50), (6, "noor", "pay", 60)], schema, src, "b")
    finish(start())
    got = sorted((r["seq"], r["rule_id"]) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [(2, 1), (4, 2)]


class _FileHash:
    """Stand-in for a key-value store, made up for the test: appends each
    HSET call to a JSON-lines file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"hset-{os.getpid()}-{id(self)}.jsonl")

    def hset(self, name, mapping):
        import json
        with open(self.path, "a", encoding="utf-8") as f:
            f.write(json.dumps(mapping) + "\n")


def test_hash_upserts_stream_keeps_latest_page(spark):
    import glob
    import json
    root = tempfile.mkdtemp(prefix="run-")
    src, store = os.path.join(root, "in"), tempfile.mkdtemp(prefix="run-")
    first = [(1, "u1", "./a", 1), (2, "u2", "./b", 2), (3, "u1", "./c", 3)]
    second = [(4, "u2", "./d", 4), (5, "u3", "./e", 5)]

    def start():
        stream = spark.readStream.schema(CLICK).option("recursiveFileLookup", "true").parquet(src)
        return jobs.start_hash_upserts(stream, "user_id", "url", "seq", f"{root}/ckpt",
                                       client_factory=lambda: _FileHash(store), table=f"{root}/t")

    _drop(spark, first, CLICK, src, "a")
    finish(start())
    _drop(spark, second, CLICK, src, "b")
    finish(start())
    state = {}
    for p in sorted(glob.glob(os.path.join(store, "*.jsonl")), key=os.path.getmtime):
        with open(p, encoding="utf-8") as f:
            for line in f:
                state.update(json.loads(line))
    assert state == {"u1": "./c", "u2": "./d", "u3": "./e"}
    table = {r["user_id"]: r["url"] for r in jobs.read_latest(spark, f"{root}/t", ["user_id"], ("batch_id", "seq")).collect()}
    assert table == state


def test_text_file_stream_writes_each_line_once_across_restart(spark):
    from eventide.functions.text import event_record
    from eventide.functions.time import utc_hour_folder
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "in")
    schema = "seq long, user_id string, url string, ts_ms long, arrival_ts timestamp"
    rows = spark.createDataFrame(
        [(1, "u1", "./a", 1000, "2024-03-04 00:10:00"), (2, None, "./b", None, "2024-03-04 01:00:00"),
         (3, "u1", "./a", 1000, "2024-03-04 00:59:59.999")],
        "seq long, user_id string, url string, ts_ms long, t string").selectExpr(
        "seq", "user_id", "url", "ts_ms", "to_timestamp(t) AS arrival_ts")

    def start():
        log = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        lines = log.select(event_record("user_id", "url", "ts_ms").alias("line"),
                           utc_hour_folder("arrival_ts").alias("bucket"))
        return jobs.start_append(lines, f"{root}/out", f"{root}/ckpt", fmt="text", partition_by=["bucket"])

    rows.where("seq < 3").write.parquet(os.path.join(src, "a"))
    finish(start())
    rows.where("seq = 3").write.parquet(os.path.join(src, "b"))
    finish(start())
    finish(start())
    back = sorted(tuple(r) for r in spark.read.schema("value string, bucket string").text(f"{root}/out").collect())
    assert back == [("Event(null,./b,null)", "2024-03-04--01"), ("Event(u1,./a,1000)", "2024-03-04--00"),
                    ("Event(u1,./a,1000)", "2024-03-04--00")]


def test_late_line_counts_over_several_batches(spark):
    from eventide.streaming.late import feed_counts_handler, read_feed_counts
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "in")
    schema = "line_id long, line string"
    # Made-up feed lines arriving in three micro-batches.
    batches = [
        [(1, "u1,./a,1000"), (2, "u2,./a,9000"), (3, "bad line")],
        [(4, "u3,./a,72000"), (5, "u1,./b,15000")],
        [(6, "u2,./a,8000"), (7, "u3,./b,15500")],
    ]
    handler = feed_counts_handler(f"{root}/t", 10_000, 2_000, 60_000)
    for i, rows in enumerate(batches):
        _drop(spark, rows, schema, src, f"b{i}")
        lines = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        finish(jobs.start_batches(lines, f"{root}/ckpt", handler, mode="append"))
    counts = sorted(tuple(r) for r in read_feed_counts(spark, f"{root}/t", 10_000).collect())
    # After line 4 the watermark is 72000 - 2001: window [0, 10000) is past its lateness, so line 6 is
    # too late; window [10000, 20000) still accepts lines 5 and 7 as late.
    assert counts == [("./a", 0, 10000, 2, 0), ("./a", 70000, 80000, 1, 0), ("./b", 10000, 20000, 2, 2)]
    too_late = [r["seq"] for r in spark.read.parquet(f"{root}/t/too_late").collect()]
    assert too_late == [6]
    assert [r["line_id"] for r in spark.read.parquet(f"{root}/t/quarantine").collect()] == [3]


def test_session_and_visitor_streams_equal_tables_across_restart(spark):
    from eventide.operators.windows import sessions, window_distinct, with_event_time
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "in")
    first = [(1, "u1", "./a", 0), (2, "u2", "./a", 4000), (3, "u1", "./b", 10000), (4, "u2", "./a", 9000)]
    second = [(5, "u1", "./a", 20001), (6, "u3", "./c", 12000), (7, "u2", "./b", 25000), (8, "u1", "./a", 2000)]

    def start(kind):
        stream = spark.readStream.schema(CLICK).option("recursiveFileLookup", "true").parquet(src)
        clicks = jobs.watermarked_clicks(stream, 60_000)
        out = jobs.session_counts_stream(clicks, 10_000) if kind == "s" else jobs.unique_visitors_stream(clicks, 10_000)
        return jobs.start_append(out, f"{root}/out-{kind}", f"{root}/ckpt-{kind}")

    _drop(spark, first, CLICK, src, "a")
    for kind in ("s", "u"):
        finish(start(kind))
    _drop(spark, second, CLICK, src, "b")
    _drop(spark, [(9, "end", "end", END)], CLICK, src, "c")
    for kind in ("s", "u"):
        finish(start(kind))
    table = spark.createDataFrame(first + second, CLICK)
    got_s = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out-s").where("user_id <> 'end'").collect())
    want_s = sorted(tuple(r) for r in sessions(table, "user_id", 10_000).collect())
    assert got_s == want_s
    got_u = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out-u").where(f"window_start < {END - 10_000}").collect())
    want_u = sorted(tuple(r) for r in window_distinct(with_event_time(table), "user_id", 10_000).drop("pv").collect())
    assert got_u == want_u


def test_followup_timers_fire_after_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "in")
    first = [(1, "u1", "./a", 10_000), (2, "u2", "./a", 12_000)]
    second = [(3, "u1", "./b", 13_000), (4, "u1", "./c", 14_000), (5, "u2", "./b", 15_000)]

    def start():
        stream = spark.readStream.schema(CLICK).option("recursiveFileLookup", "true").parquet(src)
        clicks = jobs.watermarked_clicks(stream, 2_000)
        return jobs.start_append(jobs.followups_stream(clicks, 5_000), f"{root}/out", f"{root}/ckpt")

    _drop(spark, first, CLICK, src, "a")
    finish(start())
    _drop(spark, second, CLICK, src, "b")
    finish(start())
    _drop(spark, [(9, "end", "end", END)], CLICK, src, "c")
    finish(start())
    rows = spark.read.parquet(f"{root}/out").where("user_id <> 'end'").collect()
    arrivals = sorted(r["seq"] for r in rows if r["kind"] == "arrival")
    followups = sorted((r["user_id"], r["at_ms"]) for r in rows if r["kind"] == "followup")
    assert arrivals == [1, 2, 3, 4, 5]
    # The second batch ran under watermark 12000 - 2000; both users armed one merged timer.
    assert followups == [("u1", 15_000), ("u2", 15_000)]


def test_entries_expire_by_arrival_across_restart(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src, schema = os.path.join(root, "in"), "seq long, user_id string, url string, ts_ms long, at double"
    rows = [(1, "a", "./x", 5, 0.0), (2, "a", None, None, 9.999999), (3, "b", "./y", 1, 10.0), (4, "a", "./z", 7, 19.999999),
            (5, "b", "./y", 1, 19.5), (6, "a", "./x", 8, 20.0), (7, "b", "./w", 3, 400_000.0), (8, "b", "./w", 3, 400_001.0)]

    def start():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        clicks = stream.withColumn("arrival_ts", F.timestamp_micros((F.round(F.col("at") * 1e6) + F.lit(10**15)).cast("long")))
        found = jobs.latest_with_expiry_stream(clicks, 10_000, 60_000)
        return jobs.start_append(found, f"{root}/out", f"{root}/ckpt")

    for name, part in (("a", rows[:3]), ("b", rows[3:6]), ("c", rows[6:7]), ("d", rows[7:])):
        _drop(spark, part, schema, src, name)
        finish(start())
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [(1, "a", None, None, None), (2, "a", 1, "./x", 5), (3, "b", None, None, None), (4, "a", None, None, None),
                   (5, "b", 3, "./y", 1), (6, "a", 4, "./z", 7), (7, "b", None, None, None), (8, "b", 7, "./w", 3)]


@pytest.mark.parametrize("cuts", [[], [8_000, 9_000, 20_000]])
def test_click_batches_change_no_count_and_repeat_no_click(spark, odd, tmp_path, cuts):
    """The stored clicks in one or several micro-batches, the query restarted for each."""
    from eventide.streaming.late import corrected_counts_handler, read_corrected_counts
    log = spark.read.parquet(f"{odd}/click_log.parquet").select("seq", "user_id", "url", "ts_ms").where(VALID_CLICK)
    ranks = [r["seq"] for r in log.select("seq").orderBy("seq").collect()]
    bounds = [ranks[0], *(ranks[c] for c in cuts), ranks[-1] + 1]
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    handler = corrected_counts_handler(f"{out}/late", "url", 10_000, 2_000, 60_000)
    fired = FiredWindows(f"{out}/fired", ["user_id"], 10_000, 2_000, streams.count_window, streams.ACTIVITY_SCHEMA)
    for i, (first, end) in enumerate(zip(bounds, bounds[1:])):
        log.where(F.col("seq").between(first, end - 1)).coalesce(1).write.parquet(f"{src}/b{i}")
        stream = spark.readStream.schema(log.schema).option("recursiveFileLookup", "true").parquet(src)
        finish(jobs.start_batches(stream, f"{out}/ckpt-late", handler, mode="append"))
        visits = stream.select("seq", "user_id", "ts_ms")
        finish(jobs.start_batches(visits, f"{out}/ckpt-fired", fired.handle, mode="append"))
        finish(jobs.start_deduplicated_clicks(stream, f"{out}/clicks", f"{out}/ckpt-clicks"))
    assert assert_same(read_corrected_counts(spark, f"{out}/late", "url", 10_000), odd, lateness.CORRECTED_COUNTS_SQL) > 0
    activity = fired.read(spark, streams.VISIT_SCHEMA)
    assert assert_same(activity, odd, lateness.WATERMARK_WINDOW_ACTIVITY_SQL) > 0
    once = spark.read.schema(jobs.CLICK_TABLE).parquet(f"{out}/clicks").select("seq", "user_id", "url", "ts_ms")
    assert assert_same(once, odd, streams.DEDUPLICATED_CLICKS_SQL) > 0
    late = spark.read.parquet(f"{out}/late/too_late").select("seq", "user_id", "url", "ts_ms")
    assert assert_same(late, odd, lateness.LATE_ROWS_SIDE_OUTPUT_SQL) > 0


def test_followups_wait_for_the_clock(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    schema = "seq long, user_id string, at long"
    # Made-up arrivals in ms; users ask twice for the same time within and across batches.
    batches = [[(1, "a", 1000), (2, "a", 1000), (3, "b", 3000)], [(4, "b", 3000), (5, "a", 7000)], [(6, "c", 9000)]]
    sent = []
    for i, rows in enumerate(batches):
        _drop(spark, rows, schema, src, f"b{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        clicks = stream.withColumn("arrival_ts", F.timestamp_millis("at"))
        finish(jobs.start_append(jobs.clock_followups_stream(clicks, 5_000), f"{out}/rows", f"{out}/ckpt"))
        got = spark.read.parquet(f"{out}/rows").where("kind = 'followup'").collect()
        sent.append(sorted((r["user_id"], r["at_ms"]) for r in got))
    assert sent == [[], [("a", 6000)], [("a", 6000), ("b", 8000)]]
    assert spark.read.parquet(f"{out}/rows").where("kind = 'arrival'").count() == 6


@pytest.mark.parametrize("job, sql", [
    (streams.stream_count_with_lateness, lateness.CORRECTED_COUNTS_SQL),
    (streams.stream_deduplicated_clicks, streams.DEDUPLICATED_CLICKS_SQL),
    (streams.stream_count_window_counts, windows.COUNT_WINDOW_COUNTS_SQL),
    (streams.stream_latest_event_with_ttl, streams.LIVE_EVENT_BEFORE_EACH_CLICK_SQL),
])
def test_click_streams_match_sql(spark, odd, job, sql):
    assert assert_same(job(spark, odd), odd, sql) > 0
