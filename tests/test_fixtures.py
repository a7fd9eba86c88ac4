"""Small inputs against plain Python models of what each operator means.

The shop, its visitors and their orders were invented for these tests.
"""

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from eventide.functions.text import event_record, parse_click_line, space_tokens
from eventide.operators import joins, lateness, layout, ranking, running, transforms, windows, words
from eventide.sinks.external import batch_numbers, latest_per_field, search_documents

CLICK = "seq long, user_id string, url string, ts_ms long"
# Two windows of ten seconds, a click on their border, equal times, and late clicks.
VISITS = [
    (1, "ivo", "./maps", 400), (2, "noor", "./tents?size=2", 9_999), (3, "ivo", "./boots", 10_000),
    (4, "lena", "./maps", 10_000), (5, "noor", "./maps", 7_250), (6, "ivo", "./tents?size=4", 19_999),
    (7, "ivo", "./boots", 3_100), (8, "lena", "./boots", 12_700), (9, "ivo", "./maps", 14_000),
    (10, "noor", "./stoves", 400), (11, "ivo", "./stoves", 18_050),
]


def visits(spark):
    return windows.with_event_time(spark.createDataFrame(VISITS, CLICK))


def windows_of(ts, size, slide):
    """Start of every window that holds a time."""
    last = ts // slide * slide
    return [start for start in range(last, ts - size, -slide)]


def test_word_count_and_running_count(spark):
    text = ["red kite", "kite red red", "", "owl"]
    lines = spark.createDataFrame(list(enumerate(text)), "line_id long, line string")
    totals = {r["word"]: r["cnt"] for r in words.word_count(lines).collect()}
    assert totals == Counter(w for line in text for w in line.split(" "))
    run = words.running_word_count(lines).where("word = 'red'").collect()
    assert sorted(r["cnt"] for r in run) == [1, 2, 3]


def test_space_tokens_follow_jvm_split(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("a\tb",), ("hello \r",)], "line string")
    got = [r[0] for r in df.select(space_tokens("line")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["a\tb"], ["hello", "\r"]]


def test_parse_click_line(spark):
    # Made-up feed lines covering the malformed shapes of the raw click feed.
    lines = ["a, ./x , 5,extra", "a,./x", "a,./x,soon", "\tb\t,\t./y,\t+7\t", "c,./z,1.7e12",
             "c,./z,123ms", "d，./w，9", ",,-3", "e,./v,99999999999999999999", "f,./u \u2028,8"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r[0]) for r in df.select(parse_click_line("line")).collect()]
    assert got[0] == ("a", "./x", 5, True)
    assert got[3] == ("b", "./y", 7, True)
    assert got[7] == ("", "", -3, True)
    assert got[9] == ("f", "./u \u2028", 8, True)
    for i in (1, 2, 4, 5, 6, 8):
        assert got[i] == (None, None, None, False), lines[i]


def test_event_records_and_documents(spark):
    df = spark.createDataFrame(VISITS + [(12, "ada", None, None)], CLICK)
    recs = [r[0] for r in df.orderBy("seq").select(event_record("user_id", "url", "ts_ms")).collect()]
    assert recs[0] == "Event(ivo,./maps,400)" and recs[-1] == "Event(ada,null,null)"
    docs = {r["doc_id"]: json.loads(r["doc"]) for r in search_documents(df, "user_id", "url", "seq").collect()}
    assert docs["8"] == {"lena": "./boots"} and docs["12"] == {"ada": None}
    latest = latest_per_field(df.where("url is not null"), "user_id", "url", "seq").collect()
    assert {r["user_id"]: r["url"] for r in latest} == {user: url for _, user, url, _ in VISITS}
    sizes = batch_numbers(df.where("seq <= 11"), ["seq"], 4).groupBy("batch_no").count().orderBy("batch_no").collect()
    assert [r["count"] for r in sizes] == [4, 4, 3]


def test_windows_match_a_plain_model(spark):
    df = visits(spark)
    counts = {(r["user_id"], r["window_start"]): r["cnt"] for r in windows.window_count(df, ["user_id"], 10_000).collect()}
    assert counts == Counter((user, ts // 10_000 * 10_000) for _, user, _, ts in VISITS)

    users, views = defaultdict(set), Counter()
    for _, user, _, ts in VISITS:
        for start in windows_of(ts, 10_000, 2_000):
            users[start].add(user)
            views[start] += 1
    ratio = {r["window_start"]: r["pv_per_uv"] for r in windows.window_pv_per_uv(df, "user_id", 10_000, 2_000).collect()}
    assert ratio == {start: views[start] / len(users[start]) for start in views}
    uv = {r["window_start"]: r["uv"] for r in windows.window_distinct(df, "user_id", 10_000).collect()}
    assert uv == {start: len(users[start]) for start in (0, 10_000)}

    pages = defaultdict(Counter)
    for _, _, url, ts in VISITS:
        for start in windows_of(ts, 10_000, 5_000):
            pages[start][url] += 1
    best = {(start, -n, url) for start, c in pages.items() for n, url in
            [(n, url) for n, url in sorted(((n, u) for u, n in c.items()), key=lambda x: (-x[0], x[1]))[:2]]}
    top = ranking.top_n_per_window(df, "url", 2, 10_000, 5_000)
    assert {(r["window_start"], -r["cnt"], r["url"]) for r in top.collect()} == best
    report = ranking.top_n_report(top).where("window_start = 10000").first()["report"]
    assert report == "window: [10000, 20000)\nNo.1 url: ./boots views: 2\nNo.2 url: ./maps views: 2"


def test_window_and_session_boundaries(spark):
    df = windows.with_event_time(spark.createDataFrame(
        [(1, "u", "./a", 9999), (2, "u", "./a", 10000)], CLICK))
    assert windows.window_count(df, ["user_id"], 10_000).count() == 2
    s = spark.createDataFrame([(1, "u", "./a", 0), (2, "u", "./a", 10000), (3, "u", "./a", 20001)], CLICK)
    got = sorted(tuple(r) for r in windows.sessions(s, "user_id", 10_000).collect())
    assert got == [("u", 0, 20000, 2), ("u", 20001, 30001, 1)]


def test_running_aggregates(spark):
    values = [("p", 7), ("q", -2), ("p", 7), ("p", 9), ("q", 0), ("p", 1)]
    kv = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(values)], "seq long, k string, v long")
    so_far = [[v for k, v in values[: i + 1] if k == values[i][0]] for i in range(len(values))]

    def col(df, c):
        return [r[c] for r in df.orderBy("seq").collect()]

    assert col(running.running_sum(kv, "k", "v", ["seq"], out="s"), "s") == list(map(sum, so_far))
    assert col(running.running_extreme(kv, "k", "v", ["seq"], "max", "m"), "m") == list(map(max, so_far))
    assert col(running.running_extreme(kv, "k", "v", ["seq"], "min", "m"), "m") == list(map(min, so_far))
    labels = spark.createDataFrame(
        [(1, "x", "p", 3), (2, "x", "q", 5), (3, "x", "r", 5), (4, "x", "s", 1), (5, "x", "t", 1)],
        "seq long, k string, label string, v long")
    carried = running.running_extreme(labels, "k", "v", ["seq"], "max", "m", first_of=["label"])
    best_row = running.running_extreme_by(labels, "k", "v", ["seq"], "max", ["label"], "best")
    least_row = running.running_extreme_by(labels, "k", "v", ["seq"], "min", ["label"], "least")
    assert "".join(col(carried, "first_label")) == "ppppp"
    assert "".join(col(best_row, "best_label")) == "pqqqq"
    assert "".join(col(least_row, "least_label")) == "pppss"


def test_keyed_state_examples(spark):
    df = spark.createDataFrame(VISITS, CLICK)
    first = running.running_first(df, "user_id", "url", ["seq"], "first_url").where("seq = 8").first()
    assert (first["first_url"], first["ts_ms"]) == ("./maps", 12_700)
    avg = running.every_nth_average(df, "user_id", "ts_ms", ["seq"], 5).collect()
    own = [ts for _, user, _, ts in VISITS if user == "ivo"]
    assert [(r["user_id"], r["avg_ts_ms"]) for r in avg] == [("ivo", sum(own[:5]) // 5)]
    ten = spark.createDataFrame([(i, "u", "./a", i * 1000) for i in range(1, 11)], CLICK)
    assert [r["avg_ts_ms"] for r in running.every_nth_average(ten, "user_id", "ts_ms", ["seq"], 5).orderBy("k").collect()] == [3000, 5500]
    cw = running.count_window(ten, "user_id", ["seq"], 10, 2).orderBy("k").collect()
    assert [(r["k"], r["cnt"]) for r in cw] == [(2, 2), (4, 4), (6, 6), (8, 8), (10, 10)]


def test_union_and_partition_layout(spark):
    halls = spark.createDataFrame([(12,), (40,)], "seats int")
    trains = spark.createDataFrame([(5_000_000_000,)], "metres long")
    u = transforms.union_mapped(halls, trains, [F.concat(F.lit("hall "), F.col("seats")).alias("s")],
                                [F.concat(F.lit("train "), F.col("metres")).alias("s")])
    assert sorted(r[0] for r in u.collect()) == ["hall 12", "hall 40", "train 5000000000"]
    seven = spark.createDataFrame([(i,) for i in range(1, 8)], "seq long")
    placed = layout.partition_by_id(seven, 2).collect()
    assert all(r["part"] == r["seq"] % 2 for r in placed)


def test_joins_match_a_plain_model(spark):
    orders = [("ivo", "tent", 30_000), ("lena", "boots", 4_999), ("noor", "stove", 30_000), ("ivo", "map", 31_000)]
    looks = [("ivo", 24_999), ("ivo", 25_000), ("ivo", 40_000), ("ivo", 40_001), ("lena", 0), ("lena", 14_999),
             ("noor", 15_000), ("ada", 30_000)]
    left = spark.createDataFrame(orders, "user_id string, item string, ots long")
    right = spark.createDataFrame(looks, "user_id string, cts long")
    near = joins.interval_join(left, right, "user_id", -5_000, 10_000, "ots", "cts").collect()
    assert sorted((r["item"], r["cts"]) for r in near) == sorted(
        (item, c) for u, item, o in orders for v, c in looks if u == v and -5_000 <= c - o <= 10_000)
    same = joins.window_join(left, right, "user_id", 5_000, "ots", "cts").collect()
    assert sorted((r["item"], r["cts"]) for r in same) == sorted(
        (item, c) for u, item, o in orders for v, c in looks if u == v and o // 5_000 == c // 5_000)

    shop = spark.createDataFrame([("k1", "web", 100), ("k2", "web", 100), ("k3", "app", 100)], "order_id string, ch string, left_ts_ms long")
    bank = spark.createDataFrame([("k1", 5_100), ("k2", 5_101), ("k4", 100)], "order_id string, right_ts_ms long")
    status = sorted((r["order_id"], r["status"]) for r in joins.reconcile(shop, bank, "order_id", 5_000).collect())
    assert status == [("k1", "matched"), ("k2", "missing_left"), ("k2", "missing_right"), ("k3", "missing_right"), ("k4", "missing_left")]


def test_action_patterns_follow_rule_versions(spark):
    actions = spark.createDataFrame(
        [(1, "ivo", "fav", 50), (2, "lena", "fav", 60), (3, "ivo", "cart", 70), (4, "lena", "view", 80),
         (5, "ivo", "view", 90)], "seq long, user_id string, action string, ts_ms long")
    rules = spark.createDataFrame(
        [(1, "fav", "cart", 0), (2, "fav", "view", 75), (3, "cart", "view", 91)],
        "rule_id long, action1 string, action2 string, f long",
    ).select("rule_id", "action1", "action2", F.timestamp_millis("f").alias("active_from"))
    found = joins.match_pattern(actions, rules).collect()
    assert sorted((r["user_id"], r["seq"], r["rule_id"]) for r in found) == [("ivo", 3, 1), ("lena", 4, 2)]


def test_late_data_tiers_and_corrections(spark):
    ts = [2_500, 11_000, 13_000, 4_000, 90_000, 4_000, 19_500]
    df = spark.createDataFrame([(i, "ivo", "./maps", t) for i, t in enumerate(ts, 1)], CLICK)
    tiers = lateness.with_tiers(df, 10_000, 2_000, 70_000).orderBy("seq").collect()
    assert [r["wm"] for r in tiers] == [None, 499, 8_999, 10_999, 10_999, 87_999, 87_999]
    assert [r["tier"] for r in tiers] == ["on_time", "on_time", "on_time", "late", "on_time", "too_late", "late"]
    out = sorted((r["window_start"], r["kind"], r["at_seq"] or 0, r["cnt"]) for r in
                 lateness.count_with_lateness(df, "url", 10_000, 2_000, 70_000).collect())
    assert out == [(0, "close", 3, 1), (0, "late", 4, 2), (10_000, "close", 5, 2),
                   (10_000, "late", 7, 3), (90_000, "close", 0, 1)]
