"""Property tests: running aggregates and lateness tiers against short
plain-Python models, on generated inputs (made up for the tests) with the
chunked hot-key path forced."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.operators import lateness, running
from eventide.operators.prefix import HOT_ROWS_CONF

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5)), min_size=1, max_size=40)
TIMES = st.lists(st.integers(0, 200_000), min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def running_model(rows):
    state, out = {}, {}
    for seq, (k, v) in enumerate(rows, 1):
        s = state.setdefault(k, {"sum": 0, "max": None, "min": None, "first": v, "best": None, "least": None})
        s["sum"] += v
        if s["max"] is None or v > s["max"]:
            s["max"], s["best"] = v, seq
        if s["min"] is None or v < s["min"]:
            s["min"], s["least"] = v, seq
        out[seq] = (s["sum"], s["max"], s["min"], s["first"], s["best"], s["least"])
    return out


@SETTINGS
@given(rows=ROWS, hot=st.sampled_from([2, 10**9]))
def test_running_aggregates_match_model(spark, rows, hot):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows, 1)], "seq long, k string, v long")
    order = ["seq"]
    sums = running.running_sum(df, "k", "v", order, out="s", hot_rows=hot)
    maxes = running.running_extreme(df, "k", "v", order, "max", "m", first_of=["v"], hot_rows=hot)
    mins = running.running_extreme(df, "k", "v", order, "min", "m", hot_rows=hot)
    best = running.running_extreme_by(df, "k", "v", order, "max", ["seq"], "b", hot_rows=hot)
    least = running.running_extreme_by(df, "k", "v", order, "min", ["seq"], "l", hot_rows=hot)
    got = {}
    for name, frame, col in [("sum", sums, "s"), ("max", maxes, "m"), ("min", mins, "m"),
                             ("first", maxes, "first_v"), ("best", best, "b_seq"), ("least", least, "l_seq")]:
        for r in frame.collect():
            got.setdefault(r["seq"], {})[name] = r[col]
    model = running_model(rows)
    for seq, want in model.items():
        g = got[seq]
        assert (g["sum"], g["max"], g["min"], g["first"], g["best"], g["least"]) == want


def tier_model(times, size=10_000, delay=2_000, lateness_ms=60_000):
    out, top = [], None
    for t in times:
        wm = None if top is None else top - delay - 1
        end = t - t % size + size
        if wm is None or wm < end - 1:
            tier = "on_time"
        elif wm >= end - 1 + lateness_ms:
            tier = "too_late"
        else:
            tier = "late"
        out.append((wm, tier))
        top = t if top is None else max(top, t)
    return out


@SETTINGS
@given(times=TIMES, hot=st.sampled_from([None, "6"]))
def test_watermark_tiers_match_model(spark, times, hot):
    if hot:
        spark.conf.set(HOT_ROWS_CONF, hot)
    try:
        df = spark.createDataFrame([(i, "u", "./a", t) for i, t in enumerate(times, 1)],
                                   "seq long, user_id string, url string, ts_ms long")
        tiered = lateness.with_tiers(df, 10_000, 2_000, 60_000)
        got = [(r["wm"], r["tier"]) for r in tiered.orderBy("seq").collect()]
        assert got == tier_model(times)
    finally:
        spark.conf.unset(HOT_ROWS_CONF)
