"""Stateful functions handle many keys in a call and hold one slice of their output at a time.

The store, clock and clicks are made up for the tests.
"""

import pandas as pd
from pyspark.sql.types import StructType

from eventide.operators.carts import AbandonedCarts
from eventide.streaming.groups import key_by_key
from eventide.streaming.jobs import DeadlineReports, LatestWithExpiry, RunningTotals
from eventide.streaming.keyed import OrderedRows


class Store:
    """One value or map state."""

    def __init__(self):
        self.value, self.entries = None, {}

    exists = lambda self: self.value is not None
    get = lambda self: self.value
    clear = lambda self: setattr(self, "value", None)
    getValue = lambda self, key: self.entries.get(key)
    removeKey = lambda self, key: self.entries.pop(key)

    def update(self, value):
        self.value = value

    def updateValue(self, key, value):
        self.entries[key] = value


class Handle:
    def __init__(self, watermark=0):
        self.timers, self.watermark = set(), watermark

    getValueState = lambda self, name, schema: Store()
    getMapState = lambda self, name, key, value: Store()
    registerTimer = lambda self, at: self.timers.add(at)
    deleteTimer = lambda self, at: self.timers.discard(at)
    getCurrentWatermarkInMs = lambda self: self.watermark
    getExpiryTimeInMs = lambda self: min(self.timers)


def run(processor, rows, handle=None):
    handle = handle or Handle()
    processor.init(handle)
    return list(processor.handleInputRows((0,), iter([rows]), handle))


def test_a_busy_users_totals_come_in_slices():
    n = 120_000
    rows = pd.DataFrame({"key": ["u"] * n + ["v"], "seq": [*range(n, 0, -1), 5], "value": 1})
    frames = run(RunningTotals(), rows)
    assert max(map(len, frames)) <= 50_000
    out = pd.concat(frames)
    assert out.loc[out["key"] == "u", "cnt"].tolist() == list(range(1, n + 1)) and out.loc[out["key"] == "v", "cnt"].tolist() == [1]


def test_users_of_one_call_find_their_own_latest_click():
    rows = pd.DataFrame({"user_id": ["a", "b", "a", "b"], "seq": [1, 2, 3, 4], "url": ["x", None, "y", "z"],
                         "ts_ms": [1, None, 3, 4], "arrival_us": [0, 1, 9, 11]})
    processor, handle = LatestWithExpiry(10), Handle()
    found = pd.concat(run(processor, rows, handle)).astype(object)
    found = found.where(found.notna(), None).sort_values("seq")
    assert [tuple(r) for r in found.itertuples(index=False)] == [
        (1, "a", None, None, None), (2, "b", None, None, None), (3, "a", 1, "x", 1), (4, "b", None, None, None)]
    handle.watermark = 1
    list(processor.handleExpiredTimer((0,), handle, handle))
    assert not processor.latest.exists()


def _ordered(fn, schema, order, rows):
    processor, handle = OrderedRows(fn, ["user_id"], order, StructType.fromDDL(schema), 1000), Handle()
    assert run(processor, rows, handle) == []
    handle.watermark = 10_000_000
    return sorted(r for f in processor.handleExpiredTimer((0,), handle, handle) for r in f.itertuples(index=False, name=None))


def test_users_of_one_call_have_their_own_deadlines(spark):
    rows = pd.DataFrame({"user_id": ["a", "b", "a", "a"], "ts_ms": [5000, 900, 14_000, 16_000]})
    found = _ordered(DeadlineReports(10_000), "user_id string, ts_ms long", ["ts_ms"], rows)
    assert found == [("a", 15_000, 2), ("a", 26_000, 3), ("b", 10_900, 1)]


def test_users_of_one_call_have_their_own_carts(spark):
    rows = pd.DataFrame({"user_id": ["a", "b", "a", "b"], "ts_ms": [1, 2, 3, 4], "is_order": [0, 0, 0, 1]})
    found = _ordered(AbandonedCarts(1000), "user_id string, ts_ms long, is_order int", ["ts_ms", "is_order"], rows)
    assert found == [("a", 1, 1001, 2)]


def test_slices_leave_no_click_out_and_keep_each_users_order():
    rows = pd.DataFrame({"key": ["u", "v"] * 60_000, "seq": range(120_000, 0, -1), "value": None})
    parts = list(key_by_key(iter([rows[:70_000], rows[70_000:]]), ["key", "seq"], "seq"))
    assert [len(p) for p in parts] == [50_000, 50_000, 20_000]
    out = pd.concat(parts)
    assert sorted(out["seq"]) == list(range(1, 120_001))
    assert all(g.is_monotonic_increasing for _, g in out.groupby("key")["seq"])
