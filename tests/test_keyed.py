"""Keyed functions with state and timers, on tables and on streams across restarts.

The cart actions and orders are made up for the tests.
"""

import random
import tempfile

from eventide.operators.carts import AbandonedCarts
from eventide.operators.keyed import process_ordered
from eventide.plans.streams import finish
from eventide.streaming import jobs
from eventide.streaming.keyed import abandoned_carts_stream

WAIT = 1_800_000
END = 4_102_444_800_000
ACTION, ORDER = "user_id string, ts_ms long, action string", "user_id string, ts_ms long"


def brute_force(carts, orders):
    """One user after another, following the rule to the letter."""
    found = []
    for user in {u for u, _ in carts}:
        opened = None
        rows = sorted([(t, 0) for u, t in carts if u == user] + [(t, 1) for u, t in orders if u == user])
        for t, is_order in [*rows, (END, 1)]:
            if opened and t > opened[0] + WAIT:
                found.append((user, opened[0], opened[0] + WAIT, opened[1]))
                opened = None
            if is_order:
                opened = None
            else:
                opened = (opened[0], opened[1] + 1) if opened else (t, 1)
    return sorted(found)


def sample():
    rng = random.Random(12)
    carts = [("u", 0), ("u", 5), ("u", 1_800_001)]
    orders = [("u", 1_800_000)]
    carts += [(f"v{rng.randrange(6)}", rng.randrange(40_000_000)) for _ in range(150)]
    orders += [(f"v{rng.randrange(6)}", rng.randrange(40_000_000)) for _ in range(60)]
    return carts + carts[-5:], orders


def test_abandoned_carts_of_a_table(spark):
    carts, orders = sample()
    rows = spark.createDataFrame([(u, t, 0) for u, t in carts] + [(u, t, 1) for u, t in orders],
                                 "user_id string, ts_ms long, is_order int")
    found = process_ordered(rows, ["user_id"], ["ts_ms", "is_order"], AbandonedCarts(WAIT), rows_at_once=3)
    got = sorted(map(tuple, found.collect()))
    assert got == brute_force(carts, orders) and ("u", 1_800_001, 3_600_001, 1) in got
    assert process_ordered(rows.limit(0), ["user_id"], ["ts_ms", "is_order"], AbandonedCarts(WAIT)).count() == 0


def test_abandoned_carts_of_two_streams_across_restarts(spark):
    """Both inputs arrive out of order in several batches; timers set in one run fire in a later one."""
    carts, orders = sample()
    root = tempfile.mkdtemp(prefix="run-")

    def arrive(n, part_carts, part_orders):
        spark.createDataFrame([(u, t, "cart") for u, t in part_carts], ACTION).coalesce(1).write.parquet(f"{root}/actions/{n}")
        spark.createDataFrame(part_orders, ORDER).coalesce(1).write.parquet(f"{root}/orders/{n}")

    def run():
        read = spark.readStream.option("recursiveFileLookup", "true")
        out = abandoned_carts_stream(read.schema(ACTION).parquet(f"{root}/actions"), read.schema(ORDER).parquet(f"{root}/orders"),
                                     WAIT, 50_000_000)
        finish(jobs.start_append(out, f"{root}/out", f"{root}/checkpoint"))

    arrive(0, carts[::2], orders[1::2])
    run()
    arrive(1, carts[1::2], orders[::2])
    run()
    arrive(2, [("end", 70_000_000)], [])
    run()
    part_way = spark.read.parquet(f"{root}/out").count()
    arrive(3, [("end", END)], [])
    run()
    got = sorted(map(tuple, spark.read.parquet(f"{root}/out").where("user_id <> 'end'").collect()))
    assert got == brute_force(carts, orders) and 0 < part_way < len(got)
