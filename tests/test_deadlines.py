"""Deadline reports against a plain-Python model, including stretches long
enough to be solved in parallel chunks.  The random clicks are made up for
the tests."""

import random

import pytest

from eventide.operators.state import periodic_count
from tests.oracle import assert_same

PERIOD = 10_000


def model(times_by_user):
    out = []
    for user, times in times_by_user.items():
        times = sorted(times)
        i = 0
        while i < len(times):
            d = times[i] + PERIOD
            j = i
            while j < len(times) and times[j] <= d:
                j += 1
            out.append((user, d, j))
            i = j
    return sorted(out)


def dense_clicks(seed, users=3, rows=400):
    rng = random.Random(seed)
    data, seq = {}, 0
    rows_out = []
    for u in range(users):
        t = rng.randint(0, 50_000)
        times = []
        for _ in range(rows):
            # Mostly short gaps, with ties, exact-period gaps and a rare break.
            t += rng.choice([0, 1, 500, 3000, 9999, PERIOD, PERIOD + 1, 2500, 4000, 40_000])
            times.append(t)
            seq += 1
            rows_out.append((seq, f"user-{u}", "./p", t))
        rng.shuffle(rows_out)
        data[f"user-{u}"] = times
    return rows_out, data


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("hot", [10**9, 50, 3])
def test_periodic_count_matches_model(spark, seed, hot):
    rows, data = dense_clicks(seed)
    df = spark.createDataFrame(rows, "seq long, user_id string, url string, ts_ms long")
    got = sorted(tuple(r) for r in periodic_count(df, "user_id", PERIOD, hot_rows=hot).collect())
    assert got == model(data)


def test_split_chains_on_the_odd_tables(spark, odd):
    from eventide.plans.running import PERIODIC_USER_PV_SQL
    from eventide.plans.common import clicks
    log = clicks(spark, odd, with_ts=False).select("seq", "user_id", "ts_ms")
    assert assert_same(periodic_count(log, "user_id", PERIOD, hot_rows=3), odd, PERIODIC_USER_PV_SQL) > 0
