"""Per-key state kept by stream jobs, computed over stored logs.

* :func:`latest_with_ttl`: each key's latest row, if the key was written to
  within a time-to-live before ``as_of`` (a value store with expiry);
* :func:`event_history`: each key's rows in arrival order (a list store);
* :func:`periodic_count`: cumulative counts reported at deadlines that each
  key's own rows arm (a counter with an event-time timer).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.prefix import Prefix, count_so_far, hot_key_rows, running_aggregate
from eventide.operators.windows import session_ids
from eventide.session import materialize


def latest_with_ttl(df: DataFrame, key: str, ttl_ms: int, as_of=None, arrival: str = "arrival_ts",
                    order: str = "seq", carry: tuple[str, ...] = ("seq", "url", "ts_ms")) -> DataFrame:
    """Keys with a row arriving in ``(as_of - ttl, as_of]`` and their latest
    row by ``order``.  ``as_of`` defaults to the latest arrival in ``df``.

    The arrival filter is pushed to the scan; the latest row is a ``max_by``
    that Spark combines map-side, so a hot key does not gather its rows.
    """
    if as_of is None:
        as_of = df.agg(F.max(arrival)).first()[0]
    if as_of is None:
        return df.select(key, *carry).limit(0)
    as_of_col = F.lit(as_of).cast("timestamp")
    recent = df.where(
        (F.col(arrival) <= as_of_col)
        & (F.col(arrival) > as_of_col - F.expr(f"INTERVAL {int(ttl_ms)} MILLISECONDS"))
    )
    best = recent.groupBy(key).agg(
        F.max_by(F.struct(*carry), F.col(order)).alias("__latest")
    )
    return best.select(key, *[F.col(f"__latest.{c}").alias(c) for c in carry])


def event_history(df: DataFrame, key: str, order: str = "seq",
                  fields: tuple[str, ...] = ("seq", "url", "ts_ms")) -> DataFrame:
    """One row per key: ``n`` and ``history``, its rows sorted by ``order``.

    The list grows with the key's history, as an unbounded list state would;
    use :func:`event_history_pages` where keys can hold a large share of rows.
    """
    items = F.struct(*[F.col(c) for c in ([order] + [f for f in fields if f != order])])
    res = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(items)).alias("__h")
    )
    return res.select(
        key, "n",
        F.transform("__h", lambda s: F.struct(*[s[c].alias(c) for c in fields])).alias("history"),
    )


def event_history_pages(df: DataFrame, key: str, order: str = "seq", page_rows: int = 10_000,
                        fields: tuple[str, ...] = ("seq", "url", "ts_ms"),
                        hot_rows: int | None = None) -> DataFrame:
    """The same history cut into pages of at most ``page_rows`` rows:
    ``(key, page, history)``, so no single row or task holds a hot key's list."""
    pos = running_aggregate(df, [key], [order], {"__k": count_so_far()}, hot_rows=hot_rows)
    paged = pos.withColumn("page", F.expr(f"(__k - 1) div {int(page_rows)}"))
    items = F.struct(*[F.col(c) for c in ([order] + [f for f in fields if f != order])])
    res = paged.groupBy(key, "page").agg(F.sort_array(F.collect_list(items)).alias("__h"))
    return res.select(
        key, "page",
        F.transform("__h", lambda s: F.struct(*[s[c].alias(c) for c in fields])).alias("history"),
    )


def _deadline_chains(period_ms: int, key: str, ts_ms: str):
    """``mapInPandas`` body: rows arrive sorted by (key, stretch, time); the
    chain state (pending deadline, count so far) is carried across batches so
    no stretch is ever held in memory as a whole."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur, user, deadline, count = None, None, None, 0
        for pdf in batches:
            out_u, out_d, out_c = [], [], []
            ts = pdf[ts_ms].to_numpy(dtype=np.int64)
            users = pdf[key].to_numpy(dtype=object)
            starts = pdf["session_start"].to_numpy(dtype=np.int64)
            before = pdf["__before"].to_numpy(dtype=np.int64)
            n = len(ts)
            change = np.flatnonzero((users[1:] != users[:-1]) | (starts[1:] != starts[:-1])) + 1
            bounds = [0, *change.tolist(), n]
            for a, b in zip(bounds[:-1], bounds[1:]):
                if a == b:
                    continue
                k = (users[a], int(starts[a]))
                if k != cur:
                    if deadline is not None:
                        out_u.append(user), out_d.append(deadline), out_c.append(count)
                    cur, user, deadline, count = k, users[a], None, int(before[a])
                i = a
                while i < b:
                    if deadline is None:
                        deadline = int(ts[i]) + period_ms
                    j = max(i, int(np.searchsorted(ts[a:b], deadline, side="right")) + a)
                    count += j - i
                    i = j
                    if i < b:
                        out_u.append(user), out_d.append(deadline), out_c.append(count)
                        deadline = None
            if out_u:
                yield pd.DataFrame({key: out_u, "deadline": out_d, "cnt": out_c})
        if deadline is not None:
            yield pd.DataFrame({key: [user], "deadline": [deadline], "cnt": [count]})

    return run


def periodic_count(df: DataFrame, key: str, period_ms: int, ts_ms: str = "ts_ms",
                   order: str = "seq", hot_rows: int | None = None) -> DataFrame:
    """Cumulative row counts per key at deadlines its own rows arm.

    A key's first row arms ``ts + period``; the report at a deadline counts
    every row of the key with ``ts <= deadline``; the first row after it arms
    the next one, and the last armed deadline is reported too.

    A gap longer than the period always re-arms, so the key's rows are first
    cut at such gaps into stretches (a distributed, skew-safe session pass).
    A stretch spanning at most one period has exactly one deadline and is
    answered by aggregation alone.  Only longer stretches run the deadline
    chain: their rows are partitioned by (key, stretch), sorted by time and
    scanned once per partition in Arrow batches.  A stretch with more rows than
    the hot-key threshold (a crawler that never pauses) is solved with joins by
    :func:`_split_chains`.  The count of the key's rows before each stretch
    comes from a running sum over the stretch table.
    """
    tagged = materialize(session_ids(df, key, period_ms, ts_ms, order, hot_rows=hot_rows)
                         .select(key, "session_start", ts_ms, order), "stretch-rows")
    stretches = tagged.groupBy(key, "session_start").agg(
        F.count(F.lit(1)).alias("__rows"), F.max(ts_ms).alias("__last"))
    offsets = running_aggregate(
        stretches, [key], ["session_start"],
        {"__upto": Prefix("sum", F.col("__rows"))}, hot_rows=hot_rows,
    ).select(key, "session_start", "__last", "__rows",
             (F.col("__upto") - F.col("__rows")).alias("__before"), "__upto")
    short = offsets.where(F.col("__last") - F.col("session_start") <= period_ms).select(
        key, (F.col("session_start") + period_ms).alias("deadline"), F.col("__upto").alias("cnt"))
    long_keys = offsets.where(F.col("__last") - F.col("session_start") > period_ms).select(
        key, "session_start", "__before", "__rows", "__last")
    rows = tagged.select(key, "session_start", ts_ms, order).join(
        long_keys, [key, "session_start"], "inner")
    hot = hot_key_rows(df, hot_rows)
    scanned = (
        rows.where(F.col("__rows") <= hot)
        .repartition(F.col(key), F.col("session_start"))
        .sortWithinPartitions(key, "session_start", ts_ms, order)
        .mapInPandas(_deadline_chains(period_ms, key, ts_ms), f"{key} string, deadline bigint, cnt bigint")
    )
    counted = short.unionByName(scanned)
    if stretches.where(F.col("__rows") > hot).isEmpty():
        return counted
    return counted.unionByName(_split_chains(rows.where(F.col("__rows") > hot), key, ts_ms, period_ms, hot))


def _split_chains(rows: DataFrame, key: str, ts_ms: str, period_ms: int, hot_rows: int) -> DataFrame:
    """The deadline chain of stretches too large for one task.

    Every distinct time gets the deadline it would arm, the count at that deadline and the first
    time after it.  Two running aggregates backwards in time give the last two.  The times that do
    arm a deadline are those reached from the stretch's first one.  Each round doubles the steps
    that a link spans, so their number is the logarithm of the longest chain.
    """
    stretch = [key, "session_start"]
    times = rows.groupBy(*stretch, ts_ms).agg(
        F.count(F.lit(1)).alias("__n"), F.first(F.col("__before") + F.col("__rows")).alias("__upto"))
    here = F.struct((-F.col(ts_ms)).alias("__back"), F.lit(1).alias("__kind"), F.col("__n").alias("__at"))
    armed = F.struct((-F.col(ts_ms) - period_ms).alias("__back"), F.lit(0).alias("__kind"), F.lit(0).cast("long").alias("__at"))
    marks = times.select(*stretch, ts_ms, "__upto", F.inline(F.array(here, armed)))
    # a deadline precedes a click of the same time here, so that the click does not lie after it
    seen = running_aggregate(marks, stretch, ["__back", "__kind", ts_ms], {
        "__later": Prefix("sum", F.col("__at")),
        "__next": Prefix("min", F.when(F.col("__kind") == 1, F.col(ts_ms))),
    }, hot_rows=hot_rows)
    links = materialize(seen.where("__kind = 0").select(
        *stretch, ts_ms, "__next", (F.col("__upto") - F.col("__later")).alias("cnt")), "deadline-links")

    jumps = links.where("__next IS NOT NULL").select(*stretch, ts_ms, "__next")
    reached = links.where(F.col(ts_ms) == F.col("session_start")).select(*stretch, ts_ms)
    while not jumps.isEmpty():
        further = reached.join(jumps, [*stretch, ts_ms]).select(*stretch, F.col("__next").alias(ts_ms))
        reached = materialize(reached.union(further), "deadlines")
        onward = jumps.select(*stretch, F.col(ts_ms).alias("__next"), F.col("__next").alias("__after"))
        jumps = materialize(jumps.join(onward, [*stretch, "__next"]).select(
            *stretch, ts_ms, F.col("__after").alias("__next")), "deadline-links")
    return links.join(reached, [*stretch, ts_ms]).select(
        key, (F.col(ts_ms) + period_ms).alias("deadline"), "cnt")
