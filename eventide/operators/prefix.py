"""Running aggregates in a row order, split so that no key needs one task.

A running aggregate ("the total so far at each row") is an analytic window with
frame ``UNBOUNDED PRECEDING .. CURRENT ROW`` partitioned by key.  Spark runs
each window partition in a single task, so a key holding a large share of the
rows (a crawler, ``./home``, a very common word) would be processed serially,
and a keyless running aggregate would put the whole table into one task.

``running_aggregate`` keeps every aggregate decomposable (sum, min, max; first
and last are min and max of ``struct(order..., value)``) and runs them in two
levels:

1. Keys with more than ``hot_rows`` rows are found with one partial-aggregated
   pass over the keys.  Their rows are range-partitioned by key and order and
   stored with the number of their range.  Other keys are windowed as they are.
   Without keys the whole input is cut into ranges.
2. The window runs per ``(key, range)``.  Each range has one total per key; those
   are rolled up over earlier ranges and added back.

Spark samples the ranges, so they are even however the order values are spread.
The result has one row per input row, equal to the plain window result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import materialize

HOT_ROWS_CONF = "eventide.hotKeyRows"
DEFAULT_HOT_ROWS = 1_000_000
# Hot-key tables up to this many keys are broadcast; the count is checked first.
BROADCAST_KEYS = 100_000

_AGG = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Prefix:
    """One running aggregate: ``kind`` is ``sum``, ``min`` or ``max``."""

    kind: str
    expr: Column


def count_so_far() -> Prefix:
    return Prefix("sum", F.lit(1).cast("long"))


def latest_of(order: Sequence[str], value: Column) -> Prefix:
    """The value of the latest row so far (read the ``v`` field of the result)."""
    return Prefix("max", F.struct(*[F.col(c) for c in order], value.alias("v")))


def earliest_of(order: Sequence[str], value: Column) -> Prefix:
    """The value of the earliest row so far (read the ``v`` field of the result)."""
    return Prefix("min", F.struct(*[F.col(c) for c in order], value.alias("v")))


def hot_key_rows(df: DataFrame, hot_rows: int | None = None) -> int:
    """Row count above which a key is split: ``hot_rows`` if given, else the
    session setting ``eventide.hotKeyRows``."""
    if hot_rows is not None:
        return hot_rows
    return int(df.sparkSession.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """The keys to split: a stored table of ``count`` rows, or none."""

    count: int
    keys: DataFrame | None = None


def find_hot_keys(df: DataFrame, keys: Sequence[str], hot_rows: int | None = None,
                  size: Column | None = None) -> HotKeys:
    """Keys with more than ``hot_rows`` rows, for several running aggregates over the same rows.

    ``size`` is an aggregate that gives a key's rows, if those are made from ``df`` later on.
    """
    sizes = df.groupBy(*keys).agg((F.count(F.lit(1)) if size is None else size).alias("__n"))
    hot = sizes.where(F.col("__n") > hot_key_rows(df, hot_rows)).select(*keys)
    count = hot.dropna().count()
    return HotKeys(count, materialize(hot, "hot-keys") if count else None)


def _combine(kind: str, before: Column, within: Column) -> Column:
    if kind == "sum":
        return (
            F.when(before.isNull(), within)
            .when(within.isNull(), before)
            .otherwise(before + within)
        )
    return F.least(before, within) if kind == "min" else F.greatest(before, within)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, Prefix],
    *,
    exclusive: bool = False,
    hot_rows: int | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add one column per entry of ``aggs``: its aggregate over the key's rows
    up to this row in ``order`` (or strictly before it when ``exclusive``).

    ``order`` must identify rows uniquely within a key.  ``hot_keys`` saves counting the keys again
    if :func:`find_hot_keys` did so.
    """
    keys, order = list(keys), list(order)
    values = {name: f"__v{i}" for i, name in enumerate(aggs)}
    out_cols = [F.col(f"`{c}`") for c in df.columns]
    base = df.select(*out_cols, *[a.expr.alias(values[n]) for n, a in aggs.items()])
    frame_end = -1 if exclusive else Window.currentRow

    def within(frame_keys: list[str]) -> list[Column]:
        w = Window.partitionBy(*frame_keys).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        return [_AGG[a.kind](F.col(values[n])).over(w).alias(f"__in_{n}") for n, a in aggs.items()]

    def by_range(rows: DataFrame) -> DataFrame:
        tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ranged = materialize(  # both uses below must see the same ranges
            rows.repartitionByRange(tasks, *keys, *order).withColumn("__range", F.spark_partition_id()), "ranges")
        totals = ranged.groupBy(*keys, "__range").agg(
            *[_AGG[a.kind](F.col(values[n])).alias(f"__t_{n}") for n, a in aggs.items()])
        earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
        before = totals.select(
            *keys, "__range",
            *[_AGG[a.kind](F.col(f"__t_{n}")).over(earlier).alias(f"__p_{n}") for n, a in aggs.items()])
        inner = ranged.select(*out_cols, "__range", *within([*keys, "__range"]))
        return inner.join(before, [*keys, "__range"]).select(
            *out_cols,
            *[_combine(a.kind, F.col(f"__p_{n}"), F.col(f"__in_{n}")).alias(n) for n, a in aggs.items()])

    if not keys:
        return by_range(base)
    found = hot_keys or find_hot_keys(df, keys, hot_rows)
    if not found.count:
        return base.select(*out_cols, *[c.alias(n) for c, n in zip(within(keys), aggs)])
    hot = F.broadcast(found.keys) if found.count <= BROADCAST_KEYS else found.keys
    cold = base.join(hot, keys, "left_anti")
    return cold.select(*out_cols, *[c.alias(n) for c, n in zip(within(keys), aggs)]).union(
        by_range(base.join(hot, keys, "left_semi")))
