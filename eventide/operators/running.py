"""Per-key running aggregates: one output row per input row, in a given order.

Each function adds the aggregate over the key's rows up to and including the
current one.  ``order`` lists columns that order rows uniquely within a key;
its first column must be integral.  All of them go through
:func:`eventide.operators.prefix.running_aggregate`, so hot keys are split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.prefix import (
    Prefix,
    count_so_far,
    earliest_of,
    latest_of,
    running_aggregate,
)


def running_sum(df: DataFrame, key: str, value: str, order: Sequence[str],
                out: str = "running_sum", hot_rows: int | None = None) -> DataFrame:
    return running_aggregate(df, [key], order, {out: Prefix("sum", F.col(value))}, hot_rows=hot_rows)


def running_extreme(df: DataFrame, key: str, value: str, order: Sequence[str], kind: str,
                    out: str, first_of: Sequence[str] = (), hot_rows: int | None = None) -> DataFrame:
    """Running ``max`` or ``min`` of ``value``; columns in ``first_of`` are
    carried from the key's first row, as a rolling max/min keeps them."""
    aggs = {out: Prefix(kind, F.col(value))}
    for c in first_of:
        aggs[f"first_{c}"] = earliest_of(order, F.col(c))
    res = running_aggregate(df, [key], order, aggs, hot_rows=hot_rows)
    return res.select(
        *df.columns, out, *[F.col(f"first_{c}.v").alias(f"first_{c}") for c in first_of]
    )


def running_extreme_by(df: DataFrame, key: str, value: str, order: Sequence[str], kind: str,
                       carry: Sequence[str], prefix: str, hot_rows: int | None = None) -> DataFrame:
    """The whole winning row so far: greatest (``kind='max'``) or least
    ``value``, the earliest row in ``order`` winning ties.  Carried columns
    come out as ``<prefix>_<column>``."""
    rank_value = F.col(value) if kind == "min" else -F.col(value)
    best = F.struct(rank_value.alias("r"), *[F.col(c) for c in order],
                    *[F.col(c).alias(f"c_{c}") for c in carry])
    res = running_aggregate(df, [key], order, {"__best": Prefix("min", best)}, hot_rows=hot_rows)
    return res.select(
        *df.columns, *[F.col(f"__best.c_{c}").alias(f"{prefix}_{c}") for c in carry]
    )


def running_count(df: DataFrame, key: str, order: Sequence[str], out: str = "cnt",
                  hot_rows: int | None = None) -> DataFrame:
    """How many rows the key has had so far (1, 2, ... in ``order``)."""
    return running_aggregate(df, [key], order, {out: count_so_far()}, hot_rows=hot_rows)


def running_first(df: DataFrame, key: str, value: str, order: Sequence[str], out: str,
                  hot_rows: int | None = None) -> DataFrame:
    """The value of the key's first row beside every row."""
    res = running_aggregate(df, [key], order, {"__f": earliest_of(order, F.col(value))},
                            hot_rows=hot_rows)
    return res.select(*df.columns, F.col("__f.v").alias(out))


def previous_value(df: DataFrame, key: str, value: str, order: Sequence[str], out: str,
                   hot_rows: int | None = None) -> DataFrame:
    """The value of the key's row just before this one in ``order`` (null for the first)."""
    res = running_aggregate(df, [key], order, {"__p": latest_of(order, F.col(value))},
                            exclusive=True, hot_rows=hot_rows)
    return res.select(*df.columns, F.col("__p.v").alias(out))


def every_nth_average(df: DataFrame, key: str, value: str, order: Sequence[str], n: int,
                      hot_rows: int | None = None) -> DataFrame:
    """At every ``n``-th row of a key, the integer mean (toward zero) of all the
    key's values so far.  Sums run in ``decimal(38,0)`` so they cannot overflow."""
    res = running_aggregate(
        df, [key], order,
        {"k": count_so_far(), "__s": Prefix("sum", F.col(value).cast("decimal(38,0)"))},
        hot_rows=hot_rows,
    )
    avg = F.expr("cast(__s div k as bigint)")
    return res.where(F.col("k") % n == 0).select(*df.columns, "k", avg.alias(f"avg_{value}"))


def count_window(df: DataFrame, key: str, order: Sequence[str], size: int, slide: int,
                 hot_rows: int | None = None) -> DataFrame:
    """At every ``slide``-th row of a key, how many of its last ``size`` rows
    exist (a count window of ``size`` rows firing every ``slide`` rows)."""
    res = running_aggregate(df, [key], order, {"k": count_so_far()}, hot_rows=hot_rows)
    return res.where(F.col("k") % slide == 0).select(
        *df.columns, "k", F.least(F.col("k"), F.lit(size)).cast("long").alias("cnt")
    )


def aggregate_last(df: DataFrame, key: str, order: Sequence[str], size: int, slide: int,
                   aggs: Mapping[str, Column], hot_rows: int | None = None, block_rows: int = 100_000) -> DataFrame:
    """At every ``slide``-th row of a key, its position ``k`` and any aggregates over its last ``size`` rows.

    ``aggs`` maps names to aggregate columns, such as ``F.avg("amount")``.  Positions cut a key's rows
    into blocks of ``block_rows``; the last ``size - 1`` rows of a block are also part of the
    next, so that each block is a window of its own and no key needs one task.
    """
    block_rows = max(block_rows, size)
    counted = running_aggregate(df, [key], order, {"k": count_so_far()}, hot_rows=hot_rows)
    own = F.expr(f"(k - 1) div {block_rows}")
    carried = (F.col("k") - 1) % block_rows > block_rows - size
    blocks = F.when(carried, F.array(own, own + 1)).otherwise(F.array(own))
    last = Window.partitionBy(key, "__block").orderBy("k").rowsBetween(1 - size, Window.currentRow)
    res = counted.withColumn("__block", F.explode(blocks)).withColumns({n: a.over(last) for n, a in aggs.items()})
    return res.where((F.col("__block") == own) & (F.col("k") % slide == 0)).drop("__block")
