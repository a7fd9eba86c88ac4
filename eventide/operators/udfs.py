"""Running a caller's own functions on tables and streams.

These wrap Spark's extension points so a caller can plug in per-row, per-row
table-valued, per-task, per-window and per-key logic.  Built-in column
expressions are always preferable; these are for logic that has none.  All
Python runs in Arrow batches (``pandas_udf``, ``mapInPandas``,
``applyInPandas``), never row by row through pickled objects.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.core.groupby import DataFrameGroupBy
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.operators.windows import windowed


def apply_scalar(df: DataFrame, fn: Callable[..., pd.Series], cols: Sequence[str],
                 return_type: str, out: str) -> DataFrame:
    """Add ``out = fn(*cols)`` where ``fn`` maps pandas Series to a Series of
    the same length (one value per row)."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))


def apply_table_function(df: DataFrame, fn: Callable[..., Iterable[tuple]], schema: str,
                         args: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Join every row with the rows that ``fn(*args)`` yields for it: any number of tuples of ``schema``.

    ``keep`` names the columns copied from the input row; they are repeated a batch at a time.
    (Spark's own table functions in a lateral join exchange one Arrow batch per row.)
    """
    args, keep = list(args), list(keep)
    names = [f.split()[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = [list(fn(*values)) for values in zip(*(rows[c] for c in args))]
            kept = rows[keep].iloc[np.repeat(np.arange(len(rows)), [len(m) for m in made])]
            new = pd.DataFrame(list(chain.from_iterable(made)), columns=names)
            yield pd.concat([kept.reset_index(drop=True), new], axis=1)

    kept_schema = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep]
    return df.select(*dict.fromkeys(keep + args)).mapInPandas(run, ", ".join([*kept_schema, schema]))


def map_with_lifecycle(df: DataFrame, setup: Callable[[int], object],
                       fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                       teardown: Callable[[object, int], None], schema: str) -> DataFrame:
    """Map Arrow batches with per-task resources.

    ``setup(task_index)`` runs once before a task's first batch and returns a
    resource; ``fn(resource, batch)`` maps each batch; ``teardown(resource,
    task_index)`` runs once after the last batch, also when the task fails.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        index = ctx.partitionId() if ctx else 0
        resource = setup(index)
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            teardown(resource, index)

    return df.mapInPandas(run, schema)


def aggregate_window(df: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int,
                     aggs: Sequence[Column], ts: str = "ts") -> DataFrame:
    """Incremental aggregates over keyed sliding windows.

    ``aggs`` are aggregate columns: built-ins, or grouped-aggregate
    ``pandas_udf``s (Series to scalar).  Built-ins are combined map-side.
    """
    w = windowed(df, size_ms, slide_ms, ts)
    res = df.groupBy(w.alias("window"), *keys).agg(*aggs)
    return res.select(
        *keys,
        F.unix_millis(F.col("window.start")).alias("window_start"),
        F.unix_millis(F.col("window.end")).alias("window_end"),
        *[c for c in res.columns if c not in ("window", *keys)],
    )


class Accumulator(Protocol):
    """A caller's own aggregate over many groups at once, whose states can be merged.

    ``state`` and ``result`` are the columns of the states and of the results, as DDL.
    """

    state: str
    result: str

    def start(self, rows: pd.DataFrame) -> pd.DataFrame:
        """One state for each row."""

    def merge(self, states: DataFrameGroupBy) -> pd.DataFrame:
        """One state for each group of states, whatever their order and number."""

    def finish(self, states: pd.DataFrame) -> pd.DataFrame:
        """The result of each state."""


def accumulate(df: DataFrame, keys: Sequence[str], function: Accumulator) -> DataFrame:
    """Aggregate ``df`` per ``keys`` with a caller's accumulator.

    Each Arrow batch is merged to one state per group before the shuffle.  Behind it, batches of
    sorted states are merged in turn, with one open state carried on, so no group is ever held
    as a whole.  Null keys form a group.
    """
    keys = list(keys)
    key_schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keys)

    def merged(states: pd.DataFrame) -> pd.DataFrame:
        # numbers stand for the groups, so that null keys and their types stay as they are
        group = states.groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
        first = np.unique(group, return_index=True)[1]
        own = states.drop(columns=keys).groupby(group, sort=True)
        return pd.concat([states[keys].iloc[first].reset_index(drop=True), function.merge(own).reset_index(drop=True)], axis=1)

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield merged(pd.concat([rows[keys], function.start(rows)], axis=1))

    def finished(states: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([states[keys], function.finish(states.drop(columns=keys))], axis=1)

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None
        for states in batches:
            if len(states):
                states = merged(states if carried is None else pd.concat([carried, states], ignore_index=True))
                carried = states.iloc[-1:]
                yield finished(states.iloc[:-1])
        if carried is not None:
            yield finished(carried)

    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial = df.mapInPandas(begin, f"{key_schema}, {function.state}")
    placed = partial.repartition(tasks, *keys).sortWithinPartitions(*keys)
    return placed.mapInPandas(complete, f"{key_schema}, {function.result}")


def accumulate_window(df: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int | None,
                      function: Accumulator, ts: str = "ts") -> DataFrame:
    """:func:`accumulate` per key and window; adds ``window_start`` and ``window_end`` (epoch ms)."""
    return accumulate(framed(df, size_ms, slide_ms, ts), [*keys, "window_start", "window_end"], function)


def apply_per_group(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: str) -> DataFrame:
    """Call ``fn`` once per group of ``keys`` with all of the group's rows.

    Rows are hash-partitioned by the keys and sorted within each partition,
    and one ``mapInPandas`` pass walks the sorted Arrow batches, handing each
    complete group to ``fn`` (a group spanning batches is carried over).
    This keeps one group in memory, as ``applyInPandas`` does, without a
    per-group round trip between the JVM and Python, which dominates when
    groups are many and small.
    """
    keys = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for pdf in batches:
            if pdf.empty:
                continue
            own = pdf[keys]
            last = held[-1][keys].iloc[-1:] if held else own.iloc[:1]
            before = pd.concat([last, own.iloc[:-1]]).set_axis(own.index)
            same = (own == before) | (own.isna() & before.isna())  # nulls form one group
            change = ~same.all(axis=1).to_numpy(dtype=bool)
            edges = [0, *np.flatnonzero(change).tolist(), len(pdf)]
            done = []
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                if i and held:
                    done.append(fn(pd.concat(held, ignore_index=True)))
                    held = []
                if b > a:
                    held.append(pdf.iloc[a:b])
            if done:
                yield pd.concat(done, ignore_index=True)
        if held:
            yield fn(pd.concat(held, ignore_index=True))

    # a stated number keeps small inputs spread out, since the function costs more than the bytes
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartition(tasks, *[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    return placed.mapInPandas(run, schema)


def call_per_group(df: DataFrame, keys: Sequence[str], fn: Callable[[tuple, list[tuple]], Iterable[tuple]],
                   schema: str, rows_at_once: int = 10_000) -> DataFrame:
    """Call ``fn(group, rows)`` once per group of ``keys``; it returns tuples of ``schema``.

    ``group`` is a named tuple of the keys and ``rows`` the list of the group's rows, named tuples of the
    other columns.  Use this for many small groups: a call costs microseconds, while
    :func:`apply_per_group` makes data frames for each group.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    types = to_arrow_schema(StructType.fromDDL(schema))

    def made(out: list[tuple]) -> pa.RecordBatch:
        columns = zip(*out) if out else [()] * len(types)
        return pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, types)], schema=types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_type, row_type = namedtuple("Group", keys), namedtuple("Row", others)
        n, out = len(keys), []
        lists = ([c.to_pylist() for c in b.columns] for b in batches)
        rows = chain.from_iterable(zip(zip(*c[:n]), map(row_type._make, zip(*c[n:]))) for c in lists)
        for key, group in groupby(rows, lambda r: r[0]):
            out += fn(group_type._make(key), [r for _, r in group])
            if len(out) >= rows_at_once:
                yield made(out)
                out = []
        yield made(out)

    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.select(*keys, *others).repartition(tasks, *keys).sortWithinPartitions(*keys)
    return placed.mapInArrow(run, schema)


def framed(df: DataFrame, size_ms: int, slide_ms: int | None, ts: str) -> DataFrame:
    """Every row once per window that holds it, with the window's bounds (epoch ms)."""
    return df.withColumn("__w", windowed(df, size_ms, slide_ms, ts)).select(
        "*",
        F.unix_millis(F.col("__w.start")).alias("window_start"),
        F.unix_millis(F.col("__w.end")).alias("window_end"),
    ).drop("__w")


def process_window(df: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int | None,
                   fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                   ts: str = "ts") -> DataFrame:
    """Call ``fn`` once per key and window with all of its rows, plus
    ``window_start`` and ``window_end`` (epoch ms) columns.  One group is
    held in memory at a time, so windows must be sized to fit a task."""
    return apply_per_group(framed(df, size_ms, slide_ms, ts), [*keys, "window_start", "window_end"], fn, schema)


def _side(group: pd.DataFrame, tag: int, fields) -> pd.DataFrame:
    """One input's rows of a co-group, with its own columns and the pandas
    types ``applyInPandas`` would give them (integers stay ``int64`` unless
    the side itself has nulls)."""
    part = group.loc[group["__side"] == tag, [f.name for f in fields]].reset_index(drop=True)
    for f in fields:
        if f.dataType.typeName() in ("long", "integer", "short", "byte") and not part[f.name].isna().any():
            part[f.name] = part[f.name].astype("int64")
    return part


def process_keyed(left: DataFrame, right: DataFrame | None, keys: Sequence[str],
                  fn: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
    """Call ``fn(left_rows)`` or ``fn(left_rows, right_rows)`` once per key with
    the key's rows from one or two inputs (a keyed co-process function).

    Both inputs are tagged, unioned, partitioned and sorted by the keys, and
    one sorted scan per partition hands each key's rows, split back into the
    two inputs, to ``fn`` (see :func:`apply_per_group`).  Keys should include
    a time bucket when single keys can be large.
    """
    if right is None:
        return apply_per_group(left, keys, fn, schema)
    left_fields, right_fields = list(left.schema.fields), list(right.schema.fields)
    both = left.withColumn("__side", F.lit(0)).unionByName(
        right.withColumn("__side", F.lit(1)), allowMissingColumns=True)

    def per_key(group: pd.DataFrame) -> pd.DataFrame:
        return fn(_side(group, 0, left_fields), _side(group, 1, right_fields))

    return apply_per_group(both, keys, per_key, schema)
