"""Keyed functions with state and timers on a stream, in event-time order across batches and restarts."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)
from pyspark.sql.types import StructType

from eventide.functions.time import ms_to_ts
from eventide.operators.carts import AbandonedCarts
from eventide.operators.keyed import KeyedFunction, Own, advance, fire
from eventide.streaming.groups import ROWS_AT_ONCE, by_key_group


def _packed(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _unpacked(stored: bytes) -> pa.Table:
    return pa.ipc.open_stream(stored).read_all()


class OrderedRows(StatefulProcessor):
    """Run a :class:`KeyedFunction` over each key's rows once the watermark has passed them.

    A call handles a group of keys.  Their rows wait in map state by time bucket, so that one bucket
    of a group is in memory at a time.  Beside them the store holds the function's state and timers for
    each key, and one timer for the group: the next time at which the watermark changes anything.
    """

    def __init__(self, fn: KeyedFunction, keys: Sequence[str], order: Sequence[str], rows: StructType, bucket_ms: int):
        self.fn, self.keys, self.order, self.bucket = fn, list(keys), list(order), bucket_ms
        self.names = [field.split()[0].rstrip(":") for field in fn.output.split(",")]
        self.types = to_arrow_schema(rows)
        key, value = StructType(rows.fields[:len(self.keys)]), StructType.fromDDL(fn.state)
        self.state = (f"keys array<{key.simpleString()}>, vals array<{value.simpleString()}>, "
                      "timers array<array<bigint>>")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.own = handle.getValueState("own", self.state)
        self.pending = handle.getValueState("pending", "timer bigint, buckets array<bigint>")
        self.waiting = handle.getMapState("waiting", "bucket bigint", "rows binary")

    def _passed(self, buckets: set[int], watermark: int) -> Iterator[pa.Table]:
        """The waiting rows up to the watermark, a bucket at a time."""
        for bucket in sorted(b for b in buckets if b <= watermark):
            rows = _unpacked(self.waiting.getValue((bucket,))[0])
            passed = pc.less_equal(rows[self.order[0]], watermark)
            later = rows.filter(pc.invert(passed))
            if len(later):
                self.waiting.updateValue((bucket,), (_packed(later),))
            else:
                self.waiting.removeKey((bucket,))
                buckets.remove(bucket)
            yield rows.filter(passed)

    def _run(self, buckets: set[int], timer: int | None, watermark: int) -> Iterator[pd.DataFrame]:
        stored = self.own.get() if self.own.exists() else ((), (), ())
        owners = {tuple(k): Own(tuple(k), v and tuple(v), t) for k, v, t in zip(*stored)}
        row_type, n, out = namedtuple("Row", self.types.names[len(self.keys):]), len(self.keys), []
        for rows in self._passed(buckets, watermark):
            columns = [c.to_pylist() for c in rows.sort_by([(c, "ascending") for c in [*self.keys, *self.order]]).columns]
            for key, part in groupby(zip(zip(*columns[:n]), map(row_type._make, zip(*columns[n:]))), itemgetter(0)):
                own = owners.setdefault(key, Own(key))
                out += advance(self.fn, own, (row for _, row in part), self.order[0])
                if len(out) >= ROWS_AT_ONCE:
                    yield pd.DataFrame(out, columns=self.names)
                    out = []
        for own in owners.values():  # all rows up to the watermark have been seen
            out += fire(self.fn, own, watermark + 1)
        if out:
            yield pd.DataFrame(out, columns=self.names)

        kept = [(o.key, o.value, sorted(o.timers)) for o in owners.values() if o.value is not None or o.timers]
        if kept:
            self.own.update(tuple(map(list, zip(*kept))))
        elif stored[0]:
            self.own.clear()
        due = min([*buckets, *(o[2][0] for o in kept if o[2])], default=None)
        wake = None if due is None else max(watermark + 1, due)
        if timer is not None and timer > watermark and timer != wake:
            self.handle.deleteTimer(timer)
        if wake is None:
            self.pending.clear()
        else:
            self.pending.update((wake, sorted(buckets)))
            self.handle.registerTimer(wake)

    def _pending(self) -> tuple[int | None, set[int]]:
        timer, buckets = self.pending.get() if self.pending.exists() else (None, ())
        return timer, set(buckets)

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        timer, buckets = self._pending()
        fresh = pa.concat_tables(
            pa.Table.from_pandas(pdf[self.types.names], schema=self.types, preserve_index=False) for pdf in rows)
        times = fresh[self.order[0]].to_numpy()
        starts = times - times % self.bucket
        places = np.argsort(starts, kind="stable")
        for part in np.split(places, np.flatnonzero(np.diff(starts[places])) + 1):
            bucket = int(starts[part[0]])
            own = fresh.take(part)
            if bucket in buckets:
                own = pa.concat_tables([_unpacked(self.waiting.getValue((bucket,))[0]), own])
            self.waiting.updateValue((bucket,), (_packed(own),))
            buckets.add(bucket)
        yield from self._run(buckets, timer, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        timer, buckets = self._pending()
        if timer == expiredTimerInfo.getExpiryTimeInMs():  # else rows of this batch have done its work
            yield from self._run(buckets, timer, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def ordered_rows(timed: DataFrame, columns: Sequence[str], keys: Sequence[str], order: Sequence[str],
                 fn: KeyedFunction, bucket_ms: int = 21_600_000) -> DataFrame:
    """:func:`ordered_stream` for a stream that has a watermark; ``fn`` sees only the given ``columns``."""
    rows = timed.select(*keys, *(c for c in columns if c not in keys)).schema
    processor = OrderedRows(fn, keys, order, rows, bucket_ms)
    return by_key_group(timed, keys).transformWithStateInPandas(processor, fn.output, "append", "EventTime")


def ordered_stream(stream: DataFrame, keys: Sequence[str], order: Sequence[str], fn: KeyedFunction,
                   delay_ms: int, bucket_ms: int = 21_600_000) -> DataFrame:
    """Run ``fn`` over a stream's rows per key by ``order``, whose first column is the time in ms.

    Rows wait until the watermark, ``delay_ms`` behind the newest row, has passed them; those that come
    later than that are dropped by Spark.  Order columns hold no nulls.
    """
    timed = stream.withColumn("__ts", ms_to_ts(order[0])).withWatermark("__ts", f"{delay_ms} milliseconds")
    return ordered_rows(timed, stream.columns, keys, order, fn, bucket_ms)


def abandoned_carts_stream(actions: DataFrame, orders: DataFrame, wait_ms: int, delay_ms: int) -> DataFrame:
    """Carts that no order follows within ``wait_ms``, from the streams of user actions and of orders."""
    carts = actions.where("action = 'cart'").select("user_id", "ts_ms", F.lit(0).alias("is_order"))
    both = carts.union(orders.select("user_id", "ts_ms", F.lit(1).alias("is_order")))
    return ordered_stream(both, ["user_id"], ["ts_ms", "is_order"], AbandonedCarts(wait_ms), delay_ms)
