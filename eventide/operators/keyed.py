"""A caller's function over the ordered rows of each key, with its own state and timers.

The same function runs over a stored table (:func:`process_ordered`) and over a stream
(:func:`eventide.streaming.keyed.ordered_stream`).  It sees a key's rows in time order.  A timer set
for ``t`` fires after all rows up to ``t`` and before any later one.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame


class Own:
    """What one key owns: ``value``, a tuple that the function may replace, and its timers."""

    def __init__(self, key: tuple, value: tuple | None = None, timers: Iterable[int] = ()):
        self.key, self.value, self.timers = key, value, set(timers)

    def set_timer(self, at_ms: int) -> None:
        self.timers.add(at_ms)

    def cancel_timer(self, at_ms: int) -> None:
        self.timers.discard(at_ms)


class KeyedFunction(ABC):
    """Extend this with the schema of the state (``value``), that of the output, and the two handlers.

    Handlers return output rows as tuples.  A row offers its columns as attributes.
    """

    state: str
    output: str

    @abstractmethod
    def on_row(self, own: Own, row) -> Iterable[tuple]: ...

    def on_timer(self, own: Own, at_ms: int) -> Iterable[tuple]:
        return ()


def fire(fn: KeyedFunction, own: Own, before: float) -> Iterator[tuple]:
    """Fire the timers below ``before`` in order, those included that firing sets."""
    while own.timers and min(own.timers) < before:
        at = min(own.timers)
        own.timers.remove(at)
        yield from fn.on_timer(own, at)


def advance(fn: KeyedFunction, own: Own, rows: Iterable, time: str) -> Iterator[tuple]:
    """Hand a key's next rows to the function, with the timers that are due between them."""
    for row in rows:
        yield from fire(fn, own, getattr(row, time))
        yield from fn.on_row(own, row)


def process_ordered(df: DataFrame, keys: Sequence[str], order: Sequence[str], fn: KeyedFunction,
                    rows_at_once: int = 10_000) -> DataFrame:
    """Run ``fn`` over a table: all rows of a key by ``order``, whose first column is the time in ms.

    When a key's rows end, its remaining timers fire.  A key's rows pass through one task,
    since each may depend on the state left by the one before, but only a batch of them is in memory.
    """
    keys, order = list(keys), list(order)
    names = [field.split()[0].rstrip(":") for field in fn.output.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, out = None, []
        for pdf in batches:
            pdf = pdf.astype(object).where(pdf.notna(), None)
            for key, row in zip(pdf[keys].itertuples(index=False, name=None), pdf.itertuples(index=False)):
                if own is None or key != own.key:
                    if own is not None:
                        out += fire(fn, own, float("inf"))
                    own = Own(key)
                out += advance(fn, own, [row], order[0])
                if len(out) >= rows_at_once:
                    yield pd.DataFrame(out, columns=names)
                    out = []
        if own is not None:
            out += fire(fn, own, float("inf"))
        yield pd.DataFrame(out, columns=names)

    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys).sortWithinPartitions(*keys, *order).mapInPandas(run, fn.output)
