"""State of many keys at a time.

A call of a stateful Python function, and each look into its store, costs far more than a row.  Keys
are therefore dealt to a fixed number of groups by their hash; a call handles a whole group, whose
state is one entry.  The number belongs to the layout of stored state, so it must not change between
restarts of a query.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

KEY_GROUPS = 512
ROWS_AT_ONCE = 50_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state of ``transformWithState`` jobs lives in RocksDB (on disk,
    checkpointed incrementally); set it before such a query starts."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB:
        spark.conf.set(key, ROCKSDB)


def by_key_group(stream: DataFrame, keys: Sequence[str]) -> GroupedData:
    """The stream grouped for ``transformWithStateInPandas``, many keys to a group."""
    use_rocksdb_state(stream.sparkSession)
    return stream.withColumn("key_group", F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))).groupBy("key_group")


def key_by_key(rows: Iterator[pd.DataFrame], columns: Sequence[str], order: str) -> Iterator[pd.DataFrame]:
    """The ``columns`` of a group's rows in slices: one key after the other, by ``order`` within each.

    The first column is the key.
    """
    batch = pd.concat([pdf[list(columns)] for pdf in rows], ignore_index=True)
    codes = pd.factorize(batch[columns[0]], use_na_sentinel=False)[0]
    places = np.lexsort((batch[order].to_numpy(), codes))
    for start in range(0, len(places), ROWS_AT_ONCE):
        yield batch.iloc[places[start:start + ROWS_AT_ONCE]]


def plain(column: pd.Series) -> list:
    """Python values, with None for nulls; numbers that came as floats beside nulls are integers again."""
    if column.dtype.kind == "f":
        return [None if v != v else int(v) for v in column.tolist()]
    return column.tolist() if column.dtype.kind == "i" else column.astype(object).where(column.notna(), None).tolist()


def load(state) -> dict:
    """The fields of each key, from a value state that holds them as one array per field, keys first."""
    keys, *fields = state.get() if state.exists() else ((),)
    return dict(zip(keys, zip(*fields)))


def save(state, entries: dict) -> None:
    """Store what :func:`load` returns."""
    if entries:
        state.update((list(entries), *map(list, zip(*entries.values()))))
    elif state.exists():
        state.clear()
