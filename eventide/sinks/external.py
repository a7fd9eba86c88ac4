"""Sinks to external services: a message topic, a key-value hash, a search
index and a generic batched writer.

Payloads are built as DataFrame columns; delivery happens in
``foreachPartition`` (tables) or ``foreachBatch`` (streams) through a client
created by a caller-supplied factory, once per task.  Every payload carries a
stable identity (message value, hash field, document id, batch number), so a
retried task or replayed micro-batch rewrites the same entries: delivery is
at least once and the stored state is the same after a replay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from eventide.operators.prefix import count_so_far, running_aggregate


class HashClient(Protocol):
    def hset(self, name: str, mapping: dict[str, str]) -> None: ...


class IndexClient(Protocol):
    def bulk_index(self, index: str, docs: list[tuple[str, str]]) -> None: ...


class TopicClient(Protocol):
    def send(self, topic: str, values: list[str]) -> None: ...


def _chunks(rows: Iterator[Row], size: int) -> Iterator[list[Row]]:
    chunk: list[Row] = []
    for r in rows:
        chunk.append(r)
        if len(chunk) == size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _closing(client) -> None:
    close = getattr(client, "close", None)
    if callable(close):
        close()


# -- Message topic ---------------------------------------------------------------

def topic_messages(df: DataFrame, value: Column) -> DataFrame:
    """The ``value`` column of the messages to publish (no message key)."""
    return df.select(value.cast("string").alias("value"))


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish with Spark's Kafka sink (needs the spark-sql-kafka package)."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def publish(messages: DataFrame, topic: str, client_factory: Callable[[], TopicClient],
            batch_size: int = 500) -> None:
    """Publish message values through a client, in batches per task."""
    def run(rows: Iterable[Row]) -> None:
        client = client_factory()
        try:
            for chunk in _chunks(iter(rows), batch_size):
                client.send(topic, [r["value"] for r in chunk])
        finally:
            _closing(client)

    messages.foreachPartition(run)


# -- Key-value hash --------------------------------------------------------------

def latest_per_field(df: DataFrame, field: str, value: str, order: str) -> DataFrame:
    """Final content of a hash that receives ``HSET field value`` in ``order``:
    the value of each field's last row.  ``max_by`` combines map-side."""
    return df.groupBy(field).agg(F.max_by(F.col(value), F.col(order)).alias(value))


def write_hash(df: DataFrame, name: str, field: str, value: str,
               client_factory: Callable[[], HashClient], batch_size: int = 500) -> None:
    """Upsert ``field -> value`` pairs into hash ``name``.  Upserts are
    idempotent, so a retried partition leaves the same state."""
    def run(rows: Iterable[Row]) -> None:
        client = client_factory()
        try:
            for chunk in _chunks(iter(rows), batch_size):
                client.hset(name, {r[field]: r[value] for r in chunk})
        finally:
            _closing(client)

    df.select(field, value).foreachPartition(run)


# -- Search index ----------------------------------------------------------------

def search_documents(df: DataFrame, name_col: str, value_col: str, id_col: str) -> DataFrame:
    """One JSON document per row, ``{<name>: <value>}``, with the row's id as
    the document id so that a retried write overwrites it."""
    doc = F.to_json(F.create_map(F.col(name_col), F.col(value_col)),
                    {"ignoreNullFields": "false"})
    return df.select(F.col(id_col).cast("string").alias("doc_id"), doc.alias("doc"))


def write_index(docs: DataFrame, index: str, client_factory: Callable[[], IndexClient],
                batch_size: int = 500) -> None:
    """Bulk-index ``(doc_id, doc)`` rows, one bulk request per chunk."""
    def run(rows: Iterable[Row]) -> None:
        client = client_factory()
        try:
            for chunk in _chunks(iter(rows), batch_size):
                client.bulk_index(index, [(r["doc_id"], r["doc"]) for r in chunk])
        finally:
            _closing(client)

    docs.foreachPartition(run)


# -- Batched writes --------------------------------------------------------------

def batch_numbers(df: DataFrame, order: Sequence[str], size: int,
                  shard: Sequence[str] = ()) -> DataFrame:
    """Number rows into batches of ``size`` per shard in ``order``:
    ``batch_no = (position - 1) div size``.  Positions come from the chunked
    running count, so one shard never has to pass through a single task, and
    the numbering is the same on every retry."""
    pos = running_aggregate(df, list(shard), list(order), {"__pos": count_so_far()})
    return pos.withColumn("batch_no", F.expr(f"(__pos - 1) div {int(size)}")).drop("__pos")


def write_batches(numbered: DataFrame, writer_factory: Callable[[], Callable[[int, list[Row]], None]],
                  shard: Sequence[str] = ()) -> None:
    """Hand each numbered batch to one writer call, including the last short
    batch.  Rows of a batch are brought together by the batch number."""
    keys = [*shard, "batch_no"]
    grouped = numbered.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)

    def run(rows: Iterable[Row]) -> None:
        write = writer_factory()
        current, buf = None, []
        for r in rows:
            k = tuple(r[c] for c in keys)
            if current is not None and k != current:
                write(current[-1], buf)
                buf = []
            current = k
            buf.append(r)
        if buf:
            write(current[-1], buf)

    grouped.foreachPartition(run)
