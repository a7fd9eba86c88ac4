"""Streams that hold rows back until a page or a batch of them is full.

What a micro-batch leaves over is written below its own number, and the next one starts from it.
A replayed micro-batch therefore reads and writes the same rows, and no result depends on
where micro-batches end.  Rows should arrive in ``seq`` order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.state import event_history_pages
from eventide.sinks.external import batch_numbers, write_batches
from eventide.streaming.jobs import write_batch_partition


def _last_batch(spark: SparkSession, path: str) -> int:
    return spark.read.schema("written long, batch_id int").parquet(f"{path}/written").agg(F.max("batch_id")).first()[0]


class FullBatches:
    """Write a stream in batches of exactly ``size`` rows, and the rest when the input ends.

    ``writer_factory`` makes the function that stores a batch in one call (number, rows), as in
    :func:`eventide.sinks.external.write_batches`.  A batch that is written again has the same
    number and rows.  :meth:`handle` is the ``foreachBatch`` function; call :meth:`flush` at the end.
    """

    def __init__(self, path: str, size: int, writer_factory: Callable):
        self.path, self.size, self.writer = path, size, writer_factory

    def _state(self, spark: SparkSession, batch_id: int, schema) -> tuple[DataFrame, int]:
        """Rows left by the batch before, and how many batches have been written."""
        if batch_id == 0:
            return spark.createDataFrame([], schema), 0
        before = f"batch_id={batch_id - 1}"
        written = spark.read.schema("written long").parquet(f"{self.path}/written/{before}").first()[0]
        return spark.read.schema(schema).parquet(f"{self.path}/left/{before}"), written

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        left, written = self._state(spark, batch_id, batch.schema)
        rows = batch_numbers(left.union(batch), ["seq"], self.size).persist()
        full = rows.count() // self.size
        ready = rows.where(F.col("batch_no") < full).withColumn("batch_no", F.col("batch_no") + written)
        write_batches(ready, self.writer)
        write_batch_partition(ready.select("seq", "batch_no"), f"{self.path}/sent", batch_id)
        write_batch_partition(rows.where(F.col("batch_no") >= full).drop("batch_no"), f"{self.path}/left", batch_id)
        write_batch_partition(spark.createDataFrame([(written + full,)], "written long"), f"{self.path}/written", batch_id)
        rows.unpersist()

    def flush(self, spark: SparkSession, schema) -> DataFrame:
        """Write the last, shorter batch; return ``seq`` and ``batch_no`` of all rows."""
        left, written = self._state(spark, _last_batch(spark, self.path) + 1, schema)
        last = left.withColumn("batch_no", F.lit(written).cast("long"))
        write_batches(last, self.writer)
        sent = spark.read.schema("seq long, batch_no long").parquet(f"{self.path}/sent").drop("batch_id")
        return sent.union(last.select("seq", "batch_no"))


HISTORY = "array<struct<seq: bigint, url: string, ts_ms: bigint>>"


class HistoryPages:
    """Every user's clicks in pages of ``page_rows``, each written once it is full.

    Between micro-batches a user has one open page, however long the history.  :meth:`handle` is the
    ``foreachBatch`` function for clicks with ``user_id``, ``seq``, ``url`` and ``ts_ms``.
    """

    SCHEMA = f"user_id string, page long, history {HISTORY}"

    def __init__(self, path: str, page_rows: int = 10_000):
        self.path, self.page_rows = path, page_rows

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = spark.createDataFrame([], self.SCHEMA) if batch_id == 0 else spark.read.schema(self.SCHEMA).parquet(
            f"{self.path}/open/batch_id={batch_id - 1}")
        clicks = batch.select("user_id", "seq", "url", "ts_ms").union(held.select("user_id", F.inline("history")))
        first = held.select("user_id", F.col("page").alias("first"))
        pages = event_history_pages(clicks, "user_id", page_rows=self.page_rows).join(first, "user_id", "left").select(
            "user_id", (F.col("page") + F.coalesce("first", F.lit(0))).alias("page"), "history").persist()
        full = F.size("history") == self.page_rows
        write_batch_partition(pages.where(full), f"{self.path}/full", batch_id)
        # a user whose last page is full goes on with an empty one
        new = pages.where(full).select("user_id", (F.col("page") + 1).alias("page"), F.array().cast(HISTORY).alias("history"))
        idle = held.where(F.size("history") == 0)
        current = pages.where(~full).union(new).union(idle).groupBy("user_id").agg(
            F.max(F.struct("page", F.size("history"), "history")).alias("last"))
        write_batch_partition(current.select("user_id", "last.page", "last.history"), f"{self.path}/open", batch_id)
        write_batch_partition(spark.createDataFrame([(batch_id,)], "written long"), f"{self.path}/written", batch_id)
        pages.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """All pages, the last one of each user included."""
        last = f"{self.path}/open/batch_id={_last_batch(spark, self.path)}"
        still_open = spark.read.schema(self.SCHEMA).parquet(last).where(F.size("history") > 0)
        return spark.read.schema(self.SCHEMA).parquet(f"{self.path}/full").drop("batch_id").union(still_open)
