"""Explicit redistribution of rows over a fixed number of partitions.

Each function returns the rows with ``part``, the partition the row was
placed in (``spark_partition_id()`` after the exchange), so the placement can
be inspected and written with ``partitionBy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shuffle_rows(df: DataFrame, n: int, seed: int, key: str = "seq") -> DataFrame:
    """Spread rows pseudo-randomly over ``n`` partitions.

    The target is ``pmod(xxhash64(key, seed), n)``: a function of the row's
    own unique key, so a retried task sends every row to the same place, and
    a different seed gives an unrelated assignment.
    """
    target = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(n)).cast("int")
    placed = df.withColumn("__target", target).repartitionById(n, F.col("__target"))
    return placed.drop("__target").withColumn("part", F.spark_partition_id())


def rebalance_rows(df: DataFrame, n: int) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions (equal sizes up to one row
    per input partition).  Spark sorts rows before a round-robin exchange, so
    retries reproduce the same placement."""
    return df.repartition(n).withColumn("part", F.spark_partition_id())


def partition_by_id(df: DataFrame, n: int, key: str = "seq") -> DataFrame:
    """Place each row in partition ``pmod(key, n)`` (a custom partitioner)."""
    target = F.pmod(F.col(key), F.lit(n)).cast("int")
    placed = df.withColumn("__target", target).repartitionById(n, F.col("__target"))
    return placed.drop("__target").withColumn("part", F.spark_partition_id())
