"""Shared inputs of the click-stream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import ms_to_ts
from eventide.sources.tables import read_table

# SQL predicate (DuckDB and Spark) for rows that are valid clicks.
VALID_CLICK = "user_id IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL"


def is_valid_click() -> F.Column:
    return F.col("user_id").isNotNull() & F.col("url").isNotNull() & F.col("ts_ms").isNotNull()


def clicks(spark: SparkSession, folder: str, with_ts: bool = True) -> DataFrame:
    """Valid clicks (user, url and time all present), values kept exactly as
    stored; ``ts`` is the event time as a timestamp."""
    df = read_table(spark, folder, "click_log").where(is_valid_click())
    return df.withColumn("ts", ms_to_ts("ts_ms")) if with_ts else df
