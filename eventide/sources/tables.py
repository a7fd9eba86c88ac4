"""Readers for the stored click-stream tables.

Every reader takes the folder that holds the tables and reads one Parquet file
per table (``<folder>/<name>.parquet``) with an explicit schema, so no job
depends on schema inference and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layouts of the stored tables.
SCHEMAS: dict[str, str] = {
    "click_log": "seq bigint, user_id string, url string, ts_ms bigint, arrival_ts timestamp",
    "click_lines": "line_id bigint, received_at timestamp, line string",
    "text_lines": "line_id bigint, source string, line_no int, line string",
    "order_events": "order_id string, user_id string, ts_ms bigint, amount_cents bigint",
    "app_payments": "order_id string, channel string, ts_ms bigint",
    "provider_payments": "order_id string, status string, provider string, ts_ms bigint",
    "user_actions": "seq bigint, user_id string, action string, ts_ms bigint",
    "action_rules": "rule_id bigint, action1 string, action2 string, active_from timestamp",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, max_bytes_per_trigger: int = 1 << 30
) -> DataFrame:
    """Read one stored table as a stream of arriving Parquet files.

    The table may be one file or a folder of part files.  The folder is watched, so a
    producer that drops further ``<name>*.parquet`` files into it extends the stream.
    A micro-batch takes about ``max_bytes_per_trigger`` of files.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
