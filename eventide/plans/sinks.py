"""Jobs that deliver clicks to files, a topic, a key-value hash, a search
index and a batched external store.

The file job writes and reads back.  The other jobs return the exact payload
they deliver; pass a client factory to also send it (this library ships no
client for a particular service).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import event_record
from eventide.functions.time import utc_hour_folder
from eventide.session import run_folder
from eventide.sinks.external import (
    batch_numbers,
    latest_per_field,
    publish,
    search_documents,
    topic_messages,
    write_batches,
    write_hash,
    write_index,
)
from eventide.sinks.files import read_text_buckets, write_text_buckets
from eventide.sources.tables import read_table

BATCH_SIZE = 10
TOPIC, HASH, INDEX = "clicks", "clicks", "clicks"


def click_lines_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored click as its text line with its arrival-hour folder."""
    log = read_table(spark, folder, "click_log")
    return log.select(
        utc_hour_folder("arrival_ts").alias("bucket"),
        event_record("user_id", "url", "ts_ms").alias("line"),
    )


def click_text_file_sink(spark: SparkSession, folder: str, path: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """Write every click as a text line into hourly folders and read the files
    back.  Rerunning into the same ``path`` needs ``mode="overwrite"``, which
    replaces the earlier files instead of adding lines."""
    path = path or run_folder(spark, "click_text_file_sink")
    write_text_buckets(click_lines_by_hour(spark, folder), path, mode=mode)
    return read_text_buckets(spark, path)


def click_topic_relay(spark: SparkSession, folder: str,
                      client_factory: Callable | None = None) -> DataFrame:
    """The click messages for topic ``clicks`` (published when a client is given)."""
    log = read_table(spark, folder, "click_log")
    messages = topic_messages(log, event_record("user_id", "url", "ts_ms"))
    if client_factory is not None:
        publish(messages, TOPIC, client_factory)
    return messages


def latest_url_kv_sink(spark: SparkSession, folder: str,
                       client_factory: Callable | None = None) -> DataFrame:
    """Final content of hash ``clicks``: each user's most recent page."""
    log = read_table(spark, folder, "click_log").where(
        F.col("user_id").isNotNull() & F.col("url").isNotNull())
    latest = latest_per_field(log, "user_id", "url", "seq")
    if client_factory is not None:
        write_hash(latest, HASH, "user_id", "url", client_factory)
    return latest


def click_search_index_sink(spark: SparkSession, folder: str,
                            client_factory: Callable | None = None) -> DataFrame:
    """One search document per click for index ``clicks``: ``{user: page}``."""
    log = read_table(spark, folder, "click_log").where(F.col("user_id").isNotNull())
    docs = search_documents(log, "user_id", "url", "seq")
    if client_factory is not None:
        write_index(docs, INDEX, client_factory)
    return docs


def buffered_click_sink(spark: SparkSession, folder: str,
                        writer_factory: Callable | None = None) -> DataFrame:
    """Clicks numbered into batches of ten in arrival order (the last batch
    may be short and is written too)."""
    log = read_table(spark, folder, "click_log").select("seq", "user_id", "url", "ts_ms")
    numbered = batch_numbers(log, ["seq"], BATCH_SIZE)
    if writer_factory is not None:
        write_batches(numbered, writer_factory)
    return numbered.select("seq", "batch_no")


# --- Reference SQL (DuckDB dialect) -------------------------------------------

_RECORD = ("'Event(' || coalesce(user_id, 'null') || ',' || coalesce(url, 'null') || ',' "
           "|| coalesce(ts_ms::VARCHAR, 'null') || ')'")

CLICK_TEXT_FILE_SINK_SQL = f"""
SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS bucket, {_RECORD} AS line
FROM click_log
"""

CLICK_TOPIC_RELAY_SQL = f"SELECT {_RECORD} AS value FROM click_log"

LATEST_URL_KV_SINK_SQL = """
SELECT user_id, arg_max(url, seq) AS url FROM click_log
WHERE user_id IS NOT NULL AND url IS NOT NULL GROUP BY user_id
"""

BUFFERED_CLICK_SINK_SQL = """
SELECT seq, (row_number() OVER (ORDER BY seq) - 1) // 10 AS batch_no FROM click_log
"""
