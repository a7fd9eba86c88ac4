"""The typed click feed, from stored tables or as a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import ms_to_ts
from eventide.sources.tables import read_table, stream_table

CLICK_COLUMNS = ("seq", "user_id", "url", "ts_ms", "arrival_ts")


def read_clicks(spark: SparkSession, folder: str, columns: Sequence[str] = CLICK_COLUMNS,
                streaming: bool = False, valid_only: bool = True) -> DataFrame:
    """Clicks from ``click_log`` with the event time added as ``ts``.

    Only the requested columns are read, so the scan prunes the rest.  With
    ``valid_only`` rows lacking a user, URL or time are left out; with
    ``streaming`` the table's folder is watched for new files.
    """
    log = stream_table(spark, folder, "click_log") if streaming else read_table(spark, folder, "click_log")
    if valid_only:
        log = log.where(F.col("user_id").isNotNull() & F.col("url").isNotNull()
                        & F.col("ts_ms").isNotNull())
    cols = list(dict.fromkeys([*columns, "ts_ms"]))
    return log.select(*cols).withColumn("ts", ms_to_ts("ts_ms"))
