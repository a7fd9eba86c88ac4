"""Jobs that place rows over partitions explicitly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import layout
from eventide.sources.tables import read_table

PARTS, SEED = 4, 42


def shuffle_rows(spark: SparkSession, folder: str, n: int = PARTS, seed: int = SEED) -> DataFrame:
    """Clicks spread pseudo-randomly (repeatably) over ``n`` partitions."""
    log = read_table(spark, folder, "click_log").select("seq")
    return layout.shuffle_rows(log, n, seed).select("seq", "part")


def rebalance_rows(spark: SparkSession, folder: str, n: int = PARTS) -> DataFrame:
    """Clicks spread round-robin over ``n`` partitions."""
    log = read_table(spark, folder, "click_log").select("seq")
    return layout.rebalance_rows(log, n).select("seq", "part")


def partition_by_id(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """User actions placed in partition ``seq mod n``."""
    actions = read_table(spark, folder, "user_actions").select("seq")
    return layout.partition_by_id(actions, n).select("seq", "part")


PARTITION_BY_ID_SQL = "SELECT seq, (((seq % 2) + 2) % 2)::INTEGER AS part FROM user_actions"
