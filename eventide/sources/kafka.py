"""Message topics through Spark's Kafka source (needs the spark-sql-kafka package)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_kafka(spark: SparkSession, servers: str, topic: str, streaming: bool = False) -> DataFrame:
    """Messages of ``topic`` from the earliest offset, values decoded as UTF-8.

    As a stream, the query's checkpoint records the offsets it has read, so
    a restarted query resumes after the last committed batch.
    """
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return df.select(F.col("value").cast("string").alias("value"), "partition", "offset")
