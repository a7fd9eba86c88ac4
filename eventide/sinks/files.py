"""Text-file sink: one UTF-8 line per row, one folder per time bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def one_line(line: Column | str) -> Column:
    """The text with every newline as a blank, so that each row is one line of a file."""
    return F.translate(line, "\n", " ")


def write_text_buckets(df: DataFrame, path: str, bucket: str = "bucket", line: str = "line",
                       mode: str = "errorifexists") -> None:
    """Write ``line`` as text files under ``path/bucket=<value>/``.

    Spark's file commit protocol makes files visible only when the job
    commits.  By default an existing ``path`` is an error, so a rerun can
    never add lines; pass ``mode="overwrite"`` to replace an earlier run's
    output on purpose.
    """
    rows = df.select(bucket, one_line(line).alias(line))
    rows.write.mode(mode).partitionBy(bucket).text(path, lineSep="\n")


def stream_text_buckets(df: DataFrame, path: str, checkpoint: str, bucket: str = "bucket",
                        line: str = "line", trigger: dict | None = None):
    """Start a streaming text sink.  The file sink records committed files in
    its own log next to the checkpoint, so a restarted query neither loses
    nor repeats lines."""
    writer = (
        df.select(bucket, one_line(line).alias(line)).writeStream.format("text").partitionBy(bucket)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path)


def read_text_buckets(spark: SparkSession, path: str, bucket: str = "bucket") -> DataFrame:
    """Lines written by the sink, with the bucket folder they were found in.
    The schema is given, so folder names are never reinterpreted as dates."""
    df = spark.read.schema(f"value string, {bucket} string").text(path, lineSep="\n")
    return df.select(F.col(bucket), F.col("value").alias("line"))
