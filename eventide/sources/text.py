"""Line sources: text files read whole, or watched as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row (``value``) per line of the text files under ``path``.

    Lines are split at ``line_sep`` only, so a carriage return inside a line
    stays part of it.
    """
    return spark.read.option("lineSep", line_sep).text(path)


def stream_lines(spark: SparkSession, path: str, line_sep: str = "\n",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they arrive in the folder ``path`` (a stream)."""
    reader = spark.readStream.option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)
