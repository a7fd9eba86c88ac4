"""Word counting over lines of text files (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.words import running_word_count as running_words
from eventide.operators.words import tokenize, word_count
from eventide.sources.tables import read_table
from eventide.sources.text import read_lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines").select("line_id", "line")


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total occurrences of every space-separated token over all lines."""
    return word_count(_lines(spark, folder))


def count_words_of_files(spark: SparkSession, files: str, out: str) -> DataFrame:
    """Read text files line by line and write the total per word to the new folder ``out``."""
    word_count(read_lines(spark, files), "value").write.parquet(out)
    return spark.read.parquet(out)


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per token in line order, how often its word has been seen so far."""
    return running_words(_lines(spark, folder))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token with its line and 0-based position."""
    return tokenize(_lines(spark, folder))


# --- Reference SQL (DuckDB dialect) -------------------------------------------
# A JVM-style split: cut at every space, then drop trailing empty tokens.

_TOKENS = """
SELECT line_id, (pos - 1)::INTEGER AS pos, token FROM (
  SELECT line_id, unnest(parts) AS token, unnest(range(1, len(parts) + 1)) AS pos FROM (
    SELECT line_id,
           CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS parts
    FROM text_lines))
"""

TOKENIZE_LINES_SQL = _TOKENS

BATCH_WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS cnt FROM ({_TOKENS}) GROUP BY token"

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_id, pos) AS cnt
FROM ({_TOKENS})
"""
