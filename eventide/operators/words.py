"""Word counting over text lines: tokens, final totals and running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import space_tokens
from eventide.operators.prefix import count_so_far, running_aggregate


def tokenize(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",),
             token: str = "token") -> DataFrame:
    """One row per space-separated token with its 0-based position ``pos``."""
    return df.select(*keep, F.posexplode(space_tokens(line)).alias("pos", token))


def word_count(df: DataFrame, line: str = "line") -> DataFrame:
    """Total occurrences per token.  Partial aggregation before the shuffle
    keeps very frequent words from concentrating rows in one task."""
    words = df.select(F.explode(space_tokens(line)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(df: DataFrame, line: str = "line", line_order: str = "line_id",
                       hot_rows: int | None = None) -> DataFrame:
    """For each token, in line order then position, how often its word has
    been seen so far.  Frequent words are split into ordered chunks."""
    tokens = tokenize(df, line, keep=(line_order,), token="word")
    counted = running_aggregate(
        tokens, ["word"], [line_order, "pos"], {"cnt": count_so_far()}, hot_rows=hot_rows
    )
    return counted.select(line_order, "pos", "word", "cnt")
