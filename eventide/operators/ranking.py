"""Top-N per window over finished counts, and the readable report of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.windows import window_count


def top_n_from_counts(counts: DataFrame, group: Sequence[str], item: str, n: int,
                      cnt: str = "cnt") -> DataFrame:
    """Keep the ``n`` best items per group: ``cnt`` descending, then ``item``
    ascending; ranks 1..n without ties.

    ``row_number() <= n`` lets Spark insert a partial window-group limit before
    the shuffle, so each map task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(F.col(cnt).desc(), F.col(item).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n)


def top_n_per_window(df: DataFrame, item: str, n: int, size_ms: int, slide_ms: int,
                     ts: str = "ts") -> DataFrame:
    """Count rows per item and sliding window, then keep the top ``n`` per window."""
    counts = window_count(df, [item], size_ms, slide_ms, ts)
    top = top_n_from_counts(counts, ["window_start", "window_end"], item, n)
    return top.select("window_start", "window_end", "rank", item, "cnt")


def top_n_report(ranked: DataFrame, item: str = "url") -> DataFrame:
    """One text block per window: a header line with the bounds, then
    ``No.<rank> url: <item> views: <cnt>`` per kept rank in rank order."""
    lines = ranked.groupBy("window_start", "window_end").agg(
        F.sort_array(F.collect_list(F.struct("rank", item, "cnt"))).alias("top")
    )
    body = F.transform(
        "top",
        lambda r: F.concat(
            F.lit("No."), r["rank"].cast("string"), F.lit(" url: "), r[item],
            F.lit(" views: "), r["cnt"].cast("string"),
        ),
    )
    header = F.concat(
        F.lit("window: ["), F.col("window_start").cast("string"), F.lit(", "),
        F.col("window_end").cast("string"), F.lit(")"),
    )
    return lines.select(
        "window_start", "window_end",
        F.array_join(F.concat(F.array(header), body), "\n").alias("report"),
    )
