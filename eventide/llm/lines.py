"""Boilerplate lines, found by how many of a site's pages hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize


def _digest(line: Column) -> Column:
    """128 bits of a line, enough to take equal digests for equal lines."""
    return F.struct(F.xxhash64(line), F.xxhash64(F.lit("line"), line))


def boilerplate(
    docs: DataFrame, host_col: str = "source", text_col: str = "text",
    max_ratio: float = 0.01, min_pages: int = 5,
) -> DataFrame:
    """Per host, the digests of the lines on more than ``max_ratio`` of its pages.

    Pages with equal texts count as one, so a page that was copied many times does not turn
    its own lines into boilerplate.  Lines on fewer than ``min_pages`` pages are never
    boilerplate.  A host has at most its mean lines per page divided by ``max_ratio`` such
    lines, however many pages it has.  Blank lines are not counted.
    """
    host, page = F.col(host_col).alias("host"), _digest(F.col(text_col)).alias("page")
    lines = F.filter(F.array_distinct(F.split(text_col, "\n")), lambda x: x.rlike("[^ \\t-\\r]"))
    total = docs.select(host, page).distinct().groupBy("host").agg(F.count("*").alias("total"))
    pages = (
        docs.select(host, page, F.transform(lines, _digest).alias("lines")).dropDuplicates(["host", "page"])
        .select("host", F.explode("lines").alias("line"))
        .groupBy("host", "line").agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    often = pages.join(total.withColumnRenamed("host", "h"), F.col("host").eqNullSafe(F.col("h")))
    return (
        often.where(F.col("pages") > max_ratio * F.col("total"))
        .groupBy("host").agg(F.collect_list("line").alias("_common_lines"))
    )


def drop_boilerplate(
    docs: DataFrame, host_col: str = "source", text_col: str = "text",
    max_ratio: float = 0.01, min_pages: int = 5,
) -> DataFrame:
    """Remove each host's boilerplate lines from its texts; add ``n_dropped_lines``.

    All rows and other lines stay, in order.  Null texts stay null; rows without a
    host form one host.  A text that holds nothing but boilerplate becomes empty.
    """
    common = materialize(  # a stored table's size is known, so Spark can choose the join by it
        boilerplate(docs, host_col, text_col, max_ratio, min_pages), "boilerplate"
    ).withColumnRenamed("host", "_host")
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("_common_lines", _digest(x)))
    rows = docs.join(common, F.col(host_col).eqNullSafe(F.col("_host")), "left")
    rows = rows.withColumn("_kept", F.when(F.col("_common_lines").isNotNull(), kept))
    dropped = F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0))
    return (
        rows.withColumn("n_dropped_lines", dropped)
        .withColumn(text_col, F.when(dropped > 0, F.array_join("_kept", "\n")).otherwise(F.col(text_col)))
        .drop("_host", "_common_lines", "_kept")
    )
