"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node itself.

    With ``larger_only`` the neighbours above the node move, else those below it and
    the node.  Each step keeps components as they are.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    pairs = both if larger_only else both.where("b < a")
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = pairs.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node (``node``) and the smallest node it can reach (``root``).

    ``links`` has the long columns ``a`` and ``b``.  Every round is written to the
    shared checkpoint folder; the number of rounds grows with the logarithm of the
    longest chain.  Nodes without links have no row.
    """
    links = materialize(links.where("a <> b"), "links")
    before = None
    while True:
        links = materialize(_stars(_stars(links, True), False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return found.union(links.select(F.col("b"), F.col("b")).distinct())
