"""Row-level projections, filters, rule-based expansion, routing and unions.

All of these are ``Column`` expressions, so they work unchanged on tables and
streams, stay in whole-stage code generation and let Catalyst push filters and
column pruning into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import col_of


def project(df: DataFrame, *exprs: Column | str) -> DataFrame:
    """Keep or compute the given columns (a ``map`` to a narrower record)."""
    return df.select(*exprs)


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and blanks matter)."""
    return df.where(F.col(column) == F.lit(value))


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose ``column`` contains ``text`` as a literal, case-sensitive substring."""
    return df.where(F.col(column).contains(F.lit(text)))


def expand_by_rule(
    df: DataFrame,
    key: str,
    rules: Sequence[tuple[str, Sequence[Column | str]]],
    *,
    keep: Sequence[str] = ("seq",),
) -> DataFrame:
    """Emit zero or more strings per row, chosen by the row's ``key`` value.

    ``rules`` pairs a key value with the columns to emit, in order; rows whose
    key matches no rule emit nothing.  The output has ``keep`` columns, ``pos``
    (the position among the row's outputs) and ``value``.
    """
    choice = F.lit(None).cast("array<string>")
    for value, outputs in reversed(list(rules)):
        arr = F.array(*[col_of(o).cast("string") for o in outputs])
        choice = F.when(F.col(key) == F.lit(value), arr).otherwise(choice)
    return df.select(*keep, F.posexplode(choice).alias("pos", "value"))


def route_by_value(
    df: DataFrame,
    column: str,
    routes: Sequence[tuple[str, str]],
    default: str,
    *,
    route_col: str = "route",
) -> DataFrame:
    """Tag every row with exactly one route: the first ``(value, route)`` pair
    whose value equals ``column``, else ``default`` (nulls included)."""
    route = F.lit(default)
    for value, name in reversed(list(routes)):
        route = F.when(F.col(column) == F.lit(value), F.lit(name)).otherwise(route)
    return df.withColumn(route_col, route)


def write_routes(df: DataFrame, path: str, route_col: str = "route",
                 mode: str = "errorifexists") -> None:
    """Write each route to its own folder (``route=<name>``) in one pass."""
    df.write.mode(mode).partitionBy(route_col).parquet(path)


def union_mapped(left: DataFrame, right: DataFrame, left_exprs: Sequence[Column],
                 right_exprs: Sequence[Column]) -> DataFrame:
    """Map two differently shaped inputs to one shape and merge them, keeping duplicates."""
    return left.select(*left_exprs).unionByName(right.select(*right_exprs))
