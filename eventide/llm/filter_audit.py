"""What each document filter removes, for every order in which the filters can run.

Documents are first counted in mask cells: per part, one count for each combination of
filters that they fail.  A recursive query then extends each filter order by one unused
filter at a time.  A level joins the cells of the part, and what the new filter removes are
the cells that hold its bit but none of the bits applied before it.  The documents
themselves are read once, however many orders there are.
"""

from __future__ import annotations

from contextlib import contextmanager
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.session import materialize

ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

ORDERS_SQL = """
WITH RECURSIVE prefixes(part, filter_order, applied, steps) AS (
  SELECT part, '', 0L, {no_steps} FROM {cells}
  UNION ALL
  SELECT p.part, concat(p.filter_order, f.letter), p.applied | f.bit, concat(p.steps, array(
    aggregate(c.cells, named_struct('filter', f.letter, {zeros}), (a, x) -> named_struct(
      'filter', a.filter,
      'kept', a.kept + if(x.mask & (p.applied | f.bit) = 0, x.n, 0L),
      'removed', a.removed + if(x.mask & f.bit <> 0 AND x.mask & p.applied = 0, x.n, 0L),
      'redundant', a.redundant + if(x.mask & f.bit <> 0 AND x.mask & p.applied <> 0, x.n, 0L),
      'unique_fails', a.unique_fails + if(x.mask = f.bit, x.n, 0L),
      'good_lost', a.good_lost + if(x.mask & f.bit <> 0 AND x.mask & p.applied = 0, x.good, 0L),
      'toxic_lost', a.toxic_lost + if(x.mask & f.bit <> 0 AND x.mask & p.applied = 0, x.toxic, 0L)))))
  FROM prefixes p
  JOIN {cells} c ON c.part = p.part
  LATERAL VIEW explode(filter({filters}, x -> p.applied & x.bit = 0)) unused AS f
)
SELECT part, filter_order, posexplode(steps) AS (step, metrics)
FROM prefixes WHERE length(filter_order) = {n_filters}
"""
METRICS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


@contextmanager
def _unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """Spark stops a recursive query at a million rows; every part has 326 here."""
    before = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(ROW_LIMIT, before) if before else spark.conf.unset(ROW_LIMIT)


def failed_filters(
    docs: DataFrame, failures: Mapping[str, Column], doc_id: str = "doc_id", part: str = "part", text: str = "text",
) -> DataFrame:
    """``doc_id``, ``part``, ``digest`` of the text and ``mask``, the bits of the filters that each document fails.

    ``failures`` maps a filter's letter to its condition, from the lowest bit up; a null condition
    counts as passed.  A null text equals an empty one.
    """
    mask = F.lit(0).cast("long")
    for i, fails in enumerate(failures.values()):
        mask = mask.bitwiseOR(F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    digest = F.unhex(F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary"), 256))
    return docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{part}`").alias("part"), digest.alias("digest"), mask.alias("mask"))


def count_cells(marked: DataFrame, copy_bit: int) -> DataFrame:
    """Documents counted by ``part`` and ``mask``: ``n``, and the ``good`` and ``toxic`` ones of them.

    ``marked`` comes from :func:`failed_filters`, with the boolean columns ``good`` and ``toxic``.
    Here documents also fail the filter ``copy_bit`` if a smaller id in the whole table has the same
    text.  Copies are counted before they are shuffled, so a text that fills a third of the table
    is one row per task.  Of rows that repeat both id and text, one counts as the first.
    """
    groups = marked.groupBy("digest", "part", "mask", "good", "toxic").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("id"))
    order = Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last(), "part", "mask", "good", "toxic")
    firsts = F.when(F.row_number().over(order) == 1, 1).otherwise(0).cast("long")
    split = F.array(
        F.struct("mask", F.col("firsts").alias("n")),
        F.struct(F.col("mask").bitwiseOR(F.lit(copy_bit)).alias("mask"), (F.col("n") - F.col("firsts")).alias("n")))
    rows = groups.withColumn("firsts", firsts).select("part", "good", "toxic", F.inline(split)).where("n > 0")

    def total(flag: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("n"))), F.lit(0)).cast("long").alias(flag)

    return rows.groupBy("part", "mask").agg(F.sum("n").alias("n"), total("good"), total("toxic"))


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """The metrics of every step of every order of the filters, per part.

    ``cells`` comes from :func:`count_cells`, with one bit per entry of ``letters``.  One row
    per ``part``, ``filter_order`` (all permutations) and ``step`` (from 1), zeros included;
    counts within the part:

    * ``kept``: documents left after this step; ``removed``: those it takes out,
    * ``redundant``: documents that fail its filter but were gone before,
    * ``unique_fails``: documents that fail this filter only,
    * ``good_lost`` and ``toxic_lost``: the good and the toxic ones among ``removed``,
    * ``shapley``: ``removed`` of its filter, summed over all orders.

    No cells give no rows.  Null parts must be named first; they are left out.
    """
    spark = cells.sparkSession
    per_part = materialize(
        cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")),
        "mask-cells")
    filters = ", ".join(f"named_struct('letter', '{c}', 'bit', {1 << i}L)" for i, c in enumerate(letters))
    fields = ", ".join(f"{m}: bigint" for m in METRICS)
    query = ORDERS_SQL.format(
        cells="{cells}", filters=f"array({filters})", n_filters=len(letters),
        no_steps=f"CAST(array() AS array<struct<filter: string, {fields}>>)",
        zeros=", ".join(f"'{m}', 0L" for m in METRICS))
    with _unlimited_recursion(spark):
        steps = materialize(spark.sql(query, cells=per_part), "filter-orders")
    over_orders = F.sum("metrics.removed").over(Window.partitionBy("part", "metrics.filter"))
    return steps.select(
        "part", "filter_order", (F.col("step") + 1).alias("step"),
        *(F.col(f"metrics.{m}").alias(m) for m in METRICS), over_orders.alias("shapley"))
