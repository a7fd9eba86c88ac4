"""Chat records from reply trees: the best branches, each formatted as one conversation.

A message names the one it answers.  Self-joins that double their reach each time find how
deep every message lies and what its branch scores, so a chain of n replies takes log n
joins.  The branches of a tree are ranked by their mean score, and the messages of
each chosen path become one text with a loss mask over the assistant's parts.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.session import materialize

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows the first character of a control string of common chat templates.
CONTROL = r"(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, after its first character.

    Strings that already look escaped get one more, so ``unescape`` restores any text.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def _join_up(rows: DataFrame, above: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row's ``up`` with the message of the same tree that it names."""
    above = above.select(*(F.col(c).alias(f"above_{c}") for c in above.columns))
    same = F.col("tree").eqNullSafe(F.col("above_tree")) & (F.col("up") == F.col("above_node"))
    return rows.join(above, same, how)


def ancestors(messages: DataFrame) -> list[DataFrame]:
    """Tables of ``tree``, ``node``, ``up``, ``depth`` and ``total`` with doubling reach.

    In the k-th table ``up`` is the ancestor 2^k steps above, or null past the first
    message; ``depth`` and ``total`` count the messages on the way and add their scores.
    The last table has reached the top everywhere, but for replies that run in circles.
    """
    rows = messages.select("tree", "node", F.col("parent").alias("up"), "score")
    first = _join_up(rows, rows.select("tree", "node"), "left").select(
        "tree", "node", F.col("above_node").alias("up"), F.lit(1).cast("long").alias("depth"),
        F.coalesce("score", F.lit(0.0)).alias("total"),
    )
    tables = [materialize(first, "ancestors")]
    n = tables[0].count()
    while 1 << len(tables) <= 2 * n and tables[-1].where("up IS NOT NULL").limit(1).count():
        last = tables[-1]
        longer = _join_up(last.where("up IS NOT NULL"), last).select(
            "tree", "node", F.col("above_up").alias("up"),
            (F.col("depth") + F.col("above_depth")).alias("depth"),
            (F.col("total") + F.col("above_total")).alias("total"),
        )
        longer = longer.union(last.where("up IS NULL"))
        tables.append(materialize(longer, "ancestors"))
    return tables


def best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The messages on each tree's best root-to-leaf paths.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent``, ``score`` and any
    other columns.  A message whose parent is null or missing starts a tree.  Paths rank
    by mean score, then length, then the leaf's id.  Adds ``path`` (the rank, from 1)
    and ``depth`` (from 1).  Replies that run in circles have no first message and no path.
    """
    tables = ancestors(messages)
    top = tables[-1].where("up IS NULL")
    parents = tables[0].where("up IS NOT NULL").select(
        F.col("tree").alias("t"), F.col("up").alias("n")
    ).distinct()
    leaf = F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n"))
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "node")
    chosen = (
        top.join(parents, leaf, "left_anti").withColumn("path", F.row_number().over(order))
        .where(F.col("path") <= per_tree).select("tree", "node", "path")
    )

    members = materialize(chosen, "paths")
    for table in tables[:-1]:
        above = _join_up(members.withColumn("up", F.col("node")), table.where("up IS NOT NULL"))
        added = above.select("tree", F.col("above_up").alias("node"), "path")
        members = materialize(members.union(added), "paths")
    members = members.withColumn("up", F.col("node"))
    placed = _join_up(members, top).select(
        F.col("tree").alias("t"), F.col("node").alias("n"), "path", F.col("above_depth").alias("depth")
    )
    return messages.join(placed, leaf).drop("t", "n")


def format_paths(paths: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``tree`` and ``path``: ``formatted`` and ``loss_mask``.

    Each message becomes its role and text between control strings; those inside texts
    are escaped.  The mask lists the start and end (exclusive, in characters) of each
    text by ``trained_role``.  Null roles and texts count as empty.
    """
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    before = Window.partitionBy("tree", "path").orderBy("depth")
    turns = (
        paths.select("tree", "path", "depth", "role", F.concat(F.lit(START), role, F.lit(MIDDLE)).alias("head"), text.alias("body"))
        .withColumn("piece", F.concat("head", "body", F.lit(END)))
        .withColumn("end", F.sum(F.length("piece")).over(before) - len(END))
        .withColumn("start", F.col("end") - F.length("body"))
    )
    span = F.when(F.col("role") == trained_role, F.struct("start", "end"))
    return (
        turns.groupBy("tree", "path")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "piece", span.alias("span")))).alias("turns"))
        .select(
            "tree", "path", F.array_join("turns.piece", "").alias("formatted"),
            F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_mask"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation, as an array of structs."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>", -1), lambda p: p != "")

    def turn(piece: Column) -> Column:
        parts = F.split(F.substring(piece, F.lit(len(START) + 1), F.length(piece)), r"<\|im_sep\|>", 2)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(pieces, turn)


def masked_text(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(
        F.transform(
            mask, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
        ),
        "",
    )
