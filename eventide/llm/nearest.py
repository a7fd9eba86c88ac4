"""Exact top-k search by inner product in M-trees of bounded size.

All vectors are cut into subtrees of at most ``subtree_rows`` vectors.  A subtree is an M-tree of
two levels: pages around routing objects, each with its covering radius and its distance to
the subtree's own routing object; every entry keeps its distance to its page's.  By the
triangle inequality, the inner product of a query with anything within ``r`` of ``c`` is at most
``query . c + |query| * r``.  Searches visit pages in the order of that bound and leave out
pages, and entries of a page, whose stored distances show that they cannot enter the result.

Each query first visits the subtree with its highest bound.  The score that it finds there rules
out other subtrees; it then visits the rest.  A task holds one subtree, and queries stream by.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.session import materialize

INDEX = "subtree long, page int, id long, vector array<long>, distance double"
FOUND = "query_id long, vec_id long, score long"
MAX_ROUTERS = 1024
QUERIES_AT_ONCE = 1024
#: Scores are whole numbers, so a bound this far below one cannot hide it.
SLACK = 0.25
EXACT = float(1 << 53)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; in floating point only where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < EXACT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of every row of ``a`` to every row of ``b``."""
    a, b = a.astype(float), b.astype(float)
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def pages_of(vectors: np.ndarray, page_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Routing objects, and for each vector the nearest of them and its distance."""
    n = math.ceil(len(vectors) / page_rows)
    centers = np.unique(vectors[np.linspace(0, len(vectors) - 1, n).astype(int)], axis=0)
    page, distance = np.zeros(len(vectors), int), np.zeros(len(vectors))
    for i in range(0, len(vectors), 4096):
        apart = _distances(vectors[i : i + 4096], centers)
        page[i : i + 4096], distance[i : i + 4096] = apart.argmin(1), apart.min(1)
    return centers, page, distance


class Subtree:
    """One M-tree, read from its rows of the index."""

    def __init__(self, rows: pa.Table, width: int):
        page, distance = rows["page"].to_numpy(), rows["distance"].to_numpy()
        vectors = _matrix(rows["vector"].combine_chunks(), width)
        head = rows["id"].is_null().to_numpy()
        top = head & (page < 0)
        self.center = vectors[top]
        heads = np.flatnonzero(head & ~top)
        heads = heads[np.argsort(page[heads])]
        self.centers, self.parent_distance = vectors[heads], distance[heads]
        entries = np.flatnonzero(~head)
        entries = entries[np.lexsort((-distance[entries], page[entries]))]
        self.ids, self.vectors = rows["id"].take(pa.array(entries)).to_numpy(), vectors[entries]
        self.distance = distance[entries]
        self.first = np.searchsorted(page[entries], np.arange(len(heads) + 1))
        self.radius = self.distance[self.first[:-1]]  # the farthest entry comes first

    def search(self, own: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> np.ndarray:
        """Rows ``(query, id, score)`` of each query's ``k`` best entries with at least its ``least`` score.

        Each step takes the next page of every query, best bound first, and handles queries at the
        same page together.  ``own`` holds the ids that queries must not find.
        """
        norms = np.sqrt((queries.astype(float) ** 2).sum(1))
        near_top = _products(queries, self.center)
        # what stored distances tell before any page's routing object is compared
        within = near_top + norms[:, None] * (self.parent_distance + self.radius)
        pages = np.flatnonzero((within + SLACK >= least[:, None]).any(0))
        dots = _products(queries, self.centers[pages]).astype(float)
        bounds = np.minimum(within[:, pages], dots + norms[:, None] * self.radius[pages])
        order = np.argsort(-bounds, axis=1, kind="stable")
        every = np.arange(len(queries))
        least, best = least.copy(), np.zeros((0, 3), np.int64)
        for step in range(len(pages)):
            column = order[:, step]
            active = np.flatnonzero(bounds[every, column] + SLACK >= least)
            if not len(active):
                break
            hits = [best]
            for at in np.unique(column[active]):
                rows = active[column[active] == at]
                hits.append(self._visit(rows, pages[at], dots[rows, at], norms[rows], own, queries, least))
            best = best_rows(np.concatenate(hits), k)
            last = np.flatnonzero(np.r_[best[1:, 0] != best[:-1, 0], True])
            full = last[np.diff(np.r_[-1, last]) == k]
            least[best[full, 0]] = np.maximum(least[best[full, 0]], best[full, 2])
        return best

    def _visit(self, rows, page, dots, norms, own, queries, least) -> np.ndarray:
        """Entries of one page that reach the least score of the queries ``rows``."""
        first, end = self.first[page], self.first[page + 1]
        # entries nearer to the routing object than this cannot reach any query's least score
        reach = ((least[rows] - SLACK - dots) / np.maximum(norms, 1e-300)).min()
        end = first + np.searchsorted(-self.distance[first:end], -reach * (1 - 1e-9) + 1e-9, side="right")
        scores = _products(queries[rows], self.vectors[first:end])
        row, entry = np.nonzero((scores >= least[rows][:, None]) & (self.ids[first:end] != own[rows][:, None]))
        return np.stack([rows[row], self.ids[first + entry], scores[row, entry]], axis=1)


def best_rows(hits: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest scores of each query, smaller ids first in a tie."""
    hits = hits[np.lexsort((hits[:, 1], -hits[:, 2], hits[:, 0]))]
    starts = np.searchsorted(hits[:, 0], hits[:, 0])
    return hits[np.arange(len(hits)) - starts < k]


def _batch(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _lists(vectors: np.ndarray) -> pa.Array:
    offsets = pa.array(np.arange(len(vectors) + 1) * vectors.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(vectors.reshape(-1)))


def build_index(vectors: DataFrame, width: int, subtree_rows: int, page_rows: int) -> DataFrame:
    """The subtrees of all vectors, stored as a table.

    ``vectors`` has ``id`` and ``vector``, all of ``width`` whole numbers.  At most ``MAX_ROUTERS``
    vectors, chosen by checksum, say which ones belong together; rows are then ordered by
    nearest router, distance and id and cut into subtrees, so a group of copies
    fills several of them.  Rows without ``id`` hold routing objects: of the subtree on page -1,
    with its covering radius, and of each page with its distance to that.
    """
    total = vectors.count()
    tasks = max(1, math.ceil(total / subtree_rows))
    chosen = vectors.orderBy(F.xxhash64("id", "vector"), "id").limit(min(tasks, MAX_ROUTERS)).select("vector").collect()
    routers = np.array([r["vector"] for r in chosen], np.int64).reshape(-1, width)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _distances(_matrix(batch["vector"], width), routers)
            yield _batch({"id": batch["id"], "vector": batch["vector"], "router": apart.argmin(1), "away": apart.min(1)})

    def plant(task: int, group: list[pa.Table], number: int) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_tables(group).combine_chunks()
        own = _matrix(rows["vector"].combine_chunks(), width)
        middle = own[_distances(own, own.mean(0)[None]).argmin()][None]
        centers, page, distance = pages_of(own, page_rows)
        subtree, heads = (task << 32) + number, len(centers) + 1
        yield _batch({
            "subtree": np.full(heads, subtree), "page": np.arange(-1, heads - 1, dtype=np.int32),
            "id": pa.nulls(heads, pa.int64()), "vector": _lists(np.concatenate([middle, centers])),
            "distance": np.r_[_distances(own, middle).max(), _distances(centers, middle)[:, 0]]})
        for i in range(0, len(own), 4096):
            part = slice(i, i + 4096)
            yield _batch({
                "subtree": np.full(len(page[part]), subtree), "page": page[part].astype(np.int32),
                "id": rows["id"].combine_chunks()[part], "vector": _lists(own[part]), "distance": distance[part]})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, number, held = TaskContext.get().partitionId(), 0, []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            while len(table):
                room = subtree_rows - sum(map(len, held))
                held.append(table[:room])
                table = table[room:]
                if sum(map(len, held)) == subtree_rows:
                    yield from plant(task, held, number)
                    held, number = [], number + 1
        if held:
            yield from plant(task, held, number)

    placed = vectors.mapInArrow(place, "id long, vector array<long>, router long, away double")
    ordered = placed.repartitionByRange(tasks, "router", "away", "id").sortWithinPartitions("router", "away", "id")
    return materialize(ordered.select("id", "vector").mapInArrow(cut, INDEX), "m-trees")


def _bounds(queries: DataFrame, index: DataFrame, width: int, at_once: int = 16_384) -> DataFrame:
    """``query_id``, ``subtree`` and ``bound``, the highest score that the subtree can hold.

    Subtrees are taken in blocks of ``at_once``, so what executors hold stays bounded.
    """
    found = None
    block: list = []

    def compare(rows: list) -> DataFrame:
        centers = np.array([r["vector"] for r in rows], np.int64).reshape(-1, width)
        radius, subtree = np.array([r["distance"] for r in rows]), np.array([r["subtree"] for r in rows])

        def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, len(batch), 64):
                    part = batch.slice(i, 64)
                    own = _matrix(part["vector"], width)
                    norms = np.sqrt((own.astype(float) ** 2).sum(1))
                    most = _products(own, centers) + norms[:, None] * radius
                    yield _batch({
                        "query_id": np.repeat(part["query_id"].to_numpy(), len(subtree)),
                        "subtree": np.tile(subtree, len(part)), "bound": most.reshape(-1)})

        return queries.mapInArrow(bound, "query_id long, subtree long, bound double")

    for row in index.where("page = -1").toLocalIterator():
        block.append(row)
        if len(block) == at_once:
            found, block = compare(block) if found is None else found.union(compare(block)), []
    if block:
        found = compare(block) if found is None else found.union(compare(block))
    return found


def _visit_subtrees(routed: DataFrame, index: DataFrame, width: int, k: int) -> DataFrame:
    """Search ``routed`` queries (``subtree``, ``query_id``, ``vector``, ``least``) in their subtrees."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tree, current = [], None, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            subtree, is_query = table["subtree"].to_numpy(), table["query_id"].is_valid().to_numpy()
            edges = np.flatnonzero((subtree[1:] != subtree[:-1]) | (is_query[1:] != is_query[:-1])) + 1
            for a, b in zip([0, *edges], [*edges, len(table)]):
                if subtree[a] != current:
                    held, tree, current = [], None, subtree[a]
                if not is_query[a]:
                    held.append(table[a:b])
                    continue
                if tree is None:
                    tree, held = Subtree(pa.concat_tables(held), width), []
                for i in range(a, b, QUERIES_AT_ONCE):
                    part = table[i : min(b, i + QUERIES_AT_ONCE)]
                    own = part["query_id"].to_numpy()
                    hits = tree.search(own, _matrix(part["vector"].combine_chunks(), width), part["least"].to_numpy(), k)
                    yield _batch({"query_id": own[hits[:, 0]], "vec_id": hits[:, 1], "score": hits[:, 2]})

    rows = index.withColumns({"query_id": F.lit(None).cast("long"), "least": F.lit(None).cast("long")}).unionByName(
        routed, allowMissingColumns=True)
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartition(tasks, "subtree").sortWithinPartitions("subtree", F.col("query_id").asc_nulls_first())
    return placed.mapInArrow(search, FOUND)


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "id", vector_col: str = "vector",
    subtree_rows: int | None = None, page_rows: int = 256,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``.

    Both have ``id_col`` and ``vector_col``, an array of whole numbers.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; the smaller id comes first in a tie, and a query
    does not find rows with its own id.  With fewer than ``k`` other rows, all are returned.
    Rows whose id or vector is null, or whose vector holds a null, take no part.  Vectors of
    different lengths compare as if the shorter one ended in zeros.  Query ids must be unique.
    Scores must fit a long.
    """
    spark = vectors.sparkSession
    found = spark.createDataFrame([], FOUND)

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<long>").alias("vector"))
        return rows.where("id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")

    vectors, queries = usable(vectors), usable(queries)
    total, longest = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(1, longest or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))).alias("vector")
    if total:
        # small tables are spread over all cores
        cores = spark.sparkContext.defaultParallelism
        rows = subtree_rows or min(1 << 16, max(1024, math.ceil(total / (2 * cores))))
        index = build_index(vectors.select("id", padded), width, rows, page_rows)
        queries = materialize(queries.select(F.col("id").alias("query_id"), padded), "queries")
        bounds = materialize(_bounds(queries, index, width), "bounds")
        first = bounds.groupBy("query_id").agg(F.max_by("subtree", F.struct("bound", "subtree")).alias("subtree"))
        lowest = F.lit(-(1 << 62))
        seeds = materialize(_visit_subtrees(queries.join(first, "query_id").withColumn("least", lowest), index, width, k), "seeds")
        reached = seeds.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least"))
        rest = bounds.join(first.withColumnRenamed("subtree", "visited"), "query_id").where("subtree <> visited")
        rest = rest.join(reached, "query_id", "left").where(F.col("least").isNull() | (F.col("bound") + SLACK >= F.col("least")))
        routed = rest.select("query_id", "subtree", F.coalesce("least", lowest).alias("least")).join(queries, "query_id")
        found = seeds.union(_visit_subtrees(routed, index, width, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
