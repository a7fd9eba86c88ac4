"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits; two documents are linked if theirs differ in few bits.
Equal fingerprints are grouped first, so exact copies never form pairs.  Candidates
agree in two of ``max_bits + 2`` bit blocks, as any two linked fingerprints must.
Each fingerprint carries a table of its distances to fixed reference fingerprints
(pivots).  By the triangle inequality, two linked fingerprints differ by at most
``max_bits`` in every coordinate of the table; other pairs are discarded without a look at
the fingerprints themselves, and the survivors are verified.

Buckets above ``max_bucket`` fingerprints are cut into parts, and each pair of parts
is compared in its own cell, so no task holds an unbounded bucket.  Cells report a
spanning forest of their links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.session import materialize

#: Reference fingerprints, far apart from each other: the first 64-bit words of the
#: hashes of 0 to 7.
PIVOTS = [xxhash.xxh64_intdigest(bytes([i]), seed=0) for i in range(8)]
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, unsigned.

    ASCII letters are lower-cased and words stand between ASCII white space.  A text
    with fewer words than a shingle is one shingle; one without words, or a null
    text, has fingerprint zero.  A bit is set if it is set in over half the shingle
    hashes (XXH64, seed 42), repeats included.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[-n:]
    ones = np.zeros(64, np.int64)
    for i in range(0, n, SHINGLES_AT_ONCE):
        part = slice(i, min(n, i + SHINGLES_AT_ONCE))
        spans = zip(starts[part].tolist(), ends[part].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """The SimHash fingerprint of a text column as a signed long."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = (simhash(t.as_py(), shingle_words) for t in batch)
            yield pa.array(np.fromiter(values, np.uint64, len(batch)).view(np.int64))

    return hashed(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def with_pivot_table(fingerprints: DataFrame) -> DataFrame:
    """Add ``pivot_table``: the distances of ``fp`` to the pivots, one byte each."""
    table = F.lit(0).cast("long")
    for i, pivot in enumerate(PIVOTS):
        distance = F.bit_count(F.col("fp").bitwiseXOR(F.lit(_signed(pivot)))).cast("long")
        table = table.bitwiseOR(F.shiftleft(distance, 8 * i))
    return fingerprints.withColumn("pivot_table", table)


def bucketed(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint and pair of bit blocks; linked fingerprints share a bucket."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = list(zip(edges[:-1], edges[1:]))
    keys = []
    for i, pair in enumerate(combinations(blocks, 2)):
        mask = sum(((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in pair)
        bits = F.col("fp").bitwiseAND(F.lit(_signed(mask)))
        keys.append(F.struct(F.lit(i).alias("blocks"), bits.alias("bits")))
    return fingerprints.withColumn("bucket", F.explode(F.array(*keys)))


def split_buckets(rows: DataFrame, max_bucket: int) -> DataFrame:
    """Give each row the cells of its bucket; two rows of a bucket meet in at least one.

    A bucket within the limit is one cell.  A larger one has p parts and a cell for
    each pair of parts; a row goes to the p cells of its own part.
    """
    parts = F.ceil(F.col("n") / max_bucket).cast("int")
    large = materialize(
        rows.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > max_bucket)
        .select(F.col("bucket").alias("large_bucket"), parts.alias("parts")),
        "large-buckets",
    )
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    return (
        rows.join(large, F.col("bucket") == F.col("large_bucket"), "left")
        .withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", other)
        .withColumn("cell", F.struct(F.least("own", "other"), F.greatest("own", "other")))
        .drop("large_bucket", "parts", "own", "other")
    )


def cell_links(fps: np.ndarray, tables: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between the fingerprints of one cell.

    ``tables`` holds a row of pivot distances for each.  A fingerprint that has been
    reached is not looked at again, so a dense group costs little.
    """
    links, left = [], np.arange(len(fps))
    while len(left) > 1:
        frontier, left = [int(left[0])], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = (np.abs(tables[left] - tables[at]) <= max_bits).all(axis=1)
            near[near] = np.bitwise_count(fps[left[near]] ^ fps[at]) <= max_bits
            reached = left[near].tolist()
            links += [(at, x) for x in reached]
            frontier += reached
            left = left[~near]
    return links


def _links_of_sorted(rows: pa.Table, max_bits: int) -> pa.RecordBatch:
    """Links within each cell of rows that are sorted by cell."""
    cells, ids = rows["cell_id"].to_numpy(), rows["rep"].to_numpy()
    fps = rows["fp"].to_numpy().view(np.uint64)
    tables = np.ascontiguousarray(rows["pivot_table"].to_numpy()).view(np.int8).reshape(-1, 8)
    a, b = [], []
    start = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    size = np.diff(np.r_[start, len(cells)])
    pairs = start[size == 2]  # most shared cells hold two fingerprints: all at once
    near = (np.abs(tables[pairs] - tables[pairs + 1]) <= max_bits).all(axis=1)
    near[near] = np.bitwise_count(fps[pairs[near]] ^ fps[pairs[near] + 1]) <= max_bits
    a += pairs[near].tolist()
    b += (pairs[near] + 1).tolist()
    for i, n in zip(start[size > 2].tolist(), size[size > 2].tolist()):
        for x, y in cell_links(fps[i : i + n], tables[i : i + n], max_bits):
            a.append(i + x)
            b.append(i + y)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[np.array(x, np.int64)], pa.int64()) for x in (a, b)], ["a", "b"]
    )


def near_links(fingerprints: DataFrame, max_bits: int = 4, max_bucket: int = 4096) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` has one row per fingerprint: ``fp`` and ``rep``, the id that
    stands for it.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            cells = rows["cell_id"].to_numpy()
            complete = np.flatnonzero(cells != cells[-1]) if len(cells) else []
            cut = int(complete[-1]) + 1 if len(complete) else 0
            yield _links_of_sorted(rows.slice(0, cut), max_bits)
            rest = rows.slice(cut)
        if rest is not None:
            yield _links_of_sorted(rest, max_bits)

    rows = bucketed(with_pivot_table(fingerprints), max_bits)
    return (
        split_buckets(rows, max_bucket)
        .select(F.xxhash64("bucket", "cell").alias("cell_id"), "fp", "rep", "pivot_table")
        .repartition("cell_id").sortWithinPartitions("cell_id")
        .mapInArrow(compare, "a long, b long").distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 4, max_bits: int = 4,
) -> DataFrame:
    """Each row's id, fingerprint and the smallest id that its links lead to.

    Returns ``doc_id``, ``fp`` (signed long) and ``component_id``, one row per input
    row.  Texts without words share fingerprint zero and are linked like any other.
    Rows with a null id link nothing; their component is that of their fingerprint.
    """
    hashed = materialize(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            fingerprint(F.col(text_col), shingle_words).alias("fp"),
        ),
        "fingerprints",
    )
    groups = hashed.groupBy("fp").agg(F.min("doc_id").alias("rep"))
    links = near_links(groups.where("rep IS NOT NULL"), max_bits)
    roots = connected_components(links)
    component = F.coalesce("root", "rep").alias("component_id")
    classes = groups.join(roots, F.col("rep") == F.col("node"), "left").select("fp", component)
    return hashed.join(classes, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 4, max_bits: int = 4,
) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest id.

    Columns stay as they are.  Rows that share an id are one document: it goes if all
    of them are copies, and of its equal texts one row stays.  Rows without an id stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    copies = F.every(F.col("component_id") != F.col("doc_id")).alias("copies")
    marks = materialize(  # a stored table's size is known, so Spark can choose the join by it
        found.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id"))
        .agg(copies, F.count("*").alias("n")).where("copies OR n > 1"),
        "copies",
    )
    own = F.col(id_col) == F.col("_id")
    kept = docs.join(marks, own, "left_anti")
    repeated = marks.where("NOT copies")
    if repeated.isEmpty():
        return kept
    return kept.union(docs.join(repeated, own, "left_semi").dropDuplicates([id_col, text_col]))
