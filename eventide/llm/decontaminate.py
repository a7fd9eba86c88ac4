"""Documents that hold benchmark passages, by q-gram counts in diagonal bands.

A passage of m characters that occurs in a text with at most e edits shares at least
m + 1 - q(e + 1) of its q-grams with it, all within a band of e + 1 diagonals (text
position less passage position).  Bands of twice that width overlap by half, so one of
them holds the whole region.  Bands with enough shared q-grams are retained and verified
by a banded alignment of the whole passage.  Passages too short to keep a run of 8 bytes
under their edits are searched by shorter runs, and those under 8 bytes as whole words.

Texts are compared in lower case with every run of ASCII white space as one blank.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize

Q = 8
#: Lengths of q-grams; a passage is searched by the longest that its edits leave whole.
SIZES = (8, 5, 3, 2, 1)
FILTER_BITS = 20
BYTES_AT_ONCE = 1 << 18
CELLS_AT_ONCE = 1 << 16
SEPARATOR = b"\0" * Q
MATCH_SCHEMA = "doc_id long, item_id long, start long, end long, edits int"


def normalized(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode().split())


def qgrams(data: bytes, q: int = Q) -> np.ndarray:
    """Every run of ``q`` bytes, up to 8, as one number."""
    grams = np.frombuffer(data + SEPARATOR[: Q - q], np.uint8).astype(np.uint64)
    for step in (1, 2, 4):
        grams = grams[:-step] | grams[step:] << np.uint64(8 * step)
    return grams & np.uint64((1 << 8 * q) - 1)


def edit_budget(length: int, max_edit_rate: float) -> int:
    return int(length * max_edit_rate)


def gram_size(length: int, max_edit_rate: float) -> int:
    """The longest q-gram that a passage of this length shares with any text within its edits."""
    return next(q for q in (*SIZES, 0) if length >= q * (edit_budget(length, max_edit_rate) + 1))


def _folded(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


@dataclass
class Passages:
    """A block of benchmark passages with an index of their q-grams.

    Passages of ``whole_words`` stand between blanks and allow no edits.
    """

    ids: np.ndarray
    texts: list[bytes]
    max_edit_rate: float
    q: int = Q
    whole_words: bool = False

    def __post_init__(self) -> None:
        lengths = np.array([len(t) for t in self.texts], np.int64)
        rate = 0 if self.whole_words else self.max_edit_rate
        self.edits = np.array([edit_budget(n, rate) for n in lengths.tolist()], np.int64)
        self.needed = lengths + 1 - self.q * (self.edits + 1)
        grams = [qgrams(t, self.q) for t in self.texts]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        flat = np.concatenate(grams)
        order = np.argsort(flat, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first = np.unique(flat[order], return_index=True)
        self.first = np.r_[self.first, len(flat)]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[_folded(self.grams)] = True

    def shared(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, passage position and text position of each shared q-gram."""
        grams = qgrams(data, self.q)
        at = np.flatnonzero(self.seen[_folded(grams)])
        slot = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[slot] == grams[at]
        at, slot = at[same], slot[same]
        count = self.first[slot + 1] - self.first[slot]
        ends = np.cumsum(count)
        entry = np.repeat(self.first[slot] - (ends - count), count) + np.arange(count.sum())
        return self.item[entry], self.place[entry], np.repeat(at, count)

    def regions(self, data: bytes, starts: np.ndarray) -> np.ndarray:
        """Text, item and first diagonal of the bands with enough shared q-grams.

        ``data`` holds several texts that begin at ``starts``.
        """
        item, place, at = self.shared(data)
        text = np.searchsorted(starts, at, side="right") - 1
        width, most = self.edits[item] + 1, max(map(len, self.texts))
        band = (at - place + most) // width + 1
        n_bands = len(data) + most + 2
        key = (text * len(self.texts) + item) * n_bands + band
        key, place = np.concatenate([key, key - 1]), np.concatenate([place, place])
        needed = np.concatenate([self.needed[item]] * 2)
        for distinct in (False, True):  # a cheap count first, then without repeats in the text
            if distinct:
                order = np.lexsort((place, key))
                key, place, needed = key[order], place[order], needed[order]
                own = np.r_[True, (key[1:] != key[:-1]) | (place[1:] != place[:-1])][: len(key)]
                key, place, needed = key[own], place[own], needed[own]
            _, back, count = np.unique(key, return_inverse=True, return_counts=True)
            enough = count[back] >= needed
            key, place, needed = key[enough], place[enough], needed[enough]
        found = np.unique(key)
        owner, band = found // n_bands, found % n_bands
        text, item = owner // len(self.texts), owner % len(self.texts)
        return np.stack([text, item, (band - 1) * (self.edits[item] + 1) - most], axis=1)

    def find(self, texts: list[bytes]) -> list[tuple[int, int, int, int, int]]:
        """Text number, item number, start, end and edits of each item's best region.

        Starts lie one passage length before the ends of the alignments.
        """
        data = SEPARATOR.join(texts) + SEPARATOR
        starts = np.cumsum([0] + [len(t) + len(SEPARATOR) for t in texts[:-1]])
        regions = self.regions(data, starts)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        cells = 4 * (int(self.edits.max(initial=0)) + 1)
        step = max(1, CELLS_AT_ONCE // cells)
        for i in range(0, len(regions), step):
            part = regions[i : i + step]
            passages = [self.texts[item] for item in part[:, 1]]
            left = part[:, 2] - (self.edits[part[:, 1]] + 1)
            edits, ends = align(passages, data, left, cells)
            for (text, item, _), cost, end in zip(part.tolist(), edits.tolist(), ends.tolist()):
                if cost <= self.edits[item] and cost < best.get((text, item), (cost + 1, 0))[0]:
                    best[text, item] = cost, end - int(starts[text])
        return [
            (text, item, max(0, end - len(self.texts[item])), end, cost)
            for (text, item), (cost, end) in sorted(best.items())
        ]


def align(
    passages: list[bytes], data: bytes, left: np.ndarray, cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each passage into part of the data, and where that part ends.

    Each alignment uses the ``cells`` diagonals from its entry of ``left`` on.  One
    step handles the next character of every passage that is long enough.
    """
    order = sorted(range(len(passages)), key=lambda i: -len(passages[i]))
    lengths = np.array([len(passages[i]) for i in order])
    left, longest = left[order], int(lengths[0])
    text = np.frombuffer(data, np.uint8)
    at = left[:, None] + np.arange(longest + cells)
    window = np.where((at >= 0) & (at < len(text)), text[np.clip(at, 0, len(text) - 1)], 0)
    signs = np.zeros((len(order), longest), np.uint8)
    for row, i in enumerate(order):
        signs[row, : len(passages[i])] = np.frombuffer(passages[i], np.uint8)
    offsets = np.arange(cells, dtype=np.int32)
    costs = np.zeros((len(order), cells), np.int32)
    for i in range(longest):
        n = int(np.searchsorted(-lengths, -i))  # passages with a character at i
        now = costs[:n]
        step = now + (window[:n, i : i + cells] != signs[:n, i : i + 1])
        step[:, :-1] = np.minimum(step[:, :-1], now[:, 1:] + 1)  # the text lacks the character
        costs[:n] = np.minimum.accumulate(step - offsets, axis=1) + offsets  # the text has more
    edits, ends = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    edits[order] = costs.min(axis=1)
    ends[order] = np.clip(left + lengths + costs.argmin(axis=1), 0, len(text))
    return edits, ends


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
    max_edit_rate: float = 0.1, items_at_once: int = 20_000, least_bytes: int = 1,
) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` and ``edits`` of each passage found.

    One row per document row and item, for its closest occurrence; positions count bytes of
    the normalized text.  A passage may differ by ``max_edit_rate`` of its bytes.
    Items are taken in blocks of ``items_at_once``, each compared with all documents,
    so what executors hold stays bounded.  Items under 8 bytes are found as whole words, without
    edits; items under ``least_bytes`` match nothing, nor do null and empty items and texts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.where("text IS NOT NULL")
    items = (
        benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
        .where("text IS NOT NULL")
    )
    found = spark.createDataFrame([], MATCH_SCHEMA)
    blocks: dict[tuple[int, bool], list[tuple[int, bytes]]] = defaultdict(list)

    def search(q: int, whole_words: bool) -> DataFrame:
        rows = blocks.pop((q, whole_words))
        passages = Passages(np.array([i for i, _ in rows], object), [t for _, t in rows], max_edit_rate, q, whole_words)
        shared = spark.sparkContext.broadcast(passages)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, names = shared.value, [f.split()[0] for f in MATCH_SCHEMA.split(", ")]
            for batch in batches:
                docs = batch["doc_id"].to_pylist()
                found = [
                    (docs[row], index.ids[item], start, end, edits)
                    for row, item, start, end, edits in search_texts(index, batch["text"])
                ]
                columns = list(zip(*found)) or [[]] * 5
                kinds = [pa.int64()] * 4 + [pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], names
                )

        return texts.mapInArrow(scan, MATCH_SCHEMA)

    for row in items.toLocalIterator():
        text = normalized(row["text"])
        if not text or len(text) < least_bytes:
            continue
        kind = (3, True) if len(text) < Q else (gram_size(len(text), max_edit_rate), False)
        blocks[kind].append((row["item"], b" %b " % text if kind[1] else text))
        if len(blocks[kind]) == items_at_once:
            found = found.union(search(*kind))
    for kind in list(blocks):
        found = found.union(search(*kind))
    return found


def search_texts(index: Passages, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """``Passages.find`` over many texts of any length, a few megabytes at a time.

    Longer texts are searched in stretches that overlap by more than a passage.
    """
    overlap = 2 * max(map(len, index.texts))
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    waiting: list[tuple[int, int, bytes]] = []
    size = 0
    for row, text in enumerate(texts):
        data = normalized(text.as_py())
        if index.whole_words:
            data = b" %b " % data
        for begin in range(0, len(data), BYTES_AT_ONCE):
            waiting.append((row, begin, data[begin : begin + BYTES_AT_ONCE + overlap]))
            size += len(waiting[-1][2])
        if size < BYTES_AT_ONCE and row < len(texts) - 1:
            continue
        for i, item, start, end, edits in index.find([d for _, _, d in waiting]) if size else []:
            owner, begin, _ = waiting[i]
            if edits < best.get((owner, item), (0, 0, edits + 1))[2]:
                best[owner, item] = begin + start, begin + end, edits
        waiting, size = [], 0
    blanks = 2 if index.whole_words else 0  # around the text and the passage
    return ((row, item, start, end - blanks, edits) for (row, item), (start, end, edits) in sorted(best.items()))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark passage of 8 bytes or more; rows without an id stay.

    Shorter passages are single words or numbers, which ordinary documents hold as well.
    """
    found = materialize(contaminated(docs, benchmark, least_bytes=Q).select("doc_id").distinct(), "leaks")
    return docs.join(found.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left_anti")
