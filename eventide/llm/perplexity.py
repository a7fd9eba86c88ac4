"""Quality rules: counts of a text's parts, and bands of n-gram perplexity per language.

Spark counts the character 4-grams of every document and turns the counts into a
modified Kneser-Ney model per language.  The model keeps every n-gram of the corpus, so it
grows with it.  Executors score texts against two sorted arrays, n-gram hashes and
log-probabilities; a model too large for memory is taken in blocks.

A text is scored by the lower quartile of its stretches, so a passage in another language
does not move it, while symbols all over the text do.  It is rejected if its score lies far
outside the middle half of its language: the bands follow each language's own texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize

ORDER = 4
#: Bits of one character in a packed n-gram; later code points are folded into them.
SYMBOL_BITS = 15
#: Characters counted and scored at once; they bound what a Python worker holds.
COUNTED_AT_ONCE = 1 << 20
SYMBOLS_AT_ONCE = 1 << 18
#: Characters of a text that are scored together, about.
STRETCH = 150

RULE_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def rule_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Counts of one text, in the order of ``RULE_FIELDS``; all zero for null or empty.

    Words stand between ASCII white space.  A repeated line equals an earlier one and
    holds a word.  A repeated word lies in a window of three words that the text
    holds at least twice.
    """
    if not text:
        return 0, 0, 0, 0, 0
    data = text.encode()
    words = data.split()
    blanks = sum(map(data.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    symbols = sum(map(data.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(words) > 2:
        numbers: dict[bytes, int] = {}
        number = [numbers.setdefault(w, len(numbers)) for w in words]
        if len(numbers) < len(words):
            code = np.array(number, np.int64)
            pair = np.unique(code[:-1] * len(numbers) + code[1:], return_inverse=True)[1]
            window = pair[:-1] * len(numbers) + code[2:]
            _, back, count = np.unique(window, return_inverse=True, return_counts=True)
            twice = count[back] > 1
            covered = np.zeros(len(words), bool)
            for shift in range(3):
                covered[shift : shift + len(twice)] |= twice
            repeated = int(covered.sum())
    return len(words), len(text) - blanks, symbols, len(lines) - len(set(lines)), repeated


def with_rule_counts(text: Column | str) -> Column:
    """The counts of ``rule_counts`` as one struct column."""
    names = [f.split()[0] for f in RULE_FIELDS.split(", ")]

    @F.arrow_udf(f"struct<{RULE_FIELDS.replace(' long', ':long')}>")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.array([rule_counts(t.as_py()) for t in batch], np.int64).reshape(-1, 5)
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names)

    return counts(text)


def packed_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts as packed longs, and how many each text has.

    Every text is preceded by ``ORDER - 1`` empty symbols, so it has as many n-grams
    as characters.
    """
    pad = "\0" * (ORDER - 1)
    joined = pad + pad.join(texts)
    symbols = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    folded = np.where(symbols >> SYMBOL_BITS, symbols % 32749 + 1, symbols)
    grams = folded[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        grams |= folded[ORDER - 1 - back : len(folded) - back] << (SYMBOL_BITS * back)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    own = np.ones(len(grams), bool)
    for gap in range(ORDER - 1):  # n-grams that end on the empty symbols between texts
        own[np.cumsum(lengths[:-1] + ORDER - 1) - (ORDER - 1) + gap] = False
    return grams[own], lengths


def count_ngrams(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``gram`` (packed) and ``n`` over all documents."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str | None, list[str]] = defaultdict(list)
        size: dict[str | None, int] = defaultdict(int)

        def counted(lang: str | None) -> pa.RecordBatch:
            grams, n = np.unique(packed_ngrams(waiting.pop(lang))[0], return_counts=True)
            size[lang] = 0
            langs = pa.array([lang], pa.string()).take(pa.array(np.zeros(len(n), np.int64)))
            return pa.RecordBatch.from_arrays(
                [langs, pa.array(grams), pa.array(n)], ["lang", "gram", "n"]
            )

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                value = text.as_py()
                for i in range(0, len(value), COUNTED_AT_ONCE):
                    waiting[lang].append(value[i : i + COUNTED_AT_ONCE])
                    size[lang] += len(waiting[lang][-1])
                    if size[lang] >= COUNTED_AT_ONCE:
                        yield counted(lang)
        for lang in list(waiting):
            yield counted(lang)

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.where("length(text) > 0").mapInArrow(partial, "lang string, gram long, n long")
    return rows.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """The three discounts of modified Kneser-Ney smoothing from the counts of counts."""
    once = [F.count(F.when(F.col("n") == i, 1)) for i in range(1, 5)]
    n1, n2, n3, n4 = counts.agg(*once).first()
    base = n1 / (n1 + 2 * n2) if n1 else 0.5
    pairs = ((1, n1, n2), (2, n2, n3), (3, n3, n4))
    return [min(k - 0.1, max(0.1, k - (k + 1) * base * b / a if a else 0.5)) for k, a, b in pairs]


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``lang``, ``gram`` and the smoothed probability ``p`` of each n-gram's end.

    Below the highest order an n-gram counts as often as different characters precede
    it.  The lowest order is mixed with an even distribution over characters.
    """
    orders = [counts]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << SYMBOL_BITS * order) - 1))
        lower = orders[-1].groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n"))
        orders.append(materialize(lower, "ngrams"))
    lower = None
    for order, table in enumerate(reversed(orders), 1):
        d1, d2, d3 = discounts(table)
        off = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        # as many rows as one context has next characters
        context = "lang, shiftright(gram, {})".format(SYMBOL_BITS)
        model = table.withColumn("off", off).selectExpr(
            "lang", "gram",
            f"(n - off) / sum(n) OVER (PARTITION BY {context}) AS own",
            f"sum(off) OVER (PARTITION BY {context}) / sum(n) OVER (PARTITION BY {context}) AS rest",
        )
        if lower is None:
            model = model.withColumn("p", F.col("own") + F.col("rest") / (1 << SYMBOL_BITS))
        else:
            mask = (1 << SYMBOL_BITS * (order - 1)) - 1
            below = lower.select(F.col("lang").alias("l"), F.col("gram").alias("g"), F.col("p").alias("q"))
            same = F.col("lang").eqNullSafe(F.col("l")) & (F.expr(f"gram & {mask}L") == F.col("g"))
            model = model.join(below, same).withColumn("p", F.expr("own + rest * q"))
        lower = model.select("lang", "gram", "p")
    return lower


def hashed(lang: str | None, grams: np.ndarray) -> np.ndarray:
    """A 64-bit hash of packed n-grams of one language, evenly spread over all longs."""
    mixed = grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) + np.uint64(xxhash.xxh64_intdigest("\0" if lang is None else lang))
    mixed = mixed * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The model of all documents as a stored table, sorted by ``key``: n-gram hash and ``log_p``."""

    @F.arrow_udf("long")
    def key(lang: pa.Array, gram: pa.Array) -> pa.Array:
        names, grams = np.array(lang.to_pylist(), object), gram.to_numpy()
        out = np.zeros(len(grams), np.int64)
        for name in set(names):
            own = names == name
            out[own] = hashed(name, grams[own])
        return pa.array(out)

    probabilities = kneser_ney(materialize(count_ngrams(docs, text_col, lang_col), "ngrams"))
    log_p = F.log("p").cast("float").alias("log_p")
    return materialize(probabilities.select(key("lang", "gram").alias("key"), log_p).sort("key"), "model")


@dataclass
class Block:
    """The model's entries with hashes from ``first`` to ``last``, as sorted arrays."""

    first: int
    last: int
    keys: np.ndarray
    log_p: np.ndarray
    unknown: float

    def nats(self, lang: str | None, texts: list[str]) -> list[np.ndarray]:
        """Per text and stretch, the negative log-probability a character of this block's n-grams.

        N-grams that the model lacks count with its smallest probability.  The stretches
        of a text are equally long, but for one character.
        """
        grams, lengths = packed_ngrams(texts)
        keys = hashed(lang, grams)
        log_p = np.full(len(keys), self.unknown, np.float32)
        if len(self.keys):
            order = np.argsort(keys)  # neighbouring searches then touch the same part of the model
            at = np.empty(len(keys), np.int64)
            at[order] = np.minimum(np.searchsorted(self.keys, keys[order]), len(self.keys) - 1)
            log_p = np.where(self.keys[at] == keys, self.log_p[at], log_p)
        log_p[(keys < self.first) | (keys > self.last)] = 0
        parts = np.maximum(1, np.rint(lengths / STRETCH).astype(np.int64))
        begins = np.cumsum(lengths) - lengths
        starts = np.concatenate([b + np.arange(n) * size // n for b, n, size in zip(begins, parts, lengths)])
        sums = np.add.reduceat(log_p, starts, dtype=np.float64)
        return np.split(-sums / np.diff(starts, append=len(log_p)), np.cumsum(parts)[:-1])


def blocks(model: DataFrame, entries_at_once: int) -> Iterator[Block]:
    """Read a stored model in ranges of hashes that hold about ``entries_at_once`` each."""
    entries, unknown = model.agg(F.count("*"), F.min("log_p")).first()
    n = max(1, -(-entries // entries_at_once))
    edges = [(i << 64) // n - (1 << 63) for i in range(n + 1)]
    for first, end in zip(edges, edges[1:]):
        own = model.where(F.col("key").between(first, end - 1)).toArrow().sort_by("key")
        yield Block(first, end - 1, own["key"].to_numpy(), own["log_p"].to_numpy(), unknown or 0.0)


def nats(block: Block, docs: DataFrame, text: str = "text", lang: str = "lang") -> Column:
    """``Block.nats`` of each text, a few megabytes at a time; no stretches for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @F.arrow_udf("array<double>")
    def scored(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, langs in batches:
            out: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
            waiting, size = defaultdict(list), defaultdict(int)

            def settle(lang: str | None) -> None:
                rows, parts = zip(*waiting.pop(lang))
                size[lang] = 0
                for row, stretches in zip(rows, shared.value.nats(lang, list(parts))):
                    out[row].append(stretches)

            for i, (value, name) in enumerate(zip(texts, langs.to_pylist())):
                value = value.as_py() or ""
                for begin in range(0, len(value), SYMBOLS_AT_ONCE):
                    waiting[name].append((i, value[begin : begin + SYMBOLS_AT_ONCE]))
                    size[name] += len(waiting[name][-1][1])
                    if size[name] >= SYMBOLS_AT_ONCE:
                        settle(name)
            for name in list(waiting):
                settle(name)
            offsets = np.cumsum([0] + [sum(map(len, row)) for row in out])
            values = np.concatenate([np.zeros(0), *(stretches for row in out for stretches in row)])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))

    return scored(text, lang)


def lower_quartile(values: str) -> Column:
    """The lower quartile of an array column, between its neighbours; null for an empty array."""
    at, ordered = (F.size(values) - 1) / 4, F.sort_array(values)
    low, high = (F.get(ordered, i.cast("int")) for i in (F.floor(at), F.ceil(at)))
    return low + (high - low) * (at - F.floor(at))


def with_log_perplexity(
    docs: DataFrame, model: DataFrame, text_col: str = "text", lang_col: str = "lang",
    entries_at_once: int = 1 << 24,
) -> DataFrame:
    """Add ``log_perplexity`` per character, the lower quartile over a text's stretches.

    It is null for null and empty texts.  A model above ``entries_at_once`` n-grams (12 bytes
    each) takes several passes over the texts, each with one block of it in memory.  The rows
    are then stored once with a number; a pass writes only numbers and sums.
    """
    several = model.count() > entries_at_once
    if several:
        docs = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    passes = []
    for block in blocks(model, entries_at_once):
        own = nats(block, docs, text_col, lang_col).alias("_nats")
        if not several:
            scored = docs.select("*", own)
            return scored.withColumn("log_perplexity", lower_quartile("_nats")).drop("_nats")
        passes.append(materialize(docs.select("_row", own), "sums"))

    def added(total: Column, own: Column) -> Column:
        return F.when(F.size(total) == 0, own).otherwise(F.zip_with(total, own, lambda a, b: a + b))

    nothing = F.array().cast("array<double>")
    total = F.aggregate(F.collect_list("_nats"), nothing, added)
    sums = reduce(DataFrame.union, passes).groupBy("_row").agg(total.alias("_nats"))
    return docs.join(sums.select("_row", lower_quartile("_nats").alias("log_perplexity")), "_row").drop("_row")


BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def judge(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", keep_text: bool = True,
    fence: float = 3.0, least_margin: float = 0.1, entries_at_once: int = 1 << 24,
) -> DataFrame:
    """Add the rule counts, ``log_perplexity``, ``base_failed`` and ``kept`` to all rows.

    Short and repetitive texts fail the base rules.  Of the others, those are kept
    whose log-perplexity lies within ``fence`` interquartile ranges, or within
    ``least_margin`` (for languages whose texts are all alike), of their language's middle half.
    Rows without a language form one of their own.  Columns of the same names are replaced.
    The judged rows are written once to the checkpoint folder, without the text if
    ``keep_text`` is false.
    """
    model = train(docs, text_col, lang_col)
    counted = docs.withColumn("_counts", with_rule_counts(text_col))
    rows = with_log_perplexity(counted, model, text_col, lang_col, entries_at_once)
    names = [f.split()[0] for f in RULE_FIELDS.split(", ")]
    rows = rows.withColumns({n: F.col(f"_counts.{n}") for n in names}).drop("_counts")
    rows = rows.withColumn("base_failed", F.expr(BASE_FAILED))
    rows = materialize(rows if keep_text else rows.drop(text_col), "judged")

    quartiles = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.75)), 1000)
    bands = materialize(  # a stored table's size is known, so Spark can choose the join by it
        rows.where("NOT base_failed").groupBy(F.col(lang_col).alias("_lang"))
        .agg(quartiles.alias("_q")),
        "bands",
    )
    margin = F.greatest(F.lit(least_margin), fence * (F.col("_q")[1] - F.col("_q")[0]))
    inside = F.col("log_perplexity").between(F.col("_q")[0] - margin, F.col("_q")[1] + margin)
    return (
        rows.join(bands, F.col(lang_col).eqNullSafe(F.col("_lang")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .drop("_lang", "_q")
    )
