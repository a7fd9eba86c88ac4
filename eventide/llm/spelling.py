"""Groups of spelling variants: words one edit apart, found by pivotal grams.

Every word has a prefix, its three rarest bigrams, and two pivots, the rarest pair of bigrams
in the prefix that do not overlap.  One edit changes bigrams that overlap, so it leaves one
pivot of each word whole.  For two words one edit apart, the word whose prefix ends with the
rarer bigram then has a pivot in the other's prefix.  The edit lies on one side of that pivot:
if it lies behind, the pivot has not moved and the words agree up to it; if it lies before, the
pivot has moved by the difference in length and they agree from it on.  So pivots are joined to
prefix bigrams by length and by the text that such an edit leaves whole, and each candidate's edit
distance is checked in the join.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize

LETTERS = "a-zÀ-ÿ"


def lower_ascii(text: Column) -> Column:
    """Only A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def choose_pivots(grams: list[tuple[int, int]]) -> list[int]:
    """Positions of the two grams with the least total count that are two or more apart.

    ``grams`` has ``(position, count)`` in order of position.  ``best`` is the least count so far
    among grams that the current one does not overlap.
    """
    chosen: tuple[int, int, int] | None = None
    best: tuple[int, int] | None = None
    ahead = 0
    for at, count in grams:
        while grams[ahead][0] <= at - 2:
            best = min(filter(None, (best, grams[ahead][::-1])))
            ahead += 1
        if best is not None:
            found = (best[0] + count, best[1], at)
            chosen = found if chosen is None else min(chosen, found)
    return list(chosen[1:]) if chosen else []


def prefix_and_pivots(word: str, counts: Mapping[str, int]) -> tuple[list[int], list[int]]:
    """Positions of a word's prefix grams and of its two pivots.

    The prefix holds the three rarest bigrams and all repeats of the last of them, which a
    position limit could otherwise miss.
    """
    grams = [word[i : i + 2] for i in range(len(word) - 1)]
    ranked = sorted((counts[g], g, i) for i, g in enumerate(grams))
    last = ranked[min(2, len(ranked) - 1)][:2]
    pivots = choose_pivots(sorted((i, n) for n, _, i in ranked[:3]))
    return [i for n, g, i in ranked if (n, g) <= last], pivots


def _places(word: Column, counts: Mapping[str, int]) -> Column:
    numbers = pa.list_(pa.int32())

    @F.arrow_udf("struct<prefix: array<int>, pivots: array<int>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [prefix_and_pivots(word, counts) for word in batch.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([r[i] for r in rows], numbers) for i in (0, 1)], ["prefix", "pivots"])

    return found(word)


def _shared_texts(at: Column, longer: int = 0) -> list[Column]:
    """Keys for the texts that a word shares with one ``longer`` by so many letters and one edit away.

    ``at`` is the place of a bigram that the edit spares.  Each side of it is cut in the middle.  An
    edit behind the bigram leaves either all text up to the cut, or the bigram with all before it
    and the text from the cut on; likewise for an edit before it, which may move the bigram.
    """
    word, length = F.col("word"), F.length("word")
    size = length + longer

    def key(place: Column, head: Column, tail: Column) -> Column:
        """Of the first ``head`` letters and those behind ``tail``, counted in the other word."""
        back = size - tail
        return F.xxhash64(place, size, head, tail, word.substr(F.lit(1), head), word.substr(length - back + 1, back))

    end, moved = at + 2, at + longer
    behind, before = F.floor((end + size) / 2).cast("int"), F.ceil(moved / 2).cast("int")
    return [key(at, behind, size), F.when(behind > end, key(at, end, behind)),
            key(moved, F.lit(0), before), F.when(before < moved, key(moved, before, moved))]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced character.

    ``words`` has distinct ``word`` values of five letters or more of :data:`LETTERS`, and ``n``.
    Returns ``word``, ``near`` and ``near_n``; each pair in both directions.
    """
    bigram = F.expr("explode(transform(sequence(1, length(word) - 1), i -> substring(word, i, 2)))")
    # the letters allow 8100 bigrams at most
    counts = {r["gram"]: r["count"] for r in words.select(bigram.alias("gram")).groupBy("gram").count().collect()}
    placed = materialize(words.select("word", "n", _places(F.col("word"), counts).alias("at")), "grams")
    place = F.col("place")
    index = placed.select("word", "n", F.explode("at.prefix").alias("place")).select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.array(*_shared_texts(place))).alias("key"))
    texts = [key for longer in (-1, 0, 1) for key in _shared_texts(place, longer)]
    pivots = placed.select("word", "n", F.explode("at.pivots").alias("place")).select(
        "word", "n", F.explode(F.array(*texts)).alias("key"))
    pairs = pivots.join(index, "key").where(F.levenshtein("word", "near", 1) == 1)
    there = F.struct("word", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(there, back))).distinct()


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it through ``form``.

    ``forms`` has ``word`` and ``form`` without cycles.  Each round doubles the steps taken, so
    their number is the logarithm of the longest chain.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        step = materialize(step, "roots")
        roots = step.select("word", "root")
        if step.where("next IS NOT NULL").isEmpty():
            return roots


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word's usual spelling among the words one edit away.

    ``words`` as in :func:`near_words`.  ``form`` is the near word with the largest ``n``, the
    smaller one by code points in a tie, if that is at least ``ratio`` times the word's own;
    else null.  ``root`` follows forms to the last; without a form it is the word itself.
    ``n_near`` counts near words.  ``ratio`` must be above 1, so that forms have no cycles.
    """
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    formed = materialize(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.rank")).alias("form_n")), "forms")
    roots = follow(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_runs(docs: DataFrame, text: str = "text", least_letters: int = 1) -> DataFrame:
    """One row per run of letters in whole texts: ``word``, A to Z in lower case, in place of the text.

    Runs of fewer than ``least_letters`` are left out.  Null texts have no words.  A column named
    ``word`` is replaced.
    """
    runs = F.regexp_extract_all(F.col(f"`{text}`"), F.lit(f"[A-Z{LETTERS}]{{{least_letters},}}"), F.lit(0))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "word")]
    word = F.col("word")
    # most words have no capitals and need no letter-by-letter change
    lowered = F.when(F.lower(word) == word, word).otherwise(lower_ascii(word))
    return docs.select(*others, F.explode(runs).alias("word")).withColumn("word", lowered)


def count_words(runs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """The distinct ``word`` values that are long and frequent enough, with their count ``n``."""
    counted = runs.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return materialize(counted.where(F.col("n") >= least_count), "words")
