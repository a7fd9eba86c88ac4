"""Byte-pair encoding and decoding with a public word-level vocabulary.

The encoder reads a ``tokenizer.json`` whose words are lower-cased, split at
letters, digits and other signs, and closed by a word-end mark.  Words are merged
in batches: the symbols of many words lie in one flat array, each round finds
every neighbouring pair's rank by binary search over the sorted pair keys, and
merges the lowest-ranked pair of every word at once.

Null texts encode like empty ones, to no ids.  Texts are encoded whole.
Characters newer than Python's Unicode tables count as neither letters nor digits,
and rare combining marks take their order from those tables.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NO_RANK = np.iinfo(np.int64).max
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def newer_characters() -> str:
    """Regex ranges of the characters that Python's Unicode tables do not know yet."""
    codes = np.array(
        [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Cn"]
    )
    first = codes[np.r_[True, np.diff(codes) > 1]]
    last = codes[np.r_[np.diff(codes) > 1, True]]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(first, last))


@lru_cache(maxsize=2)
def word_finder(exact: bool) -> Callable[[str], list[str]]:
    """Splits words.  The exact form takes characters newer than Python's tables for
    signs, as the vocabulary does; it is right for all texts, but slow.
    """
    less = f"--[{newer_characters()}]" if exact else ""
    letter, digit = rf"[\p{{L}}{less}]", rf"[\p{{N}}{less}]"
    pattern = rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d|{letter}+|{digit}|[^{SPACE}{letter}{digit}]+"
    return regex.compile(pattern).findall


class Numbered(dict):
    """Numbers strings in the order of their first look-up; ``new`` lists the latest."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self.new.append(key)
        self[key] = number = len(self)
        return number


def blank_split(text: str) -> list[str]:
    """Stretches between white space; str.split also splits at four control characters."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return [x for x in regex.split(f"[{SPACE}]+", text) if x]
    return text.split()


def gathered(ids: np.ndarray, starts: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id runs that ``code`` names, one after the other, and where each begins and ends."""
    count = starts[code + 1] - starts[code]
    ends = np.r_[0, np.cumsum(count)]
    return ids[np.repeat(starts[code] - ends[:-1], count) + np.arange(ends[-1])], ends


class Tokenizer:
    """One vocabulary, with the stretches of text merged so far."""

    #: Stretches kept between batches; the cache starts afresh beyond it.
    MAX_KNOWN = 100_000
    #: Characters encoded at once; bounds the arrays of a merge.
    CHARS_AT_ONCE = 1 << 18

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, suffix = spec["model"], spec["model"].get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix:
            raise ValueError("a BPE vocabulary with a word-end mark is needed")
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * self.size
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        signs = byte_symbols()
        self.inner = np.array([vocab[s] for s in signs], np.int64)
        self.final = np.array([vocab[s + suffix] for s in signs], np.int64)

        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64)
        made_at = np.full(self.size, -1)
        made_at[pairs[:, 2]] = np.arange(len(pairs))
        if (made_at[pairs[:, :2]].max(axis=1) >= np.arange(len(pairs))).any():
            raise ValueError("a merge comes before the merges that make its parts")
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        self.ranks = np.argsort(keys)
        self.keys, self.merged = keys[self.ranks], pairs[self.ranks, 2]

        self._forget()

    def _forget(self) -> None:
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.known = Numbered()
        self.ids = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("split", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def words(self, chunk: str) -> list[str]:
        """The words of a stretch without blanks, as the vocabulary spells them."""
        # one character at a time, as the vocabulary was made: no final sigma
        chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        newer = not chunk.isascii() and any(unicodedata.category(c) == "Cn" for c in chunk)
        return word_finder(newer)(chunk)

    def learn(self, chunks: list[str]) -> None:
        """Merge new stretches and append their ids to those known."""
        numbers: dict[str, int] = {}
        codes, n_words = [], []
        special = {token: -i for i, token in enumerate(self.special, 1)}  # from the end
        for chunk in chunks:
            before = len(codes)
            for k, part in enumerate(self.split(chunk) if "<" in chunk else [chunk]):
                if k % 2:
                    codes.append(special[part])
                else:
                    codes += [numbers.setdefault(w, len(numbers)) for w in self.words(part)]
            n_words.append(len(codes) - before)
        ids, count = self.merge(list(numbers)) if numbers else (self.ids[:0], self.starts[:0])
        ids = np.r_[ids, [*self.special.values()][::-1]]
        starts = np.cumsum(np.r_[0, count, np.ones(len(self.special), np.int64)])
        code = np.array(codes, np.int64)
        code[code < 0] += len(starts) - 1
        flat, ends = gathered(ids, starts, code)
        self.ids = np.r_[self.ids, flat]
        self.starts = np.r_[self.starts, self.starts[-1] + ends[np.cumsum(n_words)]]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one flat array, and each word's token count."""
        raw = [w.encode() for w in words]
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbol, last = self.inner[data], np.cumsum(length) - 1
        symbol[last] = self.final[data[last]]
        word = np.repeat(np.arange(len(raw)), length)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            pair = symbol * self.size
            pair[:-1] += symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            found = self.keys[at] == pair
            found[:-1] &= word[:-1] == word[1:]
            found[-1] = False
            rank = np.where(found, self.ranks[at], NO_RANK)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(
                np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)])
            )
            open_ = lowest != NO_RANK
            take = np.flatnonzero(open_ & (rank == lowest))
            if len(take):  # of overlapping pairs, as in "aaa", every second one from the left
                run = np.r_[True, np.diff(take) > 1]
                begin = np.maximum.accumulate(np.where(run, take, 0))
                take = take[(take - begin) % 2 == 0]
                symbol[take] = self.merged[at[take]]
            stays = open_.copy()
            stays[take + 1] = False
            done.append((word[~open_], symbol[~open_]))
            word, symbol = word[stays], symbol[stays]
        owner = np.concatenate([w for w, _ in done])
        order = np.argsort(owner, kind="stable")
        ids = np.concatenate([s for _, s in done])[order]
        return ids, np.bincount(owner, minlength=len(raw))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one flat array, and where each text starts and ends."""
        if len(self.known) > self.MAX_KNOWN:
            self._forget()
        code_of, codes = self.known.__getitem__, []
        for text in texts:
            chunks = blank_split(text) if text else []
            codes.append(np.fromiter(map(code_of, chunks), np.int64, len(chunks)))
        if self.known.new:
            self.learn(self.known.new)
            self.known.new = []
        n_words = np.fromiter(map(len, codes), np.int64, len(codes))
        code = np.concatenate([*codes, np.zeros(0, np.int64)])
        ids, ends = gathered(self.ids, self.starts, code)
        return ids, ends[np.r_[0, np.cumsum(n_words)]]

    def encode_array(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text as a list array, a stretch of texts at a time."""
        ids, counts, waiting, size = [], [], [], 0
        for i, text in enumerate(texts, 1):
            waiting.append(text.as_py())
            size += len(waiting[-1] or "")
            if size >= self.CHARS_AT_ONCE or i == len(texts):
                flat, offsets = self.encode(waiting)
                ids.append(flat.astype(np.int32))
                counts.append(np.diff(offsets))
                waiting, size = [], 0
        offsets = np.cumsum(np.concatenate([[0], *counts]))
        flat = np.concatenate([np.zeros(0, np.int32), *ids])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))


def load_tokenizer(path: str) -> Tokenizer:
    """Read a ``tokenizer.json`` on the machine that plans the job."""
    with open(path, encoding="utf-8") as f:
        return Tokenizer(f.read())


class Codec:
    """Column functions of one vocabulary; executors receive it as a broadcast.

    The vocabulary file is a few megabytes, whatever the corpus.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.tokenizer = spark.sparkContext.broadcast(load_tokenizer(path))

    def encode(self, text: Column | str) -> Column:
        """``array<int>`` of token ids; null and empty texts give an empty array."""
        shared = self.tokenizer

        @F.arrow_udf("array<int>")
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield shared.value.encode_array(batch)

        return ids(text)

    def decode(self, ids: Column | str) -> Column:
        """The tokens of an id array, joined by single spaces, special tokens included.

        This vocabulary names no decoder, so word ends stay marked.  A null array,
        or one that holds a null, gives null; an id outside the vocabulary is an error.
        """
        shared = self.tokenizer

        @F.arrow_udf("string")
        def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = pa.array(shared.value.tokens)
            for batch in batches:
                parts = pc.list_flatten(batch)
                count = pc.fill_null(pc.list_value_length(batch), 0)
                offsets = pa.array(np.r_[0, np.cumsum(count.to_numpy())], pa.int32())
                joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.take(parts)), " ")
                yield pc.if_else(batch.is_null(), pa.scalar(None, pa.string()), joined)

        return text(ids)
