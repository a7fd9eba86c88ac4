"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Long strings that mix letters and digits, or capital and small letters, are tested for
what random keys look like: an even use of the alphabet (chi-squared), runs above and
below its middle, and no correlation between neighbours.  Without digits, both cases must
also be about equally common, which sets keys apart from names of several words.  The
alphabet is that of the encoding the string seems to have.  The null hypothesis is a
random key, so a small p-value means structure.

Every string is one test, and a corpus holds very many.  The Benjamini-Hochberg rule is
applied over the whole corpus, apart for each length class since longer strings show
structure more clearly, and apart for strings without digits, most of which are words: of the strings set aside as structured, at most a share
``alpha`` are expected to be random keys.  All others are reported as secrets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.session import materialize

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: A capital after a small letter of the same word; a capital at its start says nothing.
MIXED_CASE = re.compile(r"[a-z][A-Z]")
#: Encodings from the narrowest alphabet to the widest.
ALPHABETS = [
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
]
#: P-values are counted by their decimal logarithm in steps of a tenth, down to 1e-30.
P_STEPS, P_FLOOR = 10, 300


def _tail(z: float) -> float:
    """Chance of a standard normal value at least this far from zero."""
    return math.erfc(abs(z) / math.sqrt(2))


def structure_p(value: str) -> float:
    """The p-value of a string under "random key"; small if it has structure."""
    body = value.rstrip("=")
    alphabet = next(a for a in ALPHABETS if set(body) <= set(a))
    code = np.array([alphabet.index(c) for c in body], float)
    n, k = len(code), len(alphabet)

    count = np.bincount(code.astype(int), minlength=k)
    chi = (count**2).sum() * k / n - n
    spread = math.sqrt(2 * (k - 1) * (n - 1) / n)
    uneven = 0.5 * math.erfc((chi - (k - 1)) / spread / math.sqrt(2))

    high = code >= k / 2
    up, down = int(high.sum()), n - int(high.sum())
    runs_p = 0.0 if n > 20 and min(up, down) == 0 else 1.0
    if min(up, down):
        runs = 1 + int((high[1:] != high[:-1]).sum())
        mean = 1 + 2 * up * down / n
        variance = (mean - 1) * (mean - 2) / (n - 1)
        runs_p = _tail((runs - mean) / math.sqrt(variance)) if variance > 0 else 1.0

    centred = code - code.mean()
    power = (centred**2).sum()
    serial = (centred[1:] * centred[:-1]).sum() / power if power else 1.0
    serial_p = _tail((serial + 1 / n) * math.sqrt(n))
    tests = [uneven, runs_p, serial_p]
    if not any(c.isdigit() for c in body):
        capitals, small = sum(map(str.isupper, body)), sum(map(str.islower, body))
        tests.append(_tail((capitals - small) / math.sqrt(capitals + small)))
    return min(1.0, len(tests) * min(tests))


def find_spans(text: str | None) -> list[tuple[int, int, int, int, int]]:
    """Kind number, start, end, length class and p-value step of each match, by start.

    The length class is negative for strings without digits.  Known forms have no p-value
    step (-1).  Positions count code points.
    """
    if not text:
        return []
    found = [(0, *m.span(), 0, -1) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(1, *m.span(), 0, -1) for m in ACCESS.finditer(text)]
    found += [(2, *m.span(), 0, -1) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        value = m[0]
        digits = any(c.isdigit() for c in value)
        if any(c.isalpha() for c in value) if digits else MIXED_CASE.search(value):
            p = structure_p(value)
            step = P_FLOOR if p <= 0 else min(P_FLOOR, int(-math.log10(p) * P_STEPS))
            size = len(value).bit_length()
            found.append((3, *m.span(), size if digits else -size, step))
    return sorted(found, key=lambda x: (x[1], x[0]))


def spans(text: Column | str) -> Column:
    """All matches of a text column as an array of structs; empty for null and empty texts."""
    names = ["kind", "start", "end", "size", "step"]

    @F.arrow_udf(f"array<struct<{', '.join(f'{n}:int' for n in names)}>>")
    def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [find_spans(t.as_py()) for t in batch]
            flat = np.array([m for f in found for m in f], np.int32).reshape(-1, len(names))
            offsets = pa.array(np.cumsum([0] + [len(f) for f in found]), pa.int32())
            columns = [pa.array(c) for c in flat.T.copy()]
            yield pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, names))

    return matches(text)


def structured_limits(found: DataFrame, alpha: float) -> DataFrame:
    """Per length class, the p-value step from which strings count as structured.

    Benjamini-Hochberg over counts by step: the largest p-value whose bound times the
    number of tests is at most ``alpha`` times the number of p-values within it.
    """
    tests = found.select(F.explode("spans").alias("s")).where("s.kind = 3")
    steps = tests.groupBy("s.size", "s.step").agg(F.count("*").alias("n"))
    size = Window.partitionBy("size")  # at most P_FLOOR + 1 rows each
    within = F.sum("n").over(size.orderBy(F.desc("step")))
    bound = F.pow(F.lit(10.0), -F.col("step") / P_STEPS)
    passing = steps.withColumns({"within": within, "total": F.sum("n").over(size)}).where(
        bound * F.col("total") <= alpha * F.col("within")
    )
    return passing.groupBy("size").agg(F.min("step").alias("limit"))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", alpha: float = 0.01
) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of the secrets of every row.

    Kinds are the entries of ``KINDS``.  Rows without secrets have an empty array.
    """
    found = materialize(
        docs.select(F.col(id_col).alias("doc_id"), spans(text_col).alias("spans")), "spans"
    )
    # at most two limits per length, and lengths have at most 31 bits
    limits = F.create_map(
        *(F.lit(x) for row in structured_limits(found, alpha).collect() for x in row)
    ).cast("map<int,int>")
    kinds = F.array(*map(F.lit, KINDS))

    def is_secret(s: Column) -> Column:
        return s["step"] < F.coalesce(F.try_element_at(limits, s["size"]), F.lit(P_FLOOR + 1))

    def named(s: Column) -> Column:
        kind = F.element_at(kinds, s["kind"] + 1)
        return F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"))

    return found.select(
        "doc_id", F.transform(F.filter("spans", is_secret), named).alias("spans")
    )
