"""Pseudonyms for personal data that keep the format of the value they replace.

Valid numbers and dates are permuted among the values of their own format by a keyed
Feistel network: card and account numbers of 13 to 19 digits, IBANs, US social security
numbers in groups, IPv4 addresses, dates, and phone numbers with a country code or in the
national form of North America, France or Germany.  One
value has one pseudonym in every document and every way of writing it, so records stay linked,
and no two values share one.  E-mail addresses become keyed names at a reserved domain.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
#: Days in the 400-year cycle of the calendar, as a product of two Feistel halves.
CYCLE = (189, 773)

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IPV4 = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![/-]?\d)"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)"
#: (212) 555-0100, 01 23 45 67 89 and 030/1234567, not within longer numbers.
NATIONAL = (
    r"(?<!\d)(?<!\d[ .-])(?:(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .-])[2-9]\d{2}[ .-]\d{4}"
    r"|0[1-9](?:[ .-]\d{2}){4}|(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}[ /-])\d{5,8})(?![ .-]?\d)"
)
SOCIAL = r"(?<!\d)(?<!\d[ .-])(?!000|666|9)\d{3}[ -](?!00)\d{2}[ -](?!0000)\d{4}(?![ .-]?\d)"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
NUMBER = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
ANY = "|".join([EMAIL, IPV4, DATE, IBAN, PHONE, NATIONAL, SOCIAL, NUMBER])


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate a value once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _draw(key: str, i: Column, half: Column, below: Column) -> Column:
    """A keyed number below a limit, from the round and the other half."""
    text = F.concat_ws("|", F.lit(key), i, half, below, F.lit(key))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long") % below


def feistel(a: Column, b: Column, size_a: Column, size_b: Column, key: str) -> Column:
    """Permute the pairs (a, b) with a below ``size_a`` and b below ``size_b``."""

    def step(state: Column, i: Column) -> Column:
        size = F.when(i % 2 == 1, size_a).otherwise(size_b)
        moved = (state["a"] + _draw(key, i, state["b"], size)) % size
        return F.struct(state["b"].alias("a"), moved.alias("b"))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _permuted_digits(digits: Column, key: str) -> Column:
    """Permute the digit strings of one length, up to 36 digits."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half

    def power(n: Column) -> Column:
        return F.rpad(F.lit("1"), n + 1, "0").cast("long")

    left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest)
    return _let(
        feistel(left, right, power(half), power(rest), key),
        lambda out: F.concat(
            F.lpad(out["a"].cast("string"), half, "0"), F.lpad(out["b"].cast("string"), rest, "0")
        ),
    )


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _laid_out(value: Column, digits: Column) -> Column:
    """The value with its digits replaced in order."""

    def filled(new: Column) -> Column:
        def sign(i: Column) -> Column:
            own = F.substring(value, i, F.lit(1))
            nth = F.length(_only_digits(F.substring(value, F.lit(1), i)))
            return F.when(own.rlike("[0-9]"), F.substring(new, nth, F.lit(1))).otherwise(own)

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), sign), "")

    return _let(digits, filled)


def _check_digit(body: Column) -> Column:
    """The last digit that makes a number pass the Luhn check."""
    every = F.sequence(F.lit(0), F.lit(9))
    return F.filter(
        every, lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string")))
    )[0]


def _number(value: Column, key: str) -> Column:
    """Permute all digits but the last, which keeps its distance from the check digit.

    So valid card numbers stay valid, and no other number becomes one.
    """

    def permuted(digits: Column) -> Column:
        body = F.substring(digits, F.lit(1), F.length(digits) - 1)
        distance = F.substring(digits, -1, 1).cast("int") - _check_digit(body) + 10
        return _let(
            _permuted_digits(body, f"{key}|card"),
            lambda new: F.concat(new, ((_check_digit(new) + distance) % 10).cast("string")),
        )

    return _laid_out(value, _let(_only_digits(value), permuted))


def _phone(value: Column, key: str) -> Column:
    """The country code or the 0 in its place stays; the national number is permuted."""
    code = F.regexp_extract(value, r"^(?:\+\d{1,3}(?=[ .(-])|\(?0)", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _laid_out(rest, _permuted_digits(_only_digits(rest), f"{key}|phone|")))


def _social(value: Column, key: str) -> Column:
    """Permute the valid numbers: no part is all zeros, and the first is neither 666 nor above 899."""

    def permuted(digits: Column) -> Column:
        area, group, serial = (F.substring(digits, *at).cast("int") for at in ((1, 3), (4, 2), (6, 4)))
        first = area - F.when(area > 666, 2).otherwise(1)
        rest = (group - 1) * 9999 + serial - 1
        return _let(
            feistel(first, rest, F.lit(898), F.lit(99 * 9999), f"{key}|social"),
            lambda out: F.format_string(
                "%03d%02d%04d", out["a"] + F.when(out["a"] > 664, 2).otherwise(1),
                F.floor(out["b"] / 9999) + 1, out["b"] % 9999 + 1,
            ),
        )

    return _laid_out(value, _let(_only_digits(value), permuted))


def _iban_check(value: Column) -> Column:
    """The check digits, as a number, that make an IBAN valid."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 2), F.lit("00"))
    codes = F.transform(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), lambda c: F.conv(c, 36, 10).cast("int"))
    return 98 - F.aggregate(
        codes, F.lit(0), lambda rest, c: (rest * F.when(c > 9, 100).otherwise(10) + c) % 97
    )


def _iban(value: Column, key: str) -> Column:
    """Permute the account's digits; the check digits keep their distance from the right ones.

    Country and letters stay.  Codes that only look like an IBAN stay if they have fewer
    digits than account numbers.
    """
    check = F.substring(value, 3, 2).cast("int")
    body = F.substring(value, F.lit(5), F.length(value))

    def moved(right: Column) -> Column:
        new = F.concat(
            F.substring(value, 1, 4), _laid_out(body, _permuted_digits(_only_digits(body), f"{key}|iban"))
        )
        written = _let(new, lambda x: F.concat(
            F.substring(x, 1, 2), F.lpad(((check - right + _iban_check(x) + 100) % 100).cast("string"), 2, "0"),
            F.substring(x, F.lit(5), F.length(x)),
        ))
        personal = (F.length(_only_digits(body)) > 1) & ((check == right) | (F.length(_only_digits(value)) > 12))
        return F.when(personal, written).otherwise(value)

    return _let(_iban_check(value), moved)


def _ipv4(value: Column, key: str) -> Column:
    def permuted(part: Column) -> Column:
        half = F.lit(65536)
        moved = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], half, half, f"{key}|ip")
        written = _let(
            moved,
            lambda out: F.concat_ws(
                ".", F.floor(out["a"] / 256), out["a"] % 256, F.floor(out["b"] / 256), out["b"] % 256
            ),
        )
        return F.when(F.forall(part, lambda x: x < 256), written).otherwise(value)

    return _let(F.transform(F.split(value, r"\."), lambda x: x.cast("int")), permuted)


def _date(value: Column, key: str) -> Column:
    """A valid date becomes another date of the same 400 years, written alike."""
    formats = F.array(*map(F.lit, ("dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy", "yyyy-MM-dd")))
    cycle, low = CYCLE[0] * CYCLE[1], F.lit(CYCLE[1])

    def day(written: Column) -> Column:
        return F.unix_date(F.try_to_timestamp(value, written).cast("date"))

    def moved(own: Column) -> Column:
        at = F.pmod(own["day"], F.lit(cycle))
        return _let(
            feistel(F.floor(at / low), at % low, F.lit(CYCLE[0]), low, f"{key}|date"),
            lambda out: F.date_from_unix_date(
                (own["day"] - at + out["a"] * low + out["b"]).cast("int")
            ),
        )

    parsed = F.transform(formats, lambda f: F.struct(f.alias("format"), day(f).alias("day")))
    valid = F.filter(parsed, lambda x: x["day"].isNotNull())
    new = F.transform(valid, lambda own: F.call_function("date_format", moved(own), own["format"]))
    return F.coalesce(F.get(new, F.lit(0)), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that matches ``ANY``; invalid values stay."""
    name = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value), F.lit(key)), 256), 1, 20)
    return (
        F.when(value.contains("@"), F.concat(F.lit("person-"), name, F.lit("@example.invalid")))
        .when(value.rlike(f"^{IPV4}$"), _ipv4(value, key))
        .when(value.rlike(f"^{DATE}$"), _date(value, key))
        .when(value.rlike(f"^{IBAN}$"), _iban(value, key))
        .when(value.startswith("+") | value.rlike(f"^(?:{NATIONAL})$"), _phone(value, key))
        .when(value.rlike(f"^{SOCIAL}$"), _social(value, key))
        .otherwise(_number(value, key))
    )


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in the text; add ``n_pseudonyms``, the values replaced.

    All rows and other columns stay; a column named ``n_pseudonyms`` is replaced.  Null
    texts stay null and count no values.  The key is part of the query plan: keep
    plans and event logs as safe as the key.
    """
    found = F.regexp_extract_all(text_col, F.lit(ANY), F.lit(0))
    new = F.transform(
        found, lambda x: F.struct(x.alias("old"), pseudonym(x, key).alias("new"))
    )
    likely = F.col(text_col).rlike("[0-9@]")  # cheap, and false for most texts
    between = F.split(text_col, ANY, -1)
    joined = F.array_join(
        F.zip_with(between, "_new", lambda gap, x: F.concat(gap, F.coalesce(x["new"], F.lit("")))), ""
    )
    changed = F.size(F.filter("_new", lambda x: x["old"] != x["new"]))
    return (
        docs.withColumn("_new", F.when(likely & F.col(text_col).rlike(ANY), new))
        .withColumn("n_pseudonyms", F.when(F.col("_new").isNull(), 0).otherwise(changed))
        .withColumn(text_col, F.when(F.col("_new").isNull(), F.col(text_col)).otherwise(joined))
        .drop("_new")
    )
