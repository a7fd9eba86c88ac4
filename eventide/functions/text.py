"""Text expressions: space tokenizing, click-line parsing and record rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.time import col_of

# Characters stripped around parsed fields: every code point up to U+0020,
# the same set a JVM String.trim removes.
_CONTROL_OR_SPACE = "[\\x{0000}-\\x{0020}]"
# An optionally signed run of decimal digits.
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def space_tokens(line: Column | str) -> Column:
    """Split at every single U+0020, dropping trailing empty tokens.

    Matches a JVM ``String.split(" ")``: empty tokens before or between spaces
    are kept, trailing ones are dropped, an empty line gives one empty token and
    an all-space line gives none.  Tabs and other blanks are not separators.
    """
    c = col_of(line)
    trimmed = F.rtrim(c)  # U+0020 only
    return (
        F.when(c.isNull(), F.lit(None))
        .when((F.length(c) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def strip_blank(c: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(c, f"^{_CONTROL_OR_SPACE}+|{_CONTROL_OR_SPACE}+\\z", "")


def parse_click_line(line: Column | str) -> Column:
    """Parse ``user,url,millis`` into a struct ``(user_id, url, ts_ms, ok)``.

    The line splits at every ASCII comma; it needs at least three fields and
    later fields are ignored.  Each of the first three is stripped of
    characters at or below U+0020; the third must be an optionally signed
    decimal that fits a long.  Failed lines give ``ok = false`` and null
    fields.  Full-width commas are ordinary characters.
    """
    fields = F.split(col_of(line), ",", -1)
    user = strip_blank(F.get(fields, 0))
    url = strip_blank(F.get(fields, 1))
    millis_text = strip_blank(F.get(fields, 2))
    millis = F.when(millis_text.rlike(_SIGNED_DIGITS), millis_text.try_cast("bigint"))
    ok = (F.size(fields) >= 3) & millis.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        F.when(ok, user).alias("user_id"),
        F.when(ok, url).alias("url"),
        F.when(ok, millis).alias("ts_ms"),
        ok.alias("ok"),
    )


def event_record(user: Column | str, url: Column | str, ts_ms: Column | str) -> Column:
    """Render ``Event(<user>,<url>,<millis>)``; a null field is written ``null``."""
    def show(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("null"))

    return F.concat(
        F.lit("Event("), show(col_of(user)), F.lit(","), show(col_of(url)), F.lit(","),
        show(col_of(ts_ms)), F.lit(")"),
    )
