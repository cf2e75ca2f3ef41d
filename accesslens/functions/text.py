"""Tokenising and number coercion as JVM-side column expressions.

Log lines are split with built-in ``split``/``get`` so that parsing stays
inside whole-stage codegen; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, anchored at the absolute end (\z) so that
# a trailing newline does not slip through.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Marks the commas to split at; ESCAPE keeps such a character in the text apart.
SEPARATOR, ESCAPE = "\x01", "\x02"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(text, sep: str) -> Column:
    """Split on a literal one-character separator, dropping trailing empty pieces.

    Adjacent separators give empty pieces; only the empty pieces at the end go,
    as with Java's ``String.split``.  Empty text gives one empty piece.
    """
    escaped = "\\t" if sep == "\t" else "\\" + sep
    stripped = F.rtrim(col_of(text), F.lit(sep))
    return F.split(stripped, escaped, -1)


def space_tokens(text) -> Column:
    """Nginx tokens: split on single spaces, trailing empty tokens dropped."""
    return split_keep_inner(text, " ")


def tab_fields(text) -> Column:
    """Tab-separated fields, trailing empty fields dropped."""
    return split_keep_inner(text, "\t")


def token(tokens: Column, i: int) -> Column:
    """The i-th token (0-based), or null when the line is shorter."""
    return F.get(tokens, i)


def strict_long(text) -> Column:
    """Text as a 64-bit integer when it is an optional sign and ASCII digits.

    Null for anything else: surrounding spaces, decimals, exponents, units,
    or a value that overflows 64 bits.
    """
    c = col_of(text)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def long_or_zero(text) -> Column:
    """``strict_long`` with 0 for anything that is not a plain integer."""
    return F.coalesce(strict_long(text), F.lit(0).cast("bigint"))


def leading_digits_long(text) -> Column:
    """The leading ASCII digits as a number: 0 when there are none, null on overflow."""
    digits = F.regexp_extract(col_of(text), r"^[0-9]+", 0)
    return F.when(digits == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))


def csv_fields(text) -> Column:
    """Split at commas outside double quotes; each field trimmed and unquoted.

    Trimming removes surrounding spaces, tabs and other characters at or
    below U+0020.  A field wrapped in double quotes loses them, a doubled quote
    inside it becomes one quote, and what was inside is trimmed as well.
    Trailing empty fields are kept.
    """

    def swap(c: Column, old: str, new: str) -> Column:
        return F.replace(c, F.lit(old), F.lit(new))

    text = swap(swap(col_of(text), ESCAPE, ESCAPE + "b"), SEPARATOR, ESCAPE + "a")
    # Every second piece between quotes lies outside of a quoted field.
    pieces = F.transform(F.split(text, '"', -1), lambda p, i: F.when(i % 2 == 0, swap(p, ",", SEPARATOR)).otherwise(p))
    parts = F.transform(F.split(F.array_join(pieces, '"'), SEPARATOR, -1),
                        lambda p: swap(swap(p, ESCAPE + "a", SEPARATOR), ESCAPE + "b", ESCAPE))

    def trim(field: Column) -> Column:
        return F.regexp_replace(field, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")

    def clean(field: Column) -> Column:
        t = trim(field)
        quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
        inner = t.substr(F.lit(2), F.length(t) - 2)
        return F.when(quoted, trim(F.regexp_replace(inner, '""', '"'))).otherwise(t)

    return F.transform(parts, clean)
