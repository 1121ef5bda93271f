"""Text splitting and strict number parsing for raw delimited lines."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

# A decimal integer: optional sign, then digits (leading zeros allowed).  The
# anchors \A and \z match only at the very ends of the text (a trailing line
# break does not match, as it would before Java's "$").
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
YEARS_1_TO_9999 = (-62_135_596_800, 253_402_300_799)  # as Unix seconds
# A plain decimal number such as 4, 4.5, .5 or -3.
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(line) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def split_fields(line, sep: str) -> Column:
    """Split at ``sep``, dropping empty fields at the end.

    Delimited files written by hand often end a line with separators; the
    trailing empty fields they create are not counted as fields.
    """
    quoted = re.escape(sep)
    return F.split(F.regexp_replace(_col(line), f"(?:{quoted})+\\z", ""), quoted)


def is_integer_text(text) -> Column:
    """True when ``text`` with surrounding spaces removed is a decimal integer."""
    return F.trim(_col(text)).rlike(INTEGER_TEXT)


def parse_long(text) -> Column:
    """Trimmed decimal integer as a 64-bit long; null when absent, malformed or too big."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def parse_int(text) -> Column:
    """Trimmed decimal integer as a 32-bit int; null when it does not fit."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_double(text) -> Column:
    """Trimmed plain decimal number as a double; null otherwise."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_number(text, dtype: str) -> Column:
    """Trimmed text as ``dtype`` ("long", "int" or "double"); null when it is not such a number."""
    parsers = {"long": parse_long, "bigint": parse_long, "int": parse_int, "integer": parse_int,
               "double": parse_double, "float": parse_double}
    return parsers[dtype](text)


def format_list(values, sep: str = ",", brackets: bool = False) -> Column:
    """Join a list into text, optionally wrapped in square brackets."""
    joined = F.array_join(_col(values).cast("array<string>"), sep)
    return F.concat(F.lit("["), joined, F.lit("]")) if brackets else joined


def pair_key(a, b) -> Column:
    """Order-independent key of two ids, compared as text: 9 and 10 give ``10,9``."""
    sa, sb = _col(a).cast("string"), _col(b).cast("string")
    return F.concat_ws(",", F.least(sa, sb), F.greatest(sa, sb))


def parse_unix_seconds(text: Column) -> Column:
    """Whole Unix seconds; null for other text and for times that no timestamp can hold."""
    trimmed = F.trim(text)
    seconds = F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("long"))
    return F.when(seconds.between(*YEARS_1_TO_9999), seconds)
