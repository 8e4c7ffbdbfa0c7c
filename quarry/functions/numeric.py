"""Strict numeric parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import WHITESPACE, strip_ws

# An optional sign, digits with an optional fraction (or a point and digits),
# then an optional exponent. Rejects NaN, inf, hex and suffixed forms like 1d,
# all of which a plain cast to double would accept.
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = f"^{NUMBER}\\z"
# White space at or below U+0020, which the cast to double trims by itself.
ASCII_WS = r"[\t\n\x0B\f\r\x1C-\x1F ]"
FAST_PATTERN = f"^{ASCII_WS}*{NUMBER}{ASCII_WS}*\\z"
PADDED_PATTERN = f"^[{WHITESPACE}]*{NUMBER}[{WHITESPACE}]*\\z"


def parse_decimal(col: Column) -> Column:
    """Parse decimal text to double, ignoring white space at both ends; else null.

    The common case (no padding, or ASCII padding) costs one pattern match
    and a cast; only text padded with other Unicode white space is stripped.
    """
    text = col.cast("string")
    return F.when(text.rlike(FAST_PATTERN), text.try_cast("double")).when(
        text.rlike(PADDED_PATTERN), strip_ws(text).try_cast("double")
    )


def nan_to_null(col: Column) -> Column:
    """Turn NaN into SQL null so that it never takes part in comparisons."""
    return F.when(~F.isnan(col), col)
