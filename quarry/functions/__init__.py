"""Column expressions: parsing, text cleaning, calendar parts and keyed hashes."""

from quarry.functions.hashing import keyed_hash, unit_interval
from quarry.functions.numeric import parse_decimal, nan_to_null
from quarry.functions.text import WHITESPACE, clean_text, strip_ws, tokens, type_key
from quarry.functions.time import (
    calendar_year,
    month_period,
    parse_wall_clock,
    post_instant,
    written_date,
    weekday_name,
)

__all__ = [
    "WHITESPACE",
    "calendar_year",
    "clean_text",
    "keyed_hash",
    "month_period",
    "nan_to_null",
    "parse_decimal",
    "parse_wall_clock",
    "post_instant",
    "strip_ws",
    "tokens",
    "type_key",
    "unit_interval",
    "weekday_name",
    "written_date",
]
