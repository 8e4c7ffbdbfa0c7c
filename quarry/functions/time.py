"""Timestamp parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws

# Accepted request-time layouts: 'yyyy-MM-ddTHH:mm:ss' or 'yyyy-MM-dd HH:mm:ss',
# each with an optional fraction of 1 to 6 digits, or a bare 'yyyy-MM-dd'.
WALL_CLOCK_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]{1,6})?))?\z"
)

# ISO 8601 instants with a numeric offset or Z, seconds and fraction optional.
INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})\z"
)


def parse_wall_clock(col: Column) -> Column:
    """Parse request time text to timestamp_ntz; bad or impossible values give null.

    The text is checked against the accepted layouts, brought to one layout
    and parsed once as a UTC instant; its microseconds are then laid on the
    timestamp_ntz epoch, so the wall-clock value never depends on the
    session time zone (no daylight-saving gaps).
    """
    text = strip_ws(col)
    spaced = F.regexp_replace(text, "T", " ")
    full = F.when(F.length(text) == 10, F.concat(spaced, F.lit(" 00:00:00"))).otherwise(spaced)
    instant = F.try_to_timestamp(F.concat(full, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]X"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(text.rlike(WALL_CLOCK_PATTERN), F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch))


def post_instant(col: Column) -> Column:
    """The instant of an ISO 8601 text with an offset, as a timestamp (UTC based)."""
    text = strip_ws(col)
    normalised = F.regexp_replace(text, "Z$", "+00:00")
    normalised = F.regexp_replace(normalised, "([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    # Instants keep microseconds; further digits are cut.
    normalised = F.regexp_replace(normalised, r"(\.[0-9]{6})[0-9]+", "$1")
    parsed = F.coalesce(
        F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd'T'HH:mmXXX")),
    )
    return F.when(text.rlike(INSTANT_PATTERN), parsed)


def written_date(col: Column, fail: bool = True) -> Column:
    """The calendar date as written in an ISO 8601 text, at its own offset.

    With fail=True a value that does not parse raises an error instead of
    being dropped, so bad input can never vanish from a daily summary.
    """
    instant = post_instant(col)
    day = F.to_date(F.substring(strip_ws(col), 1, 10), "yyyy-MM-dd")
    checked = F.when(instant.isNotNull(), day)
    if fail:
        return F.when(
            instant.isNull(), F.raise_error(F.concat(F.lit("unparseable post date: "), F.coalesce(col, F.lit("NULL"))))
        ).otherwise(checked).cast("date")
    return checked


def calendar_year(ts: Column) -> Column:
    return F.year(ts)


def month_period(ts: Column) -> Column:
    """Month as 'yyyy-MM'."""
    return F.date_format(ts, "yyyy-MM")


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(ts, "EEEE")
