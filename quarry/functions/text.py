"""Text expressions that stay inside the JVM (regexp_replace, split, lower)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts, spelled out for Java regex:
# tab, newline, vertical tab, form feed, carriage return, the four
# information separators, space, next line, no-break space, ogham space,
# the en quad .. hair space block, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000"
)
WS = f"[{WHITESPACE}]"
NOT_WS = f"[^{WHITESPACE}]"


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space at both ends (trim() only removes spaces)."""
    return F.regexp_replace(col, f"^{WS}+|{WS}+\\z", "")


def clean_text(col: Column) -> Column:
    """Delete links, mentions, hashtags and every non-letter; lower-case; strip.

    The deletions run in this order: 'http' plus the non-space run after it,
    '@' or '#' plus a run of word characters, then anything that is neither an
    ASCII letter nor white space. Inner white space is left as it is.
    """
    out = F.regexp_replace(col, f"http{NOT_WS}+", "")
    out = F.regexp_replace(out, "@[A-Za-z0-9_]+", "")
    out = F.regexp_replace(out, "#[A-Za-z0-9_]+", "")
    out = F.regexp_replace(out, f"[^a-zA-Z{WHITESPACE}]", "")
    return strip_ws(F.lower(out))


def tokens(cleaned: Column) -> Column:
    """Split cleaned text on runs of white space; empty text gives []."""
    return F.filter(F.split(cleaned, f"{WS}+"), lambda t: F.length(t) > 0)


def type_key(col: Column) -> Column:
    """Normalise free-text categories: lower case, one space per run, stripped."""
    return strip_ws(F.regexp_replace(F.lower(col), f"{WS}+", " "))
