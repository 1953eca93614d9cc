"""Text normalisation and tokenising as JVM column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming codes and splitting words.
WHITESPACE = " \t\n\r\f\u000b"
_WS_CLASS = "[ \\t\\n\\r\\f\\u000B]"

# Search analyser: a token is a run of letters or digits, except that every Han character
# is a token of its own; tokens are lower-cased.
SEARCH_TOKEN_PATTERN = "\\p{IsHan}|[\\p{L}\\p{Nd}&&[^\\p{IsHan}]]+"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def norm_code(col: Column | str) -> Column:
    """Trimmed, lower-cased code, for codes written in mixed case or with padding."""
    return F.lower(strip_ws(col))


def upper_code(col: Column | str) -> Column:
    """Trimmed, upper-cased code."""
    return F.upper(strip_ws(col))


def ws_tokens(col: Column | str) -> Column:
    """Maximal runs of non-white-space characters, as written."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, _WS_CLASS + "+"), lambda t: t != F.lit(""))


def search_tokens(col: Column | str) -> Column:
    """Search-analysed tokens of a text field, in order, repeats kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(c), F.lit(SEARCH_TOKEN_PATTERN), 0)


def split_drop_trailing(col: Column | str, sep_regex: str) -> Column:
    """Split on a separator and drop trailing empty fields; leading and inner ones stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(F.regexp_replace(c, f"(?:{sep_regex})+$", ""), sep_regex)
