"""Parsers for raw text records, as column expressions.

Web access lines use the combined log format split on single spaces; phone usage lines are
tab-separated.  Both drop trailing empty fields after splitting, as line-oriented parsers do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.functions.text import split_drop_trailing

# Time stamp of an access line, after the leading '[' is removed: day/month-abbrev/year:time.
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
_ACCESS_TIME_SHAPE = "^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def access_tokens(line: Column | str) -> Column:
    """Tokens of an access line: split on single spaces, trailing empty tokens dropped."""
    return split_drop_trailing(line, " ")


def token(tokens: Column, i: int) -> Column:
    """0-based token, NULL when the line is shorter."""
    return F.get(tokens, i)


def access_time(tokens: Column) -> Column:
    """UTC time of token 3 without its leading '[', NULL when it does not parse."""
    raw = F.regexp_replace(token(tokens, 3), "^\\[", "")
    return F.when(
        raw.rlike(_ACCESS_TIME_SHAPE), F.try_to_timestamp(raw, F.lit(ACCESS_TIME_FORMAT))
    )


def non_negative_long(text: Column) -> Column:
    """Digits only, parsed to bigint; NULL for anything else or on overflow."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))


def integer_value(text: Column) -> Column:
    """An optionally signed decimal integer parsed to int; NULL otherwise."""
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("int"))


def tab_fields(line: Column | str) -> Column:
    """Fields of a tab-separated line, trailing empty fields dropped."""
    return split_drop_trailing(line, "\t")
