"""Conforming raw text to typed values.

Raw files carry text exactly as it arrived: padded with spaces, with several
spellings of "missing", dates in two layouts.  These expressions trim, map the
missing spellings to NULL and parse strictly; a value that does not fit comes
back NULL so callers can flag it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import MAX_TEXT

# Spellings that mean "no value" once trimmed, compared upper-cased.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NONE", "NAN")

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_COMPACT_DATE = r"^[0-9]{8}$"
_INTEGER = r"^[+-]?[0-9]+$"
# At most 8 integer and 2 fractional digits: fits decimal(10,2) exactly.
_MONEY = r"^[+-]?[0-9]{1,8}(\.[0-9]{1,2})?$"


def is_missing_text(c: Column) -> Column:
    """True when the text is null or trims to one of the missing spellings."""
    return c.isNull() | F.upper(F.trim(c)).isin(*MISSING_TOKENS)


def clean_text(c: Column) -> Column:
    """Trimmed text, or NULL when the value is missing."""
    return F.when(~is_missing_text(c), F.trim(c))


def parse_date(clean: Column) -> Column:
    """A real calendar date from ``yyyy-MM-dd`` or ``yyyyMMdd`` text, else NULL."""
    return F.when(clean.rlike(_ISO_DATE), F.try_to_date(clean, "yyyy-MM-dd")).when(
        clean.rlike(_COMPACT_DATE), F.try_to_date(clean, "yyyyMMdd")
    )


def parse_integer(clean: Column, type_name: str) -> Column:
    """A decimal integer that fits ``type_name`` (``int`` or ``bigint``), else NULL."""
    return F.when(clean.rlike(_INTEGER), clean.try_cast(type_name))


def parse_money(clean: Column) -> Column:
    """An amount that fits decimal(10,2) exactly, else NULL."""
    return F.when(clean.rlike(_MONEY), clean.try_cast("decimal(10,2)"))


def too_long(c: Column) -> Column:
    """True when text is longer than a stored string column may hold."""
    return F.coalesce(F.length(c) > MAX_TEXT, F.lit(False))


def fails(clean: Column, parsed: Column) -> Column:
    """True when a present value did not parse."""
    return clean.isNotNull() & parsed.isNull()
