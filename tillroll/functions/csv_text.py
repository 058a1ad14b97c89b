"""Comma-separated text held in a column: its records, and the fields of a record.

Quoted values may hold commas, line breaks and doubled quotes.  A quote opens a value
only at its start; elsewhere (``5" pipe``) it is text.  Lines end in LF or CRLF; a leading byte-order mark and empty lines do not count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUE = r'(?:"(?:[^"]++|"")*+"[^,\n]*+|[^,\n]*+)'
_RECORD = f"{_VALUE}(?:,{_VALUE})*+"
# Read with a comma put before the record, so that every field, empty or not, takes up text.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'


def csv_records(content: Column) -> Column:
    """The records of a file's text, header first; null text has none."""
    found = F.regexp_extract_all(F.regexp_replace(content, "^\ufeff", ""), F.lit(_RECORD), F.lit(0))
    ended = F.transform(found, lambda r: F.regexp_replace(r, r"\r\z", ""))
    return F.coalesce(F.filter(ended, lambda r: r != ""), F.array().cast("array<string>"))


def csv_fields(record: Column) -> Column:
    """The values of a record, without their quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))
    return F.transform(found, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
