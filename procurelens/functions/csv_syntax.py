"""Regex patterns and column expressions for the CSV dialect shared by feeds and uploads.

Records end at LF or CRLF, and a lone CR is ordinary text. A quote opens a quoted field only at the field's
start; quoted fields may contain commas, line breaks and doubled quotes. Possessive quantifiers keep matching
linear in time and prevent stack overflows, regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
# Matches zero or more complete fields followed by a quoted field that is unclosed at the end of the line.
_UNCLOSED_QUOTE = rf'(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'

# Captures one record, skipping any leading byte order mark and empty lines.
RECORD = rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted field values."""

    def unquote(field: Column) -> Column:
        return when(
            field.startswith('"'), regexp_replace(field, '^"|"("?)', "$1")
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(f"^{_UNCLOSED_QUOTE}")


def continues_quoted_field(line: Column) -> Column:
    """Check whether a line that begins inside a quoted field also ends inside one."""
    return ~line.contains('"') | line.rlike(
        rf'^{_QUOTED_CONTENT}(?:\z|"[^,]*+,{_UNCLOSED_QUOTE})'
    )
