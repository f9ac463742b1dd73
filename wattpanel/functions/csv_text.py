"""Parsing of CSV text whose header varies between files.

Spark's CSV reader applies one schema to all files and pads or truncates records to fit it. These
expressions preserve each record's fields, so that callers can match them to the file's header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'(?:"[^"]*+")*+'
_FIELD = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_WHOLE_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
_UNTERMINATED_FIELD = rf'"{_QUOTED_CONTENT}\z'
_BYTE_ORDER_MARK = r"(?:\A\ufeff)?+"


def split_records(text: Column | str) -> Column:
    """Split file contents into records at each unquoted LF or CRLF, keeping empty lines."""
    return regexp_extract_all(
        text, lit(rf"{_BYTE_ORDER_MARK}(?!\z)({_RECORD})(?:\r?\n|\z)")
    )


def first_record(text: Column | str) -> Column:
    """Return the first non-empty record, or an empty string if there is none."""
    return regexp_extract(text, rf"\A{_BYTE_ORDER_MARK}(?:\r?\n)*+({_RECORD})", 1)


def opens_quoted_field(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf"\A(?:{_WHOLE_FIELD},)*+{_UNTERMINATED_FIELD}")


def closes_quoted_field(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field terminates its record."""
    return line.rlike(rf'\A{_QUOTED_CONTENT}"(?:,{_WHOLE_FIELD})*+\r?\z')


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(rf"({_QUOTED}[^,]*+),"))
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)
