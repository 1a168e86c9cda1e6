"""Split CSV text into records and fields.

A quoted field starts with a quote and must end at the next unescaped (not doubled) quote.
Any other quote, such as the inch mark in `VTT 26"`, is treated as a literal character.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


@dataclass(frozen=True)
class Dialect:
    """A feed's delimiter and encoding. Fields are quoted with `"`, and inner quotes are doubled."""

    separator: str
    encoding: str


SEMICOLON_LATIN1 = Dialect(";", "ISO-8859-1")
COMMA_UTF8 = Dialect(",", "UTF-8")


def decode(raw_bytes: Column, dialect: Dialect) -> Column:
    """Decode bytes to a string. Spark strings are already UTF-8, so UTF-8 input is just cast."""
    if dialect.encoding == COMMA_UTF8.encoding:
        return raw_bytes.cast("string")
    return F.decode(raw_bytes.cast("binary"), dialect.encoding)


def split_records(text: Column, dialect: Dialect) -> Column:
    """Split text into records, dropping their terminators. Every line must end with a newline."""
    separator = re.escape(dialect.separator)
    field_pattern = rf'(?>"{_QUOTED_CONTENT_PATTERN}"(?={separator}|\r?\n)|(?:[^{separator}\r\n]++|\r(?!\n))*+)'
    return F.regexp_extract_all(
        text, F.lit(rf"\G({field_pattern}(?:{separator}{field_pattern})*+)\r?\n")
    )


def split_fields(record: Column, dialect: Dialect) -> Column:
    """Split a record into fields, preserving quotes. A trailing separator adds an empty field."""
    separator = re.escape(dialect.separator)
    field_pattern = rf'\G("{_QUOTED_CONTENT_PATTERN}"|[^{separator}]*){separator}'
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(dialect.separator)), F.lit(field_pattern)
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(
        F.split(record, separator)
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def has_unclosed_quote(record: Column, dialect: Dialect) -> Column:
    """Check whether a partial record ends inside a quoted field."""
    separator = re.escape(dialect.separator)
    last_field_pattern = rf'"{_QUOTED_CONTENT_PATTERN}"?\z'
    complete_field_pattern = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!{last_field_pattern})[^{separator}]*+){separator}'
    return record.contains('"') & record.rlike(
        rf'\A(?:{complete_field_pattern})*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def ends_record(line: Column, dialect: Dialect) -> Column:
    """Check whether a continuation line closes its quoted field and leaves no other field open."""
    closes_quote = line.rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}"(?:{re.escape(dialect.separator)}|\z)'
    )
    return (
        line.contains('"')
        & closes_quote
        & ~has_unclosed_quote(F.concat(F.lit('"'), line), dialect)
    )
