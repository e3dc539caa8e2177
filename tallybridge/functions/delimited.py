"""Parse CSV files whose full content is stored in a column.

Spark's CSV reader requires the same header in all files and tolerates stray quotes. Uploads have
different headers and must be rejected entirely when malformed, so they are parsed with regular expressions.
All quantifiers are possessive, so matching takes linear time and constant stack space on any input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from tallybridge.functions.text import matches

_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++'
_UNQUOTED_FIELD_PATTERN = r'(?:[^",\r\n]++|\r(?!\n))*+'
_FIELD_PATTERN = f"(?>{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"
_FILE_PATTERN = rf"{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+"
_RECORD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|[^"\r\n]++|\r(?!\n))++'


def has_valid_quoting(content: Column) -> Column:
    """Check that the content has no unclosed or stray quotes."""
    return matches(content, _FILE_PATTERN)


def records(content: Column) -> Column:
    """Split correctly quoted CSV content into records on LF or CRLF, skipping empty lines."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def cells(record: Column) -> Column:
    """Split a record into fields, removing their quoting but otherwise leaving them unchanged."""

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )
