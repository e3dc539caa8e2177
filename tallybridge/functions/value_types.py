"""Validation of string values against tracker value types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, regexp_extract, substring, when

from tallybridge.functions.dates import is_real_date
from tallybridge.functions.expressions import is_true
from tallybridge.functions.text import matches, trim_whitespace

_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_WITH_ZONE_PATTERN = (
    rf"T{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})"
)
_COORDINATE_PATTERN = (
    rf"\A(\[*+)[, ]*+({_NUMBER_PATTERN})[, ]++({_NUMBER_PATTERN})[, ]*+(\]*+)\z"
)

# Value types that can be validated with a regex alone.
_PATTERNS_BY_TYPE = {
    "number": _NUMBER_PATTERN,
    "percent": _NUMBER_PATTERN,
    "integer": r"-?\d+",
    "integer_positive": r"0*+\d+",
    "integer_zero_or_positive": r"\d+|-0+",
    "boolean": "(?i)true|false|1|0|yes|no",
    "true_only": "(?i)true|1|yes",
    "time": r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?",
}


def matches_value_type(value: Column, value_type: Column) -> Column:
    """Check whether the value is valid for the given lowercase value type. Never returns null.

    Null and blank values are always invalid. Types without a rule, such as text, accept any other value.
    """
    is_valid = when(~is_true(trim_whitespace(value) != ""), False)
    for type_name, pattern in _PATTERNS_BY_TYPE.items():
        is_valid = is_valid.when(value_type == type_name, matches(value, pattern))
    return (
        is_valid.when(value_type == "date", is_real_date(value))
        .when(value_type == "datetime", is_date_time(value))
        .when(value_type == "coordinate", is_coordinate(value))
        .otherwise(True)
    )


def is_date_time(text: Column) -> Column:
    """Check whether the string is a valid date and time with a UTC offset, such as 2025-03-01T08:30:00+03:00."""
    return matches(text, f".{{10}}{_TIME_WITH_ZONE_PATTERN}") & is_real_date(
        substring(text, 1, 10)
    )


def is_coordinate(text: Column) -> Column:
    """Check whether the string is a valid longitude/latitude pair, optionally in square brackets."""
    open_brackets, longitude, latitude, close_brackets = (
        regexp_extract(trim_whitespace(text), _COORDINATE_PATTERN, n)
        for n in (1, 2, 3, 4)
    )
    in_range = (F.abs(longitude.try_cast("double")) <= 180) & (
        F.abs(latitude.try_cast("double")) <= 90
    )
    return is_true(in_range & (length(open_brackets) == length(close_brackets)))
