"""Helpers for dates and TIMESTAMP_NTZ values. All are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, sequence, timestamp_diff, trunc, when

from tallybridge.functions.expressions import is_true
from tallybridge.functions.text import matches


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. A date is treated as midnight at the start of that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format; null if the format or the calendar date is invalid."""
    return when(matches(text, r"(?!0000)\d{4}-\d\d-\d\d"), text.try_cast("date"))


def is_real_date(text: Column) -> Column:
    """Check whether `parse_iso_date` can parse the text."""
    return parse_iso_date(text).isNotNull()


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(timestamp.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in seconds, as an exact decimal."""
    return (end - start).cast("interval second").cast("decimal(20,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return timestamp_diff(
        "MICROSECOND", timestamp_ntz_literal(date(1970, 1, 1)), timestamp
    )


def date_range(start: Column, end: Column) -> Column:
    """Return all dates from `start` to `end` inclusive; empty if either is null or `start` is after `end`."""
    return when(is_true(start <= end), sequence(start, end)).otherwise(array())
