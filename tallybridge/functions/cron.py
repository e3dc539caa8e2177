"""Parse and evaluate five-field cron expressions stored in a column. A schedule fires when all five fields match."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_overlap,
    dayofmonth,
    exists,
    flatten,
    forall,
    hour,
    isnull,
    minute,
    month,
    sequence,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
    zip_with,
)

from tallybridge.functions.expressions import all_of, bind, typed_literal, is_true
from tallybridge.functions.json_text import make_struct
from tallybridge.functions.text import matches

MINUTE, HOUR, DAY, MONTH, WEEKDAY = range(5)

# Minimum and maximum value of each field. Weekdays 0 and 7 are both Sunday.
_FIELD_RANGES = ((0, 59), (0, 23), (1, 31), (1, 12), (0, 7))

_ITEM_PATTERN = r"\d++(?:-\d++(?:/\d++)?)?"
_FIELD_PATTERN = rf"\*(?:/\d++)?|{_ITEM_PATTERN}(?:,{_ITEM_PATTERN})*+"


def expand_fields(expression: Column) -> Column:
    """Expand a cron expression into an array of five arrays holding each field's allowed values.

    The result is null unless there are exactly five fields. A malformed field yields a null element.
    """
    fields = split(trim(expression), r"\s+")
    return when(
        size(fields) == len(_FIELD_RANGES),
        zip_with(
            fields, typed_literal(_FIELD_RANGES, "array<array<int>>"), _expand_field
        ),
    )


def validation_status(expanded: Column) -> Column:
    """Classify an expanded cron expression as 'ok', 'bad_field' or 'not_cron'."""
    return (
        when(expanded.isNull(), "not_cron")
        .when(exists(expanded, isnull), "bad_field")
        .otherwise("ok")
    )


def matches_date(expanded: Column, day: Column) -> Column:
    """Check whether a date matches the day, month and weekday fields."""
    weekday = F.weekday(day) + 1
    return (
        array_contains(expanded[DAY], dayofmonth(day))
        & array_contains(expanded[MONTH], month(day))
        & arrays_overlap(expanded[WEEKDAY], array(weekday, weekday % 7))
    )


def matches_timestamp(expanded: Column, timestamp: Column) -> Column:
    """Check whether the schedule fires in the timestamp's minute; false for an invalid expression."""
    time_matches = array_contains(expanded[MINUTE], minute(timestamp)) & array_contains(
        expanded[HOUR], hour(timestamp)
    )
    return is_true(time_matches & matches_date(expanded, timestamp.cast("date")))


def _expand_field(text: Column, limits: Column) -> Column:
    min_value, max_value = limits[0], limits[1]

    def parse_range(item: Column) -> Column:
        bounds = substring_index(item, "/", 1)
        return make_struct(
            first=when(bounds == "*", min_value).otherwise(
                substring_index(bounds, "-", 1).try_cast("int")
            ),
            last=when(bounds == "*", max_value).otherwise(
                substring_index(bounds, "-", -1).try_cast("int")
            ),
            step=when(
                item.contains("/"), substring_index(item, "/", -1).try_cast("int")
            ).otherwise(1),
        )

    def is_valid_range(value_range: Column) -> Column:
        checks = (
            value_range["first"].between(min_value, value_range["last"]),
            value_range["last"] <= max_value,
            value_range["step"].between(1, max_value),
        )
        return is_true(all_of(checks))

    def expand_ranges(ranges: Column) -> Column:
        sequences = transform(
            ranges, lambda r: sequence(r["first"], r["last"], r["step"])
        )
        return when(forall(ranges, is_valid_range), array_distinct(flatten(sequences)))

    return when(
        matches(text, _FIELD_PATTERN),
        bind(transform(split(text, ","), parse_range), expand_ranges),
    )
