"""Format numbers as the plain decimal strings that the target system accepts: no exponent and no '-0'."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    format_string,
    greatest,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    rint,
    rpad,
    rtrim,
    substring_index,
    translate,
    when,
)

from tallybridge.functions.expressions import bind

_LIMB_BASE = 2**62

_JSON_NUMBER_PATTERN = r"\A(-?)(\d+)\.?(\d*)(?:[eE]([-+]?0*\d{1,5}))?\z"


def is_finite(number: Column) -> Column:
    """Check whether a number is finite: false for NaN and infinities, null for null."""
    return F.abs(number) < float("inf")


def integer_text(number: Column) -> Column:
    """Format a finite double as an integer string, rounding half to even."""
    rounded = rint(number)
    magnitude = F.abs(number)
    # A direct cast to decimal keeps only 17 digits; splitting into two 62-bit limbs preserves all of them.
    high = (rounded / float(_LIMB_BASE)).cast("long").cast("decimal(19,0)")
    low = (rounded % float(_LIMB_BASE)).cast("long")
    return (
        when(magnitude < float(_LIMB_BASE), rounded.cast("long").cast("string"))
        .when(
            magnitude < float(_LIMB_BASE**2), (high * _LIMB_BASE + low).cast("string")
        )
        .otherwise(format_string("%.0f", rounded))
    )


def decimal_text(number: Column) -> Column:
    """Format a double with the fewest digits that round-trip and no trailing fractional zeros; null unless finite."""
    magnitude = F.abs(number)
    # 340 decimal places cover the last digit of the smallest double.
    fixed_point = rtrim(rtrim(format_string("%.340f", magnitude), lit("0")), lit("."))
    # Java prints some large doubles with excess digits (2e23 as 1.9999999999999998E23), so try 15 digits first.
    short_form = format_string("%.14e", magnitude)
    scientific = when(short_form.try_cast("double") == magnitude, short_form).otherwise(
        format_string("%.16e", magnitude)
    )
    digits = translate(substring_index(scientific, "e", 1), ".", "")
    padded = rpad(digits, substring_index(scientific, "e", -1).try_cast("int") + 1, "0")
    return concat(
        when(number < 0, "-").otherwise(""),
        when(magnitude < 1e17, fixed_point).otherwise(padded),
    )


def to_plain_decimal(number_text: Column) -> Column:
    """Convert a JSON number to plain decimal notation without redundant zeros.

    Numbers whose exponent has more than five digits are returned unchanged.
    """

    def apply_exponent(parts: Column) -> Column:
        sign, integer_part, fraction = (parts[index] for index in range(3))
        exponent = coalesce(parts[3].try_cast("int"), lit(0))
        digits = concat(
            repeat(lit("0"), -exponent),
            integer_part,
            fraction,
            repeat(lit("0"), exponent),
        )
        with_decimal_point = overlay(
            digits, lit("."), length(integer_part) + greatest(exponent, lit(0)) + 1, 0
        )
        magnitude = rtrim(
            regexp_replace(btrim(with_decimal_point, lit("0")), r"\A\.", "0."), lit(".")
        )
        return when(integer_part == "", number_text).otherwise(
            regexp_replace(concat(sign, magnitude), r"\A-0\z", "0")
        )

    return bind(
        array(
            *(
                regexp_extract(number_text, _JSON_NUMBER_PATTERN, group)
                for group in (1, 2, 3, 4)
            )
        ),
        apply_exponent,
    )
