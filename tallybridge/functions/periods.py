"""Reporting period formats, and the calendar periods of a July-to-June fiscal year."""

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, replace, substring, when

from tallybridge.functions.text import matches

# A year, optionally followed by a month, day, quarter, half-year, week or biweekly period.
PERIOD_PATTERN = r"\d{4}(?:\d\d|\d{4}|Q[1-4]|S[12]|W(?:0?[1-9]|[1-4]\d|5[0-3])|BiW(?:0?[1-9]|[12]\d))?"

# Sentinel quarter number for the full fiscal year.
WHOLE_YEAR = 0


def clean_fiscal_year(text: Column) -> Column:
    """Remove spaces from a fiscal year; null unless the result matches YYYY-YYYY, YYYY/YYYY or YYYY."""
    normalized = replace(text, lit(" "))
    return when(matches(normalized, r"\d{4}(?:[-/]\d{4})?"), normalized)


def fiscal_periods(fiscal_year: Column) -> Column:
    """Return the periods of a cleaned fiscal year, indexed by quarter.

    For example, 2025-2026 yields 2025July, 2025Q3, 2025Q4, 2026Q1, 2026Q2.
    """
    start_year = substring(fiscal_year, 1, 4)
    end_year = substring(fiscal_year, -4, 4)
    parts = (
        (start_year, "July"),
        (start_year, "Q3"),
        (start_year, "Q4"),
        (end_year, "Q1"),
        (end_year, "Q2"),
    )
    return array(*(concat(year, lit(suffix)) for year, suffix in parts))
