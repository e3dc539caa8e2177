"""String helpers for key normalisation, null and empty handling, and full-string regex matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    sort_array,
    when,
)

# The characters with the Unicode property White_Space.
WHITESPACE_CHARS = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)


def trim_whitespace(text: Column) -> Column:
    """Strip Unicode whitespace, including tabs and no-break spaces, from both ends."""
    return btrim(text, lit(WHITESPACE_CHARS))


def fold_key(text: Column) -> Column:
    """Normalise a code for comparison by trimming and lowercasing it."""
    return lower(trim_whitespace(text))


def non_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def or_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def first_non_empty(*texts: Column) -> Column:
    """Return the first value that is neither null nor empty, or '' if there is none."""
    return coalesce(*map(non_empty, texts), lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike `^...$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def join_sorted_distinct(texts: Column, separator: str = ",") -> Column:
    """Concatenate an array's distinct non-null elements in code point order; '' if there are none."""
    return concat_ws(separator, sort_array(array_distinct(texts)))
