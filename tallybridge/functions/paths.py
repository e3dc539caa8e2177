"""Helpers for materialized hierarchy paths, which list uids from the root unit down, each prefixed with a slash."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, size, split, try_element_at, when


def pieces(path: Column) -> Column:
    """Split the path into segments on '/'. A leading slash produces an empty first segment."""
    return split(path, "/")


def parent_segment(path: Column, level: Column) -> Column:
    """Return the segment at 1-based index `level`, which is the parent's uid; null if empty or out of range."""
    segment = when(level >= 1, try_element_at(pieces(path), level.try_cast("int")))
    return when(segment != "", segment)


def path_prefix(path: Column, num_segments: Column) -> Column:
    """Return the path's first `num_segments` segments; null if it has fewer.

    Using this as a join key turns a "starts with" join into an equi-join.
    """
    return when(
        num_segments <= size(pieces(path)),
        call_function("substring_index", path, lit("/"), num_segments),
    )
