"""General-purpose column helpers for conditions, arrays and literals."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def equality_filter(**wanted: object) -> Column:
    """Build an equality predicate from column names and values. None values are ignored."""
    return all_of(
        col(name) == value for name, value in wanted.items() if value is not None
    )


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a literal of the given type. The optimizer constant-folds it."""
    return from_json(lit(json.dumps(value)), data_type)


def map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up a key in a small constant mapping; null if the key is missing."""
    return try_element_at(typed_literal(dict(mapping), "map<string,string>"), key)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return transform(F.array(value), lambda x: func(x))[0]


def true_indices(conditions: Iterable[Column]) -> Column:
    """Return the 0-based indices of the true conditions. Unlike `filter`, this supports code generation."""
    return array_remove(
        F.array(
            *(
                when(condition, index).otherwise(-1)
                for index, condition in enumerate(conditions)
            )
        ),
        -1,
    )


def element_at_index(values: Sequence[str] | Sequence[int], index: Column) -> Column:
    """Return the element at a 0-based index of a small constant list."""
    return typed_literal(
        values, "array<string>" if isinstance(values[0], str) else "array<int>"
    )[index]


def array_or_empty(array: Column) -> Column:
    """Return the array, or an empty array if it is null."""
    return coalesce(array, F.array())


def size_or_zero(array: Column) -> Column:
    """Return the size of the array, or 0 if it is null."""
    return coalesce(array_size(array), lit(0))


def collect_in_order(value: Column, *order_by: str) -> Column:
    """Aggregate a group's values into an array sorted by `order_by`. Use only for groups of bounded size."""
    return sort_array(collect_list(struct(*order_by, value.alias("_value"))))["_value"]


def chunk_no(item_number: Column, size: int) -> Column:
    """Return an item's chunk number for chunks of `size` items. Item and chunk numbers are 1-based."""
    if size < 1:
        raise ValueError(f"a chunk must hold at least one item, not {size}")
    return call_function("div", item_number + (size - 1), lit(size))
