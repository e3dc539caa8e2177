"""Extract text values from nested documents by configured paths.

A path's dot-separated segments name columns, struct fields and variant members. Each path compiles
to plain field accesses, so Spark can prune the nested columns that no path references.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    get,
    lit,
    to_json,
    to_variant_object,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DoubleType,
    StringType,
    StructType,
    VariantType,
)

from tallybridge.functions import variants
from tallybridge.functions.expressions import is_true
from tallybridge.functions.json_text import make_struct
from tallybridge.functions.numbers import decimal_text

ARRAY_WILDCARD = "#"
SEPARATOR = ", "


class _Node(NamedTuple):
    value: Column
    data_type: DataType


def extract_paths(schema: StructType, paths: Sequence[str]) -> Column:
    """Extract each path from a row with the given schema, as an array of (`text`, `is_empty_list`) structs.

    'list.#.field' concatenates that field across all elements. Any other array yields its first element. Numbers
    are formatted as plain decimals and objects as compact JSON. `text` is null if there is no value.
    """
    nodes = [_resolve_path(schema, path) for path in paths]
    # Convert every value that may be an array to a variant, so the array handling appears in the plan only once.
    variant_values = [_as_variant(node) for node in nodes]
    texts = array(
        *(
            _text(node) if value is None else lit(None)
            for node, value in zip(nodes, variant_values)
        )
    )
    if all(value is None for value in variant_values):
        return transform(
            texts.cast("array<string>"),
            lambda text: make_struct(text=text, is_empty_list=lit(False)),
        )

    def build_result(text: Column, value: Column) -> Column:
        elements = _variant_elements(value)
        first_text = variants.to_text(
            when(elements.isNull(), value).otherwise(get(elements, 0))
        )
        return make_struct(
            text=coalesce(text, first_text),
            is_empty_list=is_true(array_size(elements) == 0),
        )

    return zip_with(texts, array(*map(lit, variant_values)), build_result)


def _resolve_path(schema: StructType, path: str) -> _Node:
    column, *segments = path.split(".")
    return (
        _follow(_Node(col(column), schema[column].dataType), segments)
        if column in schema.names
        else _null_node()
    )


def _as_variant(node: _Node) -> Column | None:
    if isinstance(node.data_type, ArrayType):
        return to_variant_object(node.value)
    return node.value if isinstance(node.data_type, VariantType) else None


def _follow(node: _Node, segments: Sequence[str]) -> _Node:
    if not segments:
        return node
    segment, *rest = segments
    if segment == ARRAY_WILDCARD and (array_node := _as_array_node(node)) is not None:
        texts = transform(
            array_node.value,
            lambda element: _text(_follow(_Node(element, array_node.data_type), rest)),
        )
        return _Node(array_join(texts, SEPARATOR, ""), StringType())
    if isinstance(node.data_type, VariantType):
        return _follow(
            _Node(variants.get_member(node.value, segment), node.data_type), rest
        )
    if isinstance(node.data_type, StructType) and segment in node.data_type.names:
        return _follow(
            _Node(node.value[segment], node.data_type[segment].dataType), rest
        )
    return _null_node()


def _as_array_node(node: _Node) -> _Node | None:
    """Return the node's value as an array, paired with its element type; None if it cannot be an array."""
    if isinstance(node.data_type, VariantType):
        return _Node(_variant_elements(node.value), node.data_type)
    if isinstance(node.data_type, ArrayType):
        return _Node(node.value, node.data_type.elementType)
    return None


def _variant_elements(value: Column) -> Column:
    """Return a variant's array elements; null for the wrapper arrays created by `tag_inexact_numbers`."""
    return when(variants.tagged_number_text(value).isNull(), variants.elements(value))


def _text(node: _Node) -> Column:
    value, data_type = node
    if isinstance(data_type, VariantType):
        return variants.to_text(value)
    if isinstance(data_type, DoubleType):
        return decimal_text(value)
    if isinstance(data_type, AtomicType):
        return value.cast("string")
    return to_json(value, {"ignoreNullFields": "false"})


def _null_node() -> _Node:
    return _Node(lit(None).cast("string"), StringType())
