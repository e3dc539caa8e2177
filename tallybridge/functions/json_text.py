"""Serialize compact JSON, including documents that embed already serialized JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    concat_ws,
    lit,
    map_entries,
    named_struct,
    sort_array,
    to_json,
    transform,
    when,
)


def make_struct(**fields: Column) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return named_struct(
        *(arg for name, value in fields.items() for arg in (lit(name), value))
    )


def serialize(value: Column) -> Column:
    """Serialize a struct, map or array to JSON. Null fields are omitted regardless of the session config."""
    return to_json(value, {"ignoreNullFields": "true"})


def quote(text: Column) -> Column:
    """Encode the text as a JSON string; null stays null."""
    return when(text.isNotNull(), btrim(to_json(array(text)), lit("[]")))


def build_object(**members: Column) -> Column:
    """Build a JSON object from already serialized member values. Null members are omitted."""
    return _enclose(
        "{", "}", *(concat(lit(f'"{key}":'), text) for key, text in members.items())
    )


def build_array(texts: Column) -> Column:
    """Build a JSON array from an array of already serialized elements."""
    return _enclose("[", "]", texts)


def build_object_from_map(texts: Column) -> Column:
    """Build a JSON object with sorted keys from a map of already serialized values; '{}' for a null map."""
    entries = sort_array(map_entries(texts))
    return _enclose(
        "{",
        "}",
        transform(entries, lambda e: concat(quote(e["key"]), lit(":"), e["value"])),
    )


def _enclose(opening: str, closing: str, *parts: Column) -> Column:
    return concat(lit(opening), concat_ws(",", *parts), lit(closing))
