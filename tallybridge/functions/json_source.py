"""JSON parsing that preserves source text, for cases where Spark's variant type would lose or reject data.

The variant type rounds and reformats numbers, sorts keys by UTF-16 code unit, and limits document size.
These functions process Arrow batches of strings instead. This module runs on executors and imports nothing from the
package.
"""

import json
import re
import sys
from collections.abc import Callable
from functools import partial
from json.decoder import WHITESPACE, JSONArray, JSONObject, scanstring

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEMBERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_LIST_TYPE = pa.struct({"is_json": pa.bool_(), "records": pa.list_(pa.string())})

_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
_CLOSING_BRACKETS = {list: "]", dict: "}"}

# Parses the value starting at a given offset in a document and returns it with its end offset.
_Scanner = Callable[[str, int], tuple[object, int]]


class _RawJson(str):
    """JSON text that is emitted verbatim."""


def canonical_members(text: Column) -> Column:
    """Parse a JSON object into a map from each key to its value's canonical JSON; null for any other input.

    Canonical JSON has no whitespace between tokens, sorts keys by code point at every depth, preserves the original
    number formatting, and escapes only quotes, backslashes and control characters.
    """
    return make_arrow_udf(_parse_members, _MEMBERS_TYPE)(text)


def canonical_members_of_each(texts: Column) -> Column:
    """Apply `canonical_members` to each element of an array."""
    return make_arrow_udf(
        lambda documents: list(map(_parse_members, documents)), pa.list_(_MEMBERS_TYPE)
    )(texts)


def extract_record_list(text: Column, operation: Column | None = None) -> Column:
    """Parse a document of any size into `is_json` and `records`, the raw JSON of each record (null if no list exists).

    The record list is the document itself or, given an `operation`, the member with that name under `data`, falling
    back to the top level.
    """
    if operation is None:
        return make_arrow_udf(
            lambda document: _extract_records(document, record_list_paths()),
            _RECORD_LIST_TYPE,
        )(text)
    envelope_udf = make_arrow_udf(
        lambda document, name: _extract_records(document, _envelope_paths(name)),
        _RECORD_LIST_TYPE,
    )
    return envelope_udf(text, operation)


def record_list_paths(operation: str | None = None) -> list[tuple[str, ...]]:
    """Return the candidate key paths to a document's record list, in lookup order."""
    return [()] if operation is None else _envelope_paths(operation)


def make_arrow_udf(
    row_func: Callable[..., object], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `row_func` to each row and returns null where its first argument is null."""

    def evaluate(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [None if row[0] is None else row_func(*row) for row in rows], return_type
        )

    return arrow_udf(evaluate, from_arrow_type(return_type))


def _envelope_paths(operation: str | None) -> list[tuple]:
    return [("data", operation), (operation,)]


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _make_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(
        parse_float=_RawJson, parse_int=_RawJson, parse_constant=_reject_constant
    )


def _decode(text: str, scan: _Scanner) -> object:
    decoder = _make_decoder()
    decoder.scan_once = scan
    return decoder.decode(text)


def _read_with_fallback(parse: Callable[[_Scanner], object]) -> object:
    """Parse with the standard library scanner, falling back to the iterative scanner on `RecursionError`."""
    try:
        return parse(_make_decoder().scan_once)
    except RecursionError:
        return parse(_scan_iteratively)


def _scan_iteratively(document: str, at: int) -> tuple[object, int]:
    """A non-recursive `_Scanner`. Container members are returned as canonical JSON, so callers need not recurse."""

    def skip_whitespace(pos: int) -> int:
        return WHITESPACE.match(document, pos).end()

    def consume(token: str, pos: int) -> int:
        if not document.startswith(token, skip_whitespace(pos)):
            raise ValueError(f"expected {token} at {pos}")
        return skip_whitespace(pos) + 1

    scan_scalar = _make_decoder().scan_once
    containers = []
    keys = []
    while True:
        if containers and isinstance(containers[-1], dict):
            key, at = scanstring(document, consume('"', at))
            keys.append(key)
            at = skip_whitespace(consume(":", at))
        if document.startswith(("[", "{"), at):
            value = [] if document[at] == "[" else {}
            at = skip_whitespace(at + 1)
            if not document.startswith(_CLOSING_BRACKETS[type(value)], at):
                containers.append(value)
                continue
            at += 1
        else:
            value, at = scan_scalar(document, at)
        while containers:
            if isinstance(containers[-1], dict):
                containers[-1][keys.pop()] = _RawJson(_to_canonical_json(value))
            else:
                containers[-1].append(_RawJson(_to_canonical_json(value)))
            if document.startswith(",", skip_whitespace(at)):
                at = skip_whitespace(consume(",", at))
                break
            value = containers.pop()
            at = consume(_CLOSING_BRACKETS[type(value)], at)
        else:
            return value, at


def _parse_members(text: str | None) -> dict[str, str] | None:
    def parse(scan: _Scanner) -> dict[str, str] | None:
        parsed = _decode(text or "", scan)
        replace_surrogates = partial(_LONE_SURROGATE.sub, "?")
        return (
            {
                replace_surrogates(key): replace_surrogates(_to_canonical_json(value))
                for key, value in parsed.items()
            }
            if isinstance(parsed, dict)
            else None
        )

    try:
        return _read_with_fallback(parse)
    except ValueError:
        return None


def _to_canonical_json(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                [
                    f"{_to_canonical_json(key)}:{_to_canonical_json(value[key])}"
                    for key in sorted(value)
                ]
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join([_to_canonical_json(element) for element in value]) + "]"
    return (
        value if isinstance(value, _RawJson) else json.dumps(value, ensure_ascii=False)
    )


def _scan_to_depth(
    scan: _Scanner, depth: int, document: str, start: int
) -> tuple[object, int]:
    """Parse objects down to `depth`, returning each array as a list of its elements' raw JSON."""

    def scan_raw(text: str, pos: int) -> tuple[str, int]:
        end = scan(text, pos)[1]
        return text[pos:end], end

    if document.startswith("[", start):
        return JSONArray((document, start + 1), scan_raw)
    if document.startswith("{", start) and depth:
        return JSONObject(
            (document, start + 1),
            True,
            partial(_scan_to_depth, scan, depth - 1),
            None,
            None,
        )
    return None, scan(document, start)[1]


def _extract_records(text: str, paths: list[tuple]) -> dict:
    """Find the first array at any of the paths. Only one parsed element is held in memory at a time."""
    try:
        root = _read_with_fallback(
            lambda scan: _decode(
                text, partial(_scan_to_depth, scan, max(map(len, paths)))
            )
        )
    except ValueError:
        return {"is_json": False}
    for path in paths:
        node = root
        for key in path:
            node = node.get(key) if isinstance(node, dict) else None
        if isinstance(node, list):
            return {"is_json": True, "records": node}
    return {"is_json": True}
