"""Strict JSON parsing and typed accessors built on Spark's VARIANT type.

Accessors return SQL null when the value is missing or has a different JSON type; there is no type coercion.
JSON null is distinct from SQL null. Duplicate keys require a session set up by `tallybridge.session.configure_session`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    raise_error,
    regexp_replace,
    schema_of_variant,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallybridge.functions import json_grammar
from tallybridge.functions.expressions import bind
from tallybridge.functions.numbers import decimal_text, to_plain_decimal

# Parser limits on nesting depth and on key or number length. A document is also limited to 128 MB as a variant.
# The parser supports 1,000 levels, but Spark serialises variants recursively, which can overflow an executor's stack.
MAX_DEPTH, MAX_TOKEN_CHARS = 250, 50_000

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(MAX_DEPTH),
    "maxNumLen": str(MAX_TOKEN_CHARS),
    "maxStringLen": str(2**31 - 1),
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Numbers that would lose precision in a variant: those with an exponent or more digits than a decimal can hold.
_INEXACT_NUMBER_PATTERN = r"(?=[-.\d]*+[eE]|[-.\d]{38})-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?![-+.\deE])"
_NUMBER_TAG = "\ufdd0number"


def parse(text: Column) -> Column:
    """Parse a string into a variant; null unless the entire string, whatever its length, is one strict JSON value.

    Input that the parser rejects is checked against the JSON grammar. A valid document that is nested too deeply is
    truncated at `MAX_DEPTH`, and raises only if the truncated part is serialised. Exceeding any other limit fails the job.
    """
    error_message = lit(
        f"cannot parse JSON beyond {MAX_TOKEN_CHARS} characters in a key or number, or 128 MB: "
    )
    return _parse(text, raise_error(concat(error_message, substring(text, 1, 80))))


def try_parse(text: Column) -> Column:
    """Like `parse`, but return null instead of failing when the parser's limits are exceeded."""
    return _parse(text, lit(None))


def tag_inexact_numbers(text: Column) -> Column:
    """Replace each number that a variant would round with a `[tag, original text]` array in a JSON string.

    Tagging does not change whether the JSON is valid. `scalar_text`, `to_text` and `tagged_number_text` read the
    array back as the number.
    """
    skip_pattern = (
        rf'(?:{_STRING_PATTERN}|[^"\d-]++|(?!{_INEXACT_NUMBER_PATTERN})[-+.\deE]++)*+'
    )
    tagged = regexp_replace(
        text,
        rf"\G({skip_pattern})({_INEXACT_NUMBER_PATTERN})",
        f'$1["{_NUMBER_TAG}","$2"]',
    )
    return when(
        text.rlike(r"\d(?:[eE][-+]?\d++(?![\w\"])|[.\d]{36})"), tagged
    ).otherwise(text)


def tagged_number_text(value: Column) -> Column:
    """Return the original text of a number tagged by `tag_inexact_numbers`."""
    tag, number_text = (
        try_variant_get(value, f"$[{index}]", "string") for index in (0, 1)
    )
    return when(tag == _NUMBER_TAG, number_text)


def get_path(value: Column, path: str) -> Column:
    """Return the variant at a dot-separated path of simple keys."""
    return try_variant_get(value, _json_path(path), "variant") if path else value


def get_member(value: Column, key: str) -> Column:
    """Return the variant for a single object key, which may contain special characters."""
    return (
        get_path(value, key)
        if key.isidentifier()
        else try_element_at(members(value), lit(key))
    )


def members(value: Column, path: str = "") -> Column:
    """Extract a JSON object as a map from key to variant."""
    return try_variant_get(value, _json_path(path), "map<string,variant>")


def elements(value: Column, path: str = "") -> Column:
    """Extract a JSON array as an array of variants."""
    return try_variant_get(value, _json_path(path), "array<variant>")


def is_object(value: Column, path: str = "") -> Column:
    """Check whether the value is a JSON object without copying its members. Never returns null."""
    return try_variant_get(value, _json_path(path), "struct<>").isNotNull()


def get_string(value: Column, path: str = "") -> Column:
    """Extract a JSON string."""
    # Go through binary to reject other types: any variant casts to string, but only a string casts to binary.
    return try_variant_get(value, _json_path(path), "binary").cast("string")


def get_boolean(value: Column, path: str = "") -> Column:
    """Extract a JSON boolean."""
    serialised = to_json(get_path(value, path))
    return when(serialised.isin("true", "false"), serialised == "true")


def number(value: Column, path: str = "") -> Column:
    """Extract a JSON number as a double; null on overflow."""
    serialised = to_json(get_path(value, path))
    return when(serialised.rlike(r"\A[-\d]"), serialised.cast("double"))


def get_integer(value: Column, path: str = "") -> Column:
    """Extract an integer literal (no fraction or exponent) as a bigint."""
    variant = get_path(value, path)
    return when(
        number(variant).isNotNull() & (schema_of_variant(variant) == "BIGINT"),
        variant.try_cast("long"),
    )


def count(value: Column, path: str = "") -> Column:
    """Extract a non-negative whole number in any notation (3, 3.0, 3e0) as a bigint."""
    numeric_value = number(value, path)
    return when(
        (numeric_value >= 0) & (numeric_value % 1 == 0),
        try_variant_get(value, _json_path(path), "long"),
    )


def scalar_text(value: Column) -> Column:
    """Convert a scalar to text: strings unchanged, booleans as 'true' or 'false', numbers in plain decimal notation."""
    serialised = to_json(value)
    is_scalar = ~substring(serialised, 1, 1).isin("{", "[", "n")
    plain_text = when(
        schema_of_variant(value) == "DOUBLE", decimal_text(value.try_cast("double"))
    ).otherwise(serialised)
    exact_number = when(
        tagged_number_text(value).isNotNull(),
        to_plain_decimal(tagged_number_text(value)),
    )
    return coalesce(get_string(value), when(is_scalar, plain_text), exact_number)


def to_text(value: Column) -> Column:
    """Convert a variant to text, using `scalar_text` for scalars and compact JSON for objects and arrays."""

    def serialise(variant: Column) -> Column:
        compact_json = regexp_replace(
            to_json(variant), rf'\["{_NUMBER_TAG}","([-+.\deE]+)"\]', "$1"
        )
        depth_error = raise_error(f"cannot render JSON beyond {MAX_DEPTH} levels")
        checked_json = when(
            compact_json.contains(f'"{json_grammar.TRUNCATION_MARKER}"'), depth_error
        ).otherwise(compact_json)
        return when(
            ~is_variant_null(variant), coalesce(scalar_text(variant), checked_json)
        )

    return bind(value, serialise)


def _parse(text: Column, on_limit_exceeded: Column) -> Column:
    # Spark's parsers ignore anything after the first value. To detect trailing content, wrap the text in an array with
    # its own hash, which it cannot contain, as a sentinel. The hash is the second element only if the text is one value.
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    parsed = from_json(wrapped, "array<variant>", _STRICT_PARSE_OPTIONS)
    validated = bind(
        parsed, lambda pair: when(to_json(get(pair, 1)) == sentinel, pair[0])
    )
    # `from_json` is faster, but also rejects duplicate keys when the session config is not propagated to tasks,
    # as with `DataFrame.rdd`. Fall back to `try_parse_json`, which captures that setting in the query plan.
    fallback = try_parse_json(json_grammar.truncate_depth(text, MAX_DEPTH))
    return coalesce(
        validated,
        when(json_grammar.is_valid(text), coalesce(fallback, on_limit_exceeded)),
    )


def _json_path(path: str) -> str:
    return f"$.{path}" if path else "$"
