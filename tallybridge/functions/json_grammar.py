"""Strict JSON syntax validation using only built-in functions, for documents of any length and depth.

A single regex validates each token against its neighbours. It cannot check that brackets are balanced, or that a
comma is followed by a key if and only if it is inside an object. Treating each comma as closing its container and
opening another reduces both checks to bracket matching. No stack is needed: a bracket's depth follows from its
position and the number of preceding brackets of the same direction, and sorting the opening and the closing brackets
by depth and position aligns the matching pairs.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat_ws,
    expr,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    when,
)

from tallybridge.functions.expressions import bind, map_lookup
from tallybridge.functions.text import matches

WHITESPACE_CHARS = " \t\r\n"

# JSON token patterns that behave the same in the Java and Python regex engines.
STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
BARE_SCALAR_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+|true|false|null"
)

# Placeholder that `truncate_depth` substitutes for a container's contents.
TRUNCATION_MARKER = "\ufdd0cut"

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_KEY_PATTERN = rf"{STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}"
_CONTAINER_START_PATTERN = (
    rf"\[{_WHITESPACE_PATTERN}(?!\])|\{{{_WHITESPACE_PATTERN}{_KEY_PATTERN}"
)
_LEAF_PATTERN = rf"{STRING_PATTERN}|{BARE_SCALAR_PATTERN}|\[{_WHITESPACE_PATTERN}\]|\{{{_WHITESPACE_PATTERN}\}}"
_ELEMENT_PATTERN = (
    rf"(?:{_CONTAINER_START_PATTERN})*+(?:{_LEAF_PATTERN})[ \t\r\n\]}}]*+"
)
_TOKEN_SEQUENCE_PATTERN = rf"{_WHITESPACE_PATTERN}{_ELEMENT_PATTERN}(?:,{_WHITESPACE_PATTERN}(?:{_KEY_PATTERN})?+{_ELEMENT_PATTERN})*+"

# Balanced brackets nested up to five levels deep. Removing these first leaves very few to sort.
_SHALLOW_BRACKETS_PATTERN = reduce(
    lambda inner, _: rf"\[(?:{inner})*+\]|\{{(?:{inner})*+\}}", range(4), r"\[\]|\{\}"
)

# Given `pieces` that each end in a bracket, select the opening or closing ones with the depth inside that bracket.
_INDEXED_PIECES_SQL = (
    "transform(pieces, (text, place) -> named_struct('place', place, 'text', text))"
)
_OPENING_BRACKETS_SQL = f"""transform(
    filter({_INDEXED_PIECES_SQL}, piece -> substr(piece.text, -1) IN ('[', '{{')),
    (piece, n_alike) -> named_struct('depth', 2 * n_alike - piece.place + 1, 'piece', piece))"""
_CLOSING_BRACKETS_SQL = f"""transform(
    filter({_INDEXED_PIECES_SQL}, piece -> substr(piece.text, -1) IN (']', '}}')),
    (piece, n_alike) -> named_struct('depth', piece.place - 2 * n_alike, 'piece', piece))"""
_BRACKETS_MATCH_SQL = f"""pieces -> NOT array_contains({_CLOSING_BRACKETS_SQL}.depth, 0) AND array_join(sort_array({_OPENING_BRACKETS_SQL}).piece.text, '')
    = translate(array_join(sort_array({_CLOSING_BRACKETS_SQL}).piece.text, ''), ']}}', '[{{')"""

# The closing brackets needed to balance `pieces`. At each unclosed depth, the last opening bracket is unmatched.
_MISSING_BRACKETS_SQL = f"""pieces -> transform(array(sort_array({_OPENING_BRACKETS_SQL})), openers -> reverse(translate(array_join(
    filter(openers, (opener, n) -> opener.depth <= 2 * size(openers) - size(pieces)
        AND NOT get(openers, n + 1).depth <=> opener.depth).piece.text, ''), '[{{', ']}}')))[0]"""

# A string that is complete or truncated at the end of the input, and any other scalar truncated there.
_PARTIAL_STRING_PATTERN = (
    STRING_PATTERN.removesuffix('"') + r'(?:"|(?:\\(?:u[0-9a-fA-F]{0,3})?)?\z)'
)
_PARTIAL_SCALAR_PATTERN = (
    r"(?<![^\[,: \t\r\n])"
    r"(?:-|-?(?:0|[1-9][0-9]*+)(?:\.|(?:\.[0-9]++)?+[eE][-+]?)|t|tr|tru|f|fa|fal|fals|n|nu|nul)\z"
)

# JSON types other than number, keyed by the value's first character.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def is_valid(text: Column) -> Column:
    """Check whether the entire text is a single strict JSON value; never null."""
    delimiters = regexp_replace(text, rf'(?:{STRING_PATTERN}|[^"\[\]{{}},:]++)++', "")
    brackets = replace(
        replace(replace(delimiters, lit(",:"), lit("}{")), lit(","), lit("][")),
        lit(":"),
    )
    remaining_brackets = regexp_extract_all(
        regexp_replace(brackets, _SHALLOW_BRACKETS_PATTERN, ""), lit("."), 0
    )
    return when(
        matches(text, _TOKEN_SEQUENCE_PATTERN),
        _apply_sql_lambda(_BRACKETS_MATCH_SQL, remaining_brackets),
    ).otherwise(False)


def kind(text: Column) -> Column:
    """Return the JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'; null if malformed."""
    first_char = substring(ltrim(text, lit(WHITESPACE_CHARS)), 1, 1)
    return when(
        is_valid(text),
        coalesce(map_lookup(_TYPE_BY_FIRST_CHAR, first_char), lit("number")),
    )


def is_valid_prefix(text: Column) -> Column:
    """Check whether the text, which must not be blank, is a prefix of some strict JSON document; never null.

    Completes the last token, appends any missing key or value, closes the open brackets and validates the result.
    If any suffix makes the text valid, this one does.
    """

    def append_suffix(tokens: Column, closing_brackets: Column) -> Column:
        in_object = closing_brackets.startswith("}")
        missing_tokens = (
            when(in_object & tokens.rlike(rf"[{{,]{_WHITESPACE_PATTERN}\z"), '"":0')
            .when(
                in_object
                & tokens.rlike(rf'[{{,]{_WHITESPACE_PATTERN}""{_WHITESPACE_PATTERN}\z'),
                ":0",
            )
            .when(tokens.rlike(rf"[\[,:]{_WHITESPACE_PATTERN}\z"), "0")
        )
        return concat_ws("", tokens, missing_tokens, closing_brackets)

    def complete_document(tokens: Column) -> Column:
        brackets = regexp_replace(
            regexp_replace(tokens, r"[^\[\]{}]++", ""), _SHALLOW_BRACKETS_PATTERN, ""
        )
        missing_brackets = _apply_sql_lambda(
            _MISSING_BRACKETS_SQL, regexp_extract_all(brackets, lit("."), 0)
        )
        return bind(
            missing_brackets,
            lambda closing_brackets: append_suffix(tokens, closing_brackets),
        )

    with_empty_strings = regexp_replace(
        text, rf'\G([^"]*+){_PARTIAL_STRING_PATTERN}', '$1""'
    )
    return bind(
        bind(
            regexp_replace(with_empty_strings, _PARTIAL_SCALAR_PATTERN, "0"),
            complete_document,
        ),
        is_valid,
    )


def classify_error(text: Column) -> Column:
    """Return the reason the text is not strict JSON; null if it is valid.

    The reason is 'empty' for null or blank text and 'truncated' for a valid but incomplete prefix. Otherwise it is
    'malformed' if the text starts like an object or array, 'markup' if it starts like HTML or XML, or 'plain_text'.
    """
    first_char = substring(ltrim(text, lit(WHITESPACE_CHARS)), 1, 1)
    return (
        when(text.isNull() | (first_char == ""), "empty")
        .when(is_valid(text), None)
        .when(is_valid_prefix(text), "truncated")
        .when(first_char.isin("{", "["), "malformed")
        .when(first_char == "<", "markup")
        .otherwise("plain_text")
    )


def truncate_depth(text: Column, max_depth: int) -> Column:
    """Replace the contents of containers at `max_depth` with `TRUNCATION_MARKER`. The text must be valid JSON."""
    marker_sql = f"""if(endswith(closer.piece.text, ']'), '"{TRUNCATION_MARKER}"]', '"{TRUNCATION_MARKER}":0}}')"""
    truncate_sql = f"""pieces -> array_join(sort_array(concat(
        filter({_OPENING_BRACKETS_SQL}, opener -> opener.depth <= {max_depth}).piece,
        filter({_CLOSING_BRACKETS_SQL}, closer -> closer.depth < {max_depth}).piece,
        transform(
            filter({_CLOSING_BRACKETS_SQL}, closer -> closer.depth = {max_depth}),
            closer -> named_struct('place', closer.piece.place, 'text', {marker_sql})))).text, '')"""
    pieces = regexp_extract_all(
        text, lit(rf'\G(?:{STRING_PATTERN}|[^"\[\]{{}}]++)*+[\[\]{{}}]'), 0
    )
    return when(
        text.rlike(rf"\A{_WHITESPACE_PATTERN}[\[{{]"),
        _apply_sql_lambda(truncate_sql, pieces),
    ).otherwise(text)


def _apply_sql_lambda(lambda_sql: str, value: Column) -> Column:
    """Apply a lambda written in SQL. Every parse uses these lambdas, and they are slow to build with the Column API."""
    return call_function("transform", array(value), expr(lambda_sql))[0]
