"""Edge-case tests for column functions. Malformed inputs are synthetic."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, size, transform, when

from tallybridge.functions import (
    cron,
    dates,
    delimited,
    field_paths,
    ids,
    json_text,
    numbers,
    paths,
    periods,
    variants,
)
from tallybridge.functions.json_grammar import kind
from tallybridge.functions.json_source import canonical_members
from tallybridge.functions.text import first_non_empty, fold_key, matches
from tallybridge.functions.value_types import matches_value_type
from tests.brute_force.common import INVALID_JSON, parse, scalar_to_text
from tests.brute_force.mappings import split_records
from tests.brute_force.submissions import is_period


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on each input value."""

    def evaluate(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


@pytest.fixture
def check(apply):
    """Return a helper that checks a column function against a dict of inputs to expected outputs."""

    def assert_cases(column_fn, cases, data_type="string"):
        assert dict(zip(cases, apply(column_fn, cases, data_type))) == cases

    return assert_cases


def generate_random_texts(tokens, n_texts, max_tokens):
    rng = random.Random(5)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens)))
        for _ in range(n_texts)
    ]


def test_parses_only_complete_strict_json(check):
    valid = {
        " null ": "null",
        "-0.5e3": "number",
        '"]"': "string",
        "false": "boolean",
        "[]": "array",
        "{}\n": "object",
    }
    malformed = [
        "",
        "{",
        "{} x",
        "1 2",
        "1,2",
        "1]",
        "1,0] x",
        "[1,]",
        "{'a':1}",
        "NaN",
        "01",
        '"a\tb"',
        "{}//",
        None,
    ]
    check(kind, valid | dict.fromkeys(malformed))
    check(
        lambda text: variants.parse(text).isNotNull(),
        dict.fromkeys(valid, True) | dict.fromkeys(malformed, False),
    )


def test_json_parsing_matches_python_on_random_input(apply):
    texts = generate_random_texts(
        [
            "{",
            "}",
            "[",
            "]",
            ",",
            ":",
            '"a"',
            '"a":',
            "1",
            "0",
            ".",
            "-",
            "e",
            " ",
            "null",
        ],
        20_000,
        6,
    )
    assert apply(lambda text: variants.parse(text).isNotNull(), texts) == [
        parse(text) is not INVALID_JSON for text in texts
    ]


def test_get_string_uses_last_duplicate_key_without_type_coercion(check):
    cases = {
        '{"a":1,"a":"x"}': "x",
        '{"a":"x","a":1}': None,
        '{"A":"x"}': None,
        '{"a":null}': None,
        '["a"]': None,
    }
    cases |= {
        '{"a":true}': None,
        '{"a":1.5}': None,
        '{"a":["x"]}': None,
        '{"a":""}': "",
        '{"a":"水📈"}': "水📈",
    }
    check(lambda text: variants.get_string(variants.parse(text), "a"), cases)


def test_duplicate_keys_are_supported_via_rdd_api(spark):
    df = spark.createDataFrame([('{"a":1,"a":"x"}',)], "text string")
    assert df.select(
        variants.get_string(variants.parse(col("text")), "a")
    ).rdd.collect() == [("x",)]


def test_extracts_integers_and_counts(check):
    check(
        lambda text: variants.get_integer(variants.parse(text)),
        {"3": 3, "-3": -3, "3.0": None, '"3"': None},
    )
    counts = {
        "3": 3,
        "3.0": 3,
        "3e1": 30,
        "-1": None,
        "2.5": None,
        '"3"': None,
        "true": None,
        "1e30": None,
    }
    check(lambda text: variants.count(variants.parse(text)), counts)


def test_formats_scalars_as_text(check):
    cases = {
        "1.50": "1.5",
        "12.0": "12",
        "100.0": "100",
        "1e7": "10000000",
        "2.5e-07": "0.00000025",
        "-0e0": "0",
    }
    cases |= {
        "2e23": "2" + "0" * 23,
        "1" * 30: "1" * 30,
        "true": "true",
        '" 1.0"': " 1.0",
        "null": None,
        "[1]": None,
    }
    check(lambda text: variants.scalar_text(variants.parse(text)), cases)


def test_decimal_text_preserves_original_digits(apply):
    rng = random.Random(3)
    values = [
        float(f"{rng.randint(-10**9, 10**9)}e{rng.randint(-60, 60)}")
        for _ in range(5000)
    ]
    assert apply(numbers.decimal_text, values, "double") == [
        scalar_to_text(value) for value in values
    ]


def test_integer_text_rounds_half_to_even_at_full_precision(apply):
    values = [
        0.5,
        1.5,
        2.5,
        -0.4,
        -2.5,
        1e-9,
        2.0**62,
        -1e20,
        12345678901234567890.0,
        1e23,
        -3.3e35,
    ]
    assert apply(numbers.integer_text, values, "double") == [
        str(round(value)) for value in values
    ]


def test_fiscal_periods(check):
    cross_year_periods = ["2025July", "2025Q3", "2025Q4", "2026Q1", "2026Q2"]
    cases = {"2025-2026": cross_year_periods, " 2025 / 2026": cross_year_periods}
    cases["2025"] = ["2025July", "2025Q3", "2025Q4", "2025Q1", "2025Q2"]
    cases |= dict.fromkeys(
        ["2025-26", "FY25", "", "2025\n", "\t2025", None], [None] * 5
    )
    check(lambda text: periods.fiscal_periods(periods.clean_fiscal_year(text)), cases)


def test_period_pattern(apply):
    period_types = ("", "Q", "S", "W", "BiW", "w")
    texts = [
        f"2025{period_type}{n:0{width}}"
        for period_type in period_types
        for n in range(56)
        for width in (1, 2, 4)
    ]
    texts += ["2025", "2025\n", "202", "２０２５"]
    assert apply(lambda text: matches(text, periods.PERIOD_PATTERN), texts) == list(
        map(is_period, texts)
    )


def test_key_normalization_and_empty_string_fallback(check):
    check(
        fold_key, {"\xa0\tÄ b\u3000": "ä b", "\u200bx": "\u200bx", " ": "", None: None}
    )
    check(
        lambda text: first_non_empty(text, lit("other")),
        {" ": " ", "": "other", None: "other"},
    )


@pytest.mark.parametrize(
    ("value_type", "good", "bad"),
    [
        ("number", ["5", "+5.", "-.5e-3"], ["5d", " 5", ".", "1e", "NaN", "٣", "5\n"]),
        ("integer", ["-0", "9" * 40], ["+1", "1.0"]),
        ("integer_positive", ["007", "10"], ["0", "000", "-1"]),
        ("integer_zero_or_positive", ["0", "-0", "12"], ["-01"]),
        ("boolean", ["TRUE", "No", "0"], ["y", "2"]),
        ("true_only", ["Yes", "1"], ["false"]),
        ("date", ["2024-02-29"], ["2023-02-29", "2024-2-3", "2024-02-03T"]),
        (
            "datetime",
            ["2024-06-01T23:59:59.123-03:30"],
            ["2024-06-01T00:00:00", "2024-06-31T00:00:00Z"],
        ),
        ("time", ["9:05", "23:59:59"], ["24:00", "9:5", "12:00:60"]),
        (
            "coordinate",
            [" [32.5, 0.3] ", "-180 90", "[[1,2]]"],
            ["181,0", "0,-90.1", "1,2,3", "[1,2", "1"],
        ),
        ("anything", ["x"], []),
    ],
)
def test_value_type_validation(check, value_type, good, bad):
    cases = dict.fromkeys(good, True) | dict.fromkeys([*bad, "", "\xa0 ", None], False)
    check(lambda value: matches_value_type(value, lit(value_type)), cases)


def test_delimited_parsing_matches_reference_parser(apply):
    def parse_delimited(text):
        return when(
            delimited.has_valid_quoting(text),
            transform(delimited.records(text), delimited.cells),
        )

    texts = generate_random_texts(
        ["a", " ", ",", '"', '""', '"x,\n"', "\n", "\r", "\r\n", "é"], 10_000, 8
    )
    assert apply(parse_delimited, texts) == list(map(split_records, texts))


def test_long_delimited_text_does_not_overflow_stack(check):
    content = 'a,"b""c"\r\n' * 50_000 + '"' + '""' * 50_000 + '"'
    check(
        lambda text: when(
            delimited.has_valid_quoting(text), size(delimited.records(text))
        ),
        {content: 50_001},
    )


def test_cron_validation_status(check):
    invalid = [
        "60 * * * *",
        "5/10 * * * *",
        "*/0 * * * *",
        "* */24 * * *",
        "9-5 * * * *",
        "1,,2 * * * *",
        "*,1 * * * *",
    ]
    cases = dict.fromkeys(
        [*invalid, "0 8 0 * *", "0 8 * * MON", "99999999999 * * * *"], "bad_field"
    )
    cases |= dict.fromkeys([" 0-9/3,007\t* *  * 7 ", "*/59 * * * *"], "ok")
    cases |= dict.fromkeys(["", "@daily", "* * * *", None], "not_cron")
    check(lambda text: cron.validation_status(cron.expand_fields(text)), cases)


def test_cron_requires_both_day_of_month_and_weekday_to_match(check):
    sunday = dates.timestamp_ntz_literal(datetime(2025, 7, 6, 8, 30, 59))
    cases = {
        "30 8 6 7 0": True,
        "*/15 8 * * 7": True,
        "30 8 6 * 1": False,
        "30 8 7 * 0": False,
        "30 8 * * x": False,
    }
    check(lambda text: cron.matches_timestamp(cron.expand_fields(text), sunday), cases)


def test_seconds_between_ignores_session_timezone_dst(check):
    start = dates.timestamp_ntz_literal(datetime(2025, 3, 9, 1, 30))
    check(
        lambda text: dates.seconds_between(start, text.cast("timestamp_ntz")),
        {"2025-03-09 03:30:00.5": 7200.5},
    )


def test_date_range(check):
    end_date = date(2024, 3, 1)
    cases = {
        "2024-02-29": [date(2024, 2, 29), end_date],
        "2024-03-02": [],
        "2024-02-30": [],
    }
    check(
        lambda text: dates.date_range(dates.parse_iso_date(text), lit(end_date)), cases
    )


def test_hierarchy_paths(check):
    check(
        lambda n_segments: paths.path_prefix(lit("/a/b"), n_segments),
        {1: "", 2: "/a", 3: "/a/b", 4: None},
        "int",
    )
    check(
        lambda level: paths.parent_segment(lit("/a/b"), level),
        {-1: None, 0: None, 1: None, 2: "a", 4: None},
        "int",
    )


def test_hashed_uids_are_well_formed(apply):
    assert all(
        apply(
            lambda key: matches(ids.hashed_uid(key), ids.NEW_UID_PATTERN),
            range(-500, 500),
            "long",
        )
    )


def test_json_quoting_and_canonicalization(check):
    texts = ['[a"b]', "tab\t\\\n", "水📈/", ""]
    check(
        json_text.quote,
        {text: json.dumps(text, ensure_ascii=False) for text in texts} | {None: None},
    )
    canonical = {
        '{"b": {"y": [1, null], "x": "\\u00e9"}, "a\\"": true}': '{"a\\"":true,"b":{"x":"é","y":[1,null]}}'
    }
    check(
        lambda text: json_text.build_object_from_map(canonical_members(text)), canonical
    )


def test_extracts_field_paths_from_columns_and_json(spark):
    document_df = spark.sql(
        """SELECT 1e7 AS cost, array('x', 'y') AS tags, array_remove(array('x'), 'x') AS no_tags,
                  named_struct('a', 1, 'b', string(null)) AS pair,
                  array(named_struct('name', 'p'), null, named_struct('name', 'q')) AS parts,
                  parse_json('{"n": 1.50, "none": [], "nil": null, "a-b": {"c": true}, "l": [{"k": 1}, {}]}')
                      AS extra"""
    )
    expected = {
        "cost": ("10000000", False),
        "tags": ("x", False),
        "no_tags": (None, True),
        "pair": ('{"a":1,"b":null}', False),
        "parts.#.name": ("p, , q", False),
        "extra.n": ("1.5", False),
        "extra.none": (None, True),
        "extra.none.#.k": ("", False),
        "extra.a-b": ('{"c":true}', False),
        "extra.a-b.c": ("true", False),
        "extra.l.#.k": ("1, ", False),
    }
    expected |= dict.fromkeys(
        ["Cost", "cost.x", "parts.name", "extra.nil", "extra.n.#.k", ""], (None, False)
    )
    [actual] = document_df.select(
        field_paths.extract_paths(document_df.schema, list(expected))
    ).first()
    assert dict(zip(expected, map(tuple, actual))) == expected
