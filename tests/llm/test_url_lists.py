"""Tests for point-in-time URL list matching against a reference implementation. Hosts and lists are synthetic."""

import random

import pytest

from tallybridge.llm.url_lists import (
    ACTIONS,
    classify_captures,
    build_validity_intervals,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    create_df,
    with_colliding_columns,
)
from tests.support.compare import collect_sorted_rows
from tests.support.plans import explain_plan
from tests.support.rows import time_after_noon
from tests.support.tables import NOON


@pytest.fixture
def entries(spark):
    schema = "list_name string, pattern string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz"
    return lambda *rows: create_df(spark, rows, schema)


@pytest.fixture
def captures(spark):
    schema = "n int, url string, fetched_at timestamp_ntz"
    return lambda *rows: create_df(
        spark, [(n, *row) for n, row in enumerate(rows)], schema
    )


def compute_expected_url_match(url, fetched_at, list_entries):
    host, _, path = url.partition("/")
    active_matches = []
    for name, pattern in {entry[:2] for entry in list_entries}:
        domain, _, prefix = pattern.partition("/")
        history = [
            entry[2:]
            for entry in list_entries
            if entry[:2] == (name, pattern) and entry[3] <= fetched_at
        ]
        if (
            history
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(prefix and f"{prefix}/")
        ):
            action, listed_at, expires_at = max(
                history,
                key=lambda e: (
                    e[1],
                    ACTIONS.index(e[0]),
                    e[2] or time_after_noon(days=999),
                ),
            )
            if action != "remove" and not (expires_at and expires_at <= fetched_at):
                precedence = -domain.count("."), -pattern.count("/"), action != "block"
                active_matches.append((*precedence, name, action, pattern, listed_at))
    return min(active_matches)[3:] if active_matches else (None, "unlisted", None, None)


def test_validity_interval_ends_at_next_entry_or_expiry(entries):
    entries_df = entries(
        ("l", "Site.example.", "BLOCK", NOON, time_after_noon(days=9)),
        (
            "l",
            "*.site.example/",
            "allow",
            time_after_noon(hours=1),
            time_after_noon(days=1),
        ),
        *[
            ("l", "site.example", action, time_after_noon(days=3))
            for action in ("allow", "block", "block")
        ],
        (None, "site.example", "block", NOON),
        *[
            ("l", None, "block", NOON),
            ("l", "x.example", None, NOON),
            ("l", "x.example", "block", None),
        ],
    )
    assert collect_sorted_rows(
        build_validity_intervals(with_colliding_columns(entries_df))
    ) == [
        ("site.example", "", "block", NOON, None),
        (
            "site.example",
            "l",
            "allow",
            time_after_noon(hours=1),
            time_after_noon(days=1),
        ),
        ("site.example", "l", "block", NOON, time_after_noon(hours=1)),
        ("site.example", "l", "block", time_after_noon(days=3), None),
    ]


def test_captures_match_entries_active_at_fetch_time(entries, captures):
    rng = random.Random(0)
    urls = [
        host + path
        for host in ("a.example", "m.a.example", "ma.example")
        for path in ("", "/p", "/p/q", "/pq")
    ]

    def random_timestamp():
        return time_after_noon(hours=rng.randrange(-30, 200, 5))

    list_entries = [
        (
            *map(rng.choice, ("xy", urls, ACTIONS)),
            random_timestamp(),
            rng.choice([None, random_timestamp()]),
        )
        for _ in range(250)
    ]
    capture_rows = [(rng.choice(urls), random_timestamp()) for _ in range(500)]
    classified_df = classify_captures(captures(*capture_rows), entries(*list_entries))
    expected = [
        (n, *compute_expected_url_match(*capture, list_entries))
        for n, capture in enumerate(capture_rows)
    ]
    assert (
        collect_sorted_rows(
            classified_df, "n", "list_name", "verdict", "pattern", "listed_at"
        )
        == expected
    )
    assert "Python" not in explain_plan(
        classified_df
    ) and "NestedLoop" not in explain_plan(classified_df)


def test_classifies_obfuscated_null_long_and_duplicate_urls(entries, captures):
    urls_by_verdict = {
        "block": [
            " HTTPS://user:pw@M.Bad.Example.:8080?x#y ",
            "//good.example/a/..//./%61ds/1",
            "http://good.example@bad.example",
            "http://10.0.0.1/",
            "http://[::1]:80/x",
            "bad.example/" + "long/" * 20_000,
            *["bad.example/%zz"] * 2,
        ],
        "unlisted": [
            "notbad.example",
            "http://bad.example@good.example/adsx",
            "good.example?/ads",
            "1.10.0.0.1",
        ],
        "invalid": [None, "", "http://", "no url at all"],
    }
    rows = [(url, NOON) for urls in urls_by_verdict.values() for url in urls] + [
        ("bad.example", None)
    ]
    patterns = "bad.example", "good.example/ads", "10.0.0.1", "[::1]"
    entries_df = entries(*(("l", pattern, "block", NOON) for pattern in patterns))
    classified_df = classify_captures(
        with_colliding_columns(captures(*rows)).selectExpr("*", "1 AS verdict"),
        entries_df.drop("expires_at"),
    )
    expected = [verdict for verdict, urls in urls_by_verdict.items() for _ in urls] + [
        "undated"
    ]
    assert collect_sorted_rows(classified_df, "n", "verdict") == list(
        enumerate(expected)
    )
    assert_colliding_columns_preserved(classified_df)


def test_empty_tables(entries, captures):
    assert (
        classify_captures(
            captures(), entries(("l", "a.example", "block", NOON))
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        classify_captures(captures(("a.example", NOON)), entries()), "verdict"
    ) == ["unlisted"]
