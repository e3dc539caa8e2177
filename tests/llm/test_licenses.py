"""Tests for license scanning, checked against a brute-force comparison of all blocks and templates."""

import random
import re
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from tallybridge.errors import ConfigurationError
from tallybridge.llm import licenses, queries
from tallybridge.llm.license_templates import (
    LICENSE_NAME_PHRASES,
    TEMPLATES,
    LicenseTemplate,
)
from tallybridge.llm.licenses import match_blocks, scan_licenses
from tests.llm.support import generate_text, with_colliding_columns
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import LazyTables


def collect_license_matches(scanned_df):
    return [
        (n_words, *(list(map(tuple, matches)) for matches in match_lists))
        for _, n_words, *match_lists in collect_sorted_rows(scanned_df)
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_keep_all_matching_blocks(docs, threshold):
    rng = random.Random(1)

    def generate_words(n):
        return rng.choices("abcdefg", range(1, 8), k=n)

    notices, texts = [generate_words(n) for n in (2, 4, 7, 11, 11, 16)], [
        generate_words(rng.randrange(90)) for _ in range(60)
    ]
    texts += [generate_words(n) + notices[-1] + generate_words(9) for n in range(16)]
    block_scores = (
        (
            doc_id,
            start,
            template_no,
            len(template_bigrams & set(pairwise(text[start : start + 2 * stride + 1])))
            / len(template_bigrams),
        )
        for doc_id, text in enumerate(texts)
        for template_no, (template_bigrams, stride) in enumerate(
            zip(map(set, map(pairwise, notices)), (1, 4, 8, 16, 16, 16))
        )
        for start in range(0, len(text), stride)
    )
    templates = [
        LicenseTemplate("label", "family", " ".join(notice)) for notice in notices
    ]
    matched_df = match_blocks(docs(*map(" ".join, texts)), templates, threshold)
    expected = [row for row in block_scores if row[-1] >= threshold]
    assert_same_rows(
        matched_df.select("doc_key", "word_no", "template_no", "score").collect(),
        expected,
    )


def test_detects_multiline_and_modified_notices(docs):
    texts = [
        "/* Redistribution and use in SOURCE and binary forms,\n * with or without changes, are permitted provided\n"
        " * that the following conditions are met: */",
        "Licensed under the GNU Lesser General Public License, version 3",
        "CC-BY, cc by; the MIT license. Écc by or cc bye",
    ]
    assert collect_license_matches(scan_licenses(docs(*texts))) == [
        (21, [], [("bsd", 0.9)]),
        (10, [], [("lgpl-3.0", 1.0)]),
        (12, [(0, "cc-by"), (2, "cc-by"), (5, "mit")], []),
    ]


def test_reports_separate_notices_from_same_license_family(docs):
    exact_notice = "Licensed under CC BY 4.0"
    modified_notice = (
        "Creative Commons Attribution-NonCommercial 4.0 International Public License"
    )
    lgpl_notice = "Licensed under the GNU Lesser General Public License, version 3"
    cc_matches = [("cc-by-4.0", 1.0), ("cc-by-nc-4.0", 6 / 7)]
    expected_by_pair = {
        (exact_notice, modified_notice): cc_matches,
        (modified_notice, exact_notice): cc_matches,
        (lgpl_notice, lgpl_notice): [("lgpl-3.0", 1.0)],
    }
    cases = {
        f"{generate_text(prefix_length, 1)} {first}. {generate_text(gap_length, 2)} {second}.": notices
        for (first, second), notices in expected_by_pair.items()
        for prefix_length in range(70)
        for gap_length in (0, 5, 40, 300)
    }
    assert [
        notices for *_, notices in collect_license_matches(scan_licenses(docs(*cases)))
    ] == list(cases.values())


def test_unrelated_template_does_not_affect_labels(docs):
    docs_df = docs(
        f"all rights {generate_text(150, 1)} rights reserved", "All rights reserved."
    )
    for templates in (
        TEMPLATES,
        [*TEMPLATES, LicenseTemplate("other", "other", generate_text(500, 2))],
    ):
        actual = [
            notices
            for *_, notices in collect_license_matches(
                scan_licenses(docs_df, templates)
            )
        ]
        assert actual == [[], [("all-rights-reserved", 1.0)]]


def test_sliding_window_counts_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (
            [
                (position, rng.randrange(6))
                for position in sorted(rng.sample(range(40), n % 30))
            ],
            1 + n % 13,
        )
        for n in range(200)
    ]
    df = spark.createDataFrame(
        rows, "hits array<struct<at: int, token: bigint>>, length int"
    )
    actual = df.select(licenses._sliding_counts(col("hits"), col("length"))).collect()
    assert [counts for (counts,) in actual] == [
        [
            len(
                {
                    token
                    for position, token in hits
                    if start <= position < start + length
                }
            )
            for start, _ in hits
        ]
        for hits, length in rows
    ]


def test_exact_license_text_outranks_close_variant(docs):
    words = [f"w{n}" for n in range(5000)]
    variant = [word if n % 50 else "other" for n, word in enumerate(words)]
    templates = [
        LicenseTemplate("first", "family", " ".join(words)),
        LicenseTemplate("second", "family", " ".join(variant)),
    ]
    docs_df = docs(
        *(
            f"{generate_text(300, n)} {template.text}"
            for n, template in enumerate(templates)
        )
    )
    actual = [
        notices
        for *_, notices in collect_license_matches(scan_licenses(docs_df, templates))
    ]
    assert actual == [[("first", 1.0)], [("second", 1.0)]]


def test_handles_null_long_and_duplicate_rows(docs):
    expected_notices = [("all-rights-reserved", 1.0)]
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(200_000, 1) + " all rights reserved, mit license"),
        (None, "none"),
    ]
    rows += [
        (4, "All rights reserved"),
        (4, "All rights reserved"),
        (4, "the same id, other words"),
    ]
    assert collect_license_matches(
        scan_licenses(with_colliding_columns(docs(*rows)))
    ) == [
        (1, [], []),
        *[(0, [], [])] * 2,
        (200_005, [(200_003, "mit")], expected_notices),
        *[(3, [], expected_notices)] * 2,
        (5, [], []),
    ]


def test_handles_empty_input_and_rejects_unusable_templates(docs):
    assert scan_licenses(docs()).collect() == []
    with pytest.raises(ConfigurationError):
        scan_licenses(docs("text"), [LicenseTemplate("short", "short", "word")])


def test_sample_corpus_matches_reference(spark, sample):
    notices = {
        "Apache License, Version 2.0": "apache-2.0",
        "License, version 3": "gpl-3.0",
    }
    notices |= {
        "BY-NC 4.0": "cc-by-nc-4.0",
        "All rights reserved": "all-rights-reserved",
    }
    expected = []
    for row in LazyTables(sample)["documents"]:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", row["text"].encode().lower().decode()
        )
        name_matches = [
            (position, label)
            for phrase, label in LICENSE_NAME_PHRASES.items()
            for position, word in enumerate(words)
            if phrase.startswith(word)
            and words[position : position + len(phrase.split())] == phrase.split()
        ]
        positions, name_labels = [position for position, _ in name_matches], {
            label for _, label in name_matches
        }
        notice_labels = {
            label
            for notice_text, label in notices.items()
            if notice_text.lower() in row["text"].lower()
        }
        joined_labels = (
            ",".join(sorted(labels))
            for labels in (name_labels, name_labels | notice_labels)
        )
        position_bounds = min(positions, default=None), max(positions, default=None)
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(positions),
                *position_bounds,
                *joined_labels,
                float(bool(notice_labels)),
            )
        )
    assert_same_rows(queries.license_scan(spark, sample).collect(), expected)
