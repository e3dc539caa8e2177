"""Tests for the PII patterns and span model. All names, addresses, numbers and keys are synthetic."""

import math
import random
import re

import numpy as np
import pytest

from tallybridge.llm import queries
from tallybridge.llm.personal_data import (
    default_span_model,
    find_personal_data,
    fit_span_model,
    mask_personal_data,
)
from tallybridge.llm.span_crf import viterbi_decode, compute_marginals
from tallybridge.llm.span_examples import generate_synthetic_examples
from tallybridge.llm.span_features import TokenizedLines
from tallybridge.llm.span_patterns import find_pattern_spans
from tests.llm.support import (
    assert_colliding_columns_preserved,
    generate_text,
    sha256,
    create_df,
    with_colliding_columns,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import LazyTables

# Hand-written lines, independent of the example generator. Expected PII spans are enclosed in « and ».
ANNOTATED_TEXT = """
The minutes were taken by «Susan Okafor» and approved without changes.
Yesterday I spoke with «Tariq Nwosu» about the lease.
Dear «Ingrid Vasquez», thank you for your patience.
Mrs. «Whitlock» asked for a later appointment.
Our new treasurer, «Peter Lindqvist», starts in the spring.
«Zbigniew Harlow» won the regional final.
Patient name: «Noor Castellano», date of birth: «14/02/1987»
He was born on «9 October 1962» in a small town.
Send the parcel to «48 Larkspur Road» before noon.
Sie wohnt in der «Lindenstraße 12» in einer kleinen Wohnung.
Je m'appelle «Claire Fontaine» et j'habite «7 rue Mirabeau».
The office moved to «1200 North Harbor Blvd» last year.
Flat 3, «Rosewood Court», is where she lives.
Call «555-010-4477» after six, or fax «(555) 010-2231».
Her SSN is «078-05-1120», according to the form.
Transfer it to «DE44 5001 0517 5407 3249 31» by Friday.
export API_KEY=«9f8e7d6c5b4a39281706f5e4»
The password is «hunter2hunter2», do not share it.
Reach me: «mira at postbox dot example».
Regards, «Helen Marsh»
The United Nations met in New York to discuss the Paris Agreement.
Licensed under the GNU General Public License, version 3.
Project name: Blue Harvest
Order 4417 shipped on 3 May 2021 and weighed 12 kg.
The key to good bread is time; the secret is salt.
Contact Us | Privacy Policy | Terms Of Service
Chapter 12 covers Linear Algebra and Fourier Series.
The train leaves at 10:45 from platform 9.
Commit 3f2a9c1d fixed the build on Windows Server.
Thanks to Open Source, the work took a week.
"""


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: all(int(octet) <= 255 for octet in candidate.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: 13 <= len(extract_digits(candidate)) <= 19
        and passes_luhn(extract_digits(candidate)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
    ),
}


def find_expected_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_labellings(scores, transitions, start=0, prev_kind=None):
    """Return (score, entities) for every labelling of a line from token `start` onward."""
    if start == len(scores):
        return [(0, [])]
    labellings = enumerate_labellings(scores, transitions, start + 1)
    for length, kind in np.ndindex(
        min(scores.shape[1], len(scores) - start), len(transitions)
    ):
        span_score = scores[start, length, 0, kind] + (
            0 if prev_kind is None else transitions[prev_kind, kind]
        )
        stop = start + length + 1
        labellings += [
            (span_score + suffix_score, [(stop, start, kind), *suffix_spans])
            for suffix_score, suffix_spans in enumerate_labellings(
                scores, transitions, stop, kind
            )
        ]
    return labellings


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [" ", *"a b.c @ @x.y . - _ + ( é 1 25 .255 .256 .007 4111 0000".split()]
    seen_kinds = set()
    for _ in range(30_000):
        text = "".join(
            rng.choices(
                fragments,
                weights=[rng.random() ** 4 for _ in fragments],
                k=rng.randint(0, 14),
            )
        )
        assert find_pattern_spans(text) == find_expected_pii_spans(text)
        seen_kinds |= {kind for kind, *_ in find_expected_pii_spans(text)}
    assert seen_kinds == set(REFERENCE_PATTERNS)


@pytest.mark.parametrize(
    "text", ["sum + 123 456 789", "+(49) 30 1234 5678", "+.1234567890"]
)
def test_phone_pattern_requires_digit_immediately_after_plus(text):
    assert find_pattern_spans(text) == []


@pytest.mark.parametrize("seed", range(5))
def test_marginals_and_viterbi_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(-0.5, 1, (6, 3, 1, 2))
    transitions = rng.normal(0, 1, (2, 2))
    labellings = enumerate_labellings(scores, transitions)
    normalizer = sum(math.exp(score) for score, _ in labellings)
    span_marginals = np.zeros_like(scores)
    transition_marginals = np.zeros_like(transitions)
    for score, spans in labellings:
        for prev_span, (stop, start, kind) in zip([None, *spans], spans):
            span_marginals[start, stop - start - 1, 0, kind] += (
                math.exp(score) / normalizer
            )
            if prev_span and prev_span[0] == start:
                transition_marginals[prev_span[2], kind] += math.exp(score) / normalizer
    for actual, expected in zip(
        compute_marginals(scores, transitions), (span_marginals, transition_marginals)
    ):
        assert actual == pytest.approx(expected)
    valid_indices = (
        index for index in np.ndindex(scores.shape) if index[0] + index[1] < len(scores)
    )
    scored_spans = [
        (position + n + 1, position, kind, scores[position, n, 0, kind])
        for position, n, _, kind in valid_indices
    ]
    assert viterbi_decode(scored_spans, transitions) == max(labellings)[1]


def test_held_out_precision_and_recall():
    examples = generate_synthetic_examples(600, seed=1)
    decoded = default_span_model().decode(
        TokenizedLines([text for text, _ in examples])
    )
    predicted = {
        (line_no, span) for line_no, spans in enumerate(decoded) for span in spans
    }
    expected = {
        (line_no, span) for line_no, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_precision_and_recall_on_hand_written_lines():
    texts, expected = [], set()
    for line_no, line in enumerate(ANNOTATED_TEXT.strip().splitlines()):
        texts.append(re.sub("[«»]", "", line))
        expected |= {(line_no, span_text) for span_text in re.findall("«(.*?)»", line)}
    decoded = default_span_model().decode(TokenizedLines(texts))
    predicted = {
        (n, texts[n][span.start : span.end])
        for n, spans in enumerate(decoded)
        for span in spans
    }
    assert len(predicted & expected) >= 0.85 * len(predicted) and len(
        predicted & expected
    ) >= 0.7 * len(expected)


def test_warns_about_unlearnable_annotations(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    rows = [
        (
            "a " * 20,
            [{"kind": "run", "start": 0, "end": end} for end in (0, 31, 33, 999)],
        )
    ]
    with pytest.warns(match="3 annotations were not learned"):
        assert fit_span_model(create_df(spark, rows, schema)).n_unlearned == 3


def test_masks_pii_and_preserves_other_text(docs):
    expected_by_text = {
        "Write to Dr. Ada Quill, ada@mail.example.": "Write to Dr. <NAME>, <EMAIL>.",
        "📈\nLives at 12 Maple Street, born on 3 May 1980.": "📈\nLives at <ADDRESS>, born on <BIRTH_DATE>.",
        "Ring (555) 010-9999 or +1 555 010 9999 from 10.0.0.1": "Ring <LOCAL_PHONE> or <PHONE> from <IP>",
        'set api_key = "0a1b2c3d4e5f60718293a4b5" first': 'set api_key = "<SECRET>" first',
        "ask ada at mail dot example for 4111 1111 1111 1111": "ask <SPELLED_EMAIL> for <CARD>",
        "paid by 4111111111111111 12/29 today": "paid by <LOOSE_CARD> 12/29 today",
        "1.2.3.4@host.example": "<EMAIL>",
        "Please write to Ada Lovelace": "Please write to <NAME>",
        "Contact: John Smith, 221B Baker St": "Contact: <NAME>, <ADDRESS>",
    }
    non_pii_texts = [
        "Version 2.0 came out in 2019 and costs $1,299.00.",
        "The name of the game is the key to it.",
        "300.1.2.3",
    ]
    non_pii_texts += ["The product name is Apache Spark", "File name: Annual Report"]
    masked_df = mask_personal_data(
        docs(*expected_by_text, *non_pii_texts), default_span_model()
    )
    assert [text for _, text in collect_sorted_rows(masked_df)] == [
        *expected_by_text.values(),
        *non_pii_texts,
    ]


def test_handles_null_long_and_duplicate_rows(docs):
    long_text = (
        "a" * 300_000 + " " + "7" * 300_000 + "\n" + "12 " * 20_000 + "é x@y.example"
    )
    docs_df = with_colliding_columns(
        docs(None, "", long_text, *[(None, "x@y.example")] * 2)
    )
    spans_df = find_personal_data(docs_df, default_span_model())
    assert [
        list(map(tuple, spans))
        for _, spans in collect_sorted_rows(spans_df, "doc_id", "spans")
    ] == [
        *[[("email", 0, 11)]] * 2,
        [],
        [],
        [("email", len(long_text) - 11, len(long_text))],
    ]
    masked_df = mask_personal_data(docs_df.filter("doc_id < 2"), default_span_model())
    assert collect_sorted_rows(masked_df, "text") == [None, ""]
    assert_colliding_columns_preserved(masked_df)
    assert find_personal_data(docs(), default_span_model()).collect() == []


def test_model_learns_new_entity_type_from_annotations(spark, docs):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    rows = [(None, None), ("no spans 7", None), ("7", [None])]
    for n in range(100, 400):
        prefix = generate_text(n % 4, n)
        span = {"kind": "badge", "start": len(prefix) + 1, "end": len(prefix) + 7}
        rows.append((f"{prefix} ID-{n} {generate_text(2, -n)} {n}", [span]))
    model = fit_span_model(create_df(spark, rows, schema), max_lines=250)
    assert collect_sorted_rows(
        mask_personal_data(docs("with ID-987 since 987"), model), "text"
    ) == ["with <BADGE> since 987"]
    untrained_model = fit_span_model(create_df(spark, [], schema))
    assert collect_sorted_rows(
        mask_personal_data(docs("ID-987 10.0.0.1"), untrained_model), "text"
    ) == ["ID-987 <IP>"]


def test_model_learns_spans_without_nearby_digits_or_cue_words(spark, docs):
    rows = []
    for n in range(300):
        prefix = generate_text(2 + n % 4, n).capitalize()
        name = generate_text(2, 1000 + n).title()
        span = {
            "kind": "name",
            "start": len(prefix) + 1,
            "end": len(prefix) + 1 + len(name),
        }
        rows.append((f"{prefix} {name} {generate_text(n % 3, 2000 + n)}", [span]))
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    model = fit_span_model(create_df(spark, rows, schema))
    expected_by_text = {
        "Please write to Ada Quill": "Please write to <NAME>",
        "Nobody here\n\n10.0.0.1 is where you can reach Tom Reed": "Nobody here\n\n<IP> is where you can reach <NAME>",
        " ": " ",
        None: None,
    }
    assert [
        text
        for _, text in collect_sorted_rows(
            mask_personal_data(docs(*expected_by_text), model)
        )
    ] == list(expected_by_text.values())


def test_sample_corpus_matches_reference(spark, sample):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in LazyTables(sample)["documents"]
    }
    for doc_id, *counts, digest, serialized_spans in queries.personal_data_spans(
        spark, sample
    ).collect():
        spans = find_expected_pii_spans(text := texts_by_id.pop(doc_id))
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert digest == sha256(",".join(":".join(map(str, span)) for span in spans))
        card_spans = [
            match.span()
            for match in re.finditer(r"\b\d{16}\b", text)
            if passes_luhn(extract_digits(match[0]))
        ]
        spans += [
            ("loose_card", *card_span)
            for card_span in card_spans
            if not any(start <= card_span[0] < end for _, start, end in spans)
        ]
        spans += [
            ("secret", *match.span(1))
            for match in re.finditer(r'token = "(\w+)"', text)
        ]
        assert serialized_spans == ",".join(":".join(map(str, span)) for span in spans)
    assert not texts_by_id
