"""Tests for prefix-target expansion. The conversations and their control strings are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallybridge.errors import ConfigurationError
from tallybridge.llm.chat import ChatTemplate, expand_replies, trainable_text
from tallybridge.llm.queries import chat_digests
from tallybridge.llm.tables import SCHEMAS, read_corpus
from tests.llm.support import generate_text, sha256, create_df, with_colliding_columns
from tests.support.compare import collect_sorted_rows
from tests.support.plans import explain_plan
from tests.support.tables import LazyTables

MINIMAL_TEMPLATE = ChatTemplate("<a>", "<b>", "<c>", ["[X]"])


@pytest.fixture
def turns(spark):
    return lambda *rows: create_df(spark, rows, SCHEMAS["conversations"])


def compute_expected_digests(rows):
    for conv_id in sorted({row[0] for row in rows}):
        conv_turns = sorted(row[1:] for row in rows if row[0] == conv_id)
        replies = "".join(text for _, role, text in conv_turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in conv_turns)
        yield conv_id, len(conv_turns), sha256(transcript), len(replies), sha256(
            replies
        )


def test_each_reply_yields_one_example_with_all_prior_turns(turns):
    rows = [
        (1, 3, "assistant", "é<c>"),
        (1, 0, "user", "📈"),
        (1, 1, "assistant", "yes"),
        (1, 2, "user", "[X]"),
    ]
    examples_df = expand_replies(
        turns(*rows, (1, 4, "user", "bye")), MINIMAL_TEMPLATE
    ).withColumn("reply", trainable_text(MINIMAL_TEMPLATE))
    first_text = "<a>user<b>📈<c><a>assistant<b>yes<c>"
    second_text = first_text + r"<a>user<b>[\X]<c><a>assistant<b>é<\c><c>"
    assert collect_sorted_rows(
        examples_df, "n_turns", "text", "reply", "has_reply", "is_whole"
    ) == [
        (2, first_text, "yes", True, False),
        (4, second_text, "é<c>", True, False),
        (5, second_text + "<a>user<b>bye<c>", "", False, True),
    ]


def test_random_roles_and_texts_round_trip_with_control_strings_escaped(turns):
    rng = random.Random(0)
    fragments = [
        "<a>",
        "<b>",
        "<c>",
        "[X]",
        "<",
        "[",
        "\\",
        "c>",
        "X]",
        "\n",
        "$1",
        "assistant",
        "📈",
    ]

    def generate_random_string():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            n // 5,
            n,
            rng.choice(["assistant", generate_random_string()]),
            generate_random_string(),
        )
        for n in range(1500)
    ]
    assert collect_sorted_rows(
        chat_digests(turns(*rows), MINIMAL_TEMPLATE).drop("formatted_chars")
    ) == list(compute_expected_digests(rows))
    assert (
        turns(*rows)
        .filter(MINIMAL_TEMPLATE.escape(col("text")).rlike(r"<[abc]>|\[X]"))
        .isEmpty()
    )


def test_long_conversation_is_expanded_across_partitions(turns):
    rows = [(1, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(400)]
    rows.append((2, 0, "assistant", generate_text(200_000, 1)))
    examples_df = expand_replies(turns(*rows), examples_per_task=16).withColumn(
        "task", spark_partition_id()
    )
    assignments = collect_sorted_rows(
        examples_df.filter("conv_id = 1"), "n_turns", "task"
    )
    assert [n_turns for n_turns, _ in assignments] == list(range(2, 401, 2)) and len(
        {partition_id for _, partition_id in assignments}
    ) > 3
    assert collect_sorted_rows(
        chat_digests(turns(*rows)).drop("formatted_chars")
    ) == list(compute_expected_digests(rows))


def test_handles_nulls_ties_and_duplicate_rows(turns):
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 0, None, None)] * 2
    [example] = expand_replies(
        with_colliding_columns(turns(*rows)), MINIMAL_TEMPLATE
    ).collect()
    assert (
        example.text
        == "<a><b><c><a><b><c><a>user<b>a<c><a>user<b>b<c><a>assistant<b>last<c>"
    )
    assert (example.conv_id, example.text[example.loss_start : example.loss_end]) == (
        None,
        "last",
    )
    assert expand_replies(turns()).collect() == chat_digests(turns()).collect() == []


@pytest.mark.parametrize("reserved", ["<", "<<SYS>>", "a\\b", "<|end|>x"])
def test_rejects_control_strings_that_cannot_be_escaped(reserved):
    with pytest.raises(ConfigurationError):
        ChatTemplate(reserved=[reserved])


def test_sample_conversations_round_trip_without_python_udfs(spark, sample):
    digests_df = chat_digests(read_corpus(spark, sample, "conversations")).drop(
        "formatted_chars"
    )
    assert collect_sorted_rows(digests_df) == list(
        compute_expected_digests(
            [tuple(row.values()) for row in LazyTables(sample)["conversations"]]
        )
    )
    assert "Python" not in explain_plan(digests_df)
