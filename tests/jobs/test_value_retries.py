"""Tests for value retries across multiple runs, using synthetic values and simulated target outages."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import struct, to_json

from tallybridge.errors import ConfigurationError
from tallybridge.plans.budget import delivery, retries
from tallybridge.plans.submissions import push
from tallybridge.sending import retry_queue
from tallybridge.sending.courier import Dispatcher
from tallybridge.sending.retry_queue import RetryPolicy, RetryQueue
from tallybridge.storage.folders import Folder
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crashing
from tests.support.recording import scalable_plans
from tests.support.rows import (
    BUDGET_MAPPINGS,
    make_indicator,
    time_after_noon,
    submission,
    make_value_mapping,
)
from tests.support.scripted_target import RecordingTarget
from tests.support.tables import NOON, read_sorted_rows

URL = "https://target.invalid/values"


@pytest.fixture
def target(tmp_path, monkeypatch):
    recording_target = RecordingTarget(tmp_path / "received")
    for module in (delivery, push, retries):
        monkeypatch.setattr(module, "HttpTarget", lambda *_, **__: recording_target)
    return recording_target


@pytest.fixture
def run(spark, data, out, target):
    """Return a function that runs the value push once on the given indicator rows."""

    def push_values(*rows, **options):
        data_dir = data(indicator_projections=rows, code_mappings=BUDGET_MAPPINGS)
        return retries.push_values(
            spark, data_dir, out, url=URL, n_senders=2, **options
        )

    return push_values


@pytest.fixture
def queue(spark, out, target):
    """Return a factory for retry queues keyed by `id`, with `slot` as the target cell and `rank` as the ordering column."""

    def make_queue(**options):
        folder = Folder(spark, out)
        dispatcher = Dispatcher(
            target, folder / "attempts", ["id"], n_senders=2, by_status=True, **options
        )
        return RetryQueue(folder, dispatcher, ["slot"], ["rank"])

    return make_queue


def make_value_payloads(spark, *rows):
    values_df = spark.createDataFrame(
        rows, "id bigint, slot string, rank int, value string"
    )
    return values_df.withColumn("payload", to_json(struct("value")))


def make_pulled_indicator(value, hours, **columns):
    return make_indicator(
        target_y1=value, pulled_at=time_after_noon(hours=hours), **columns
    )


def get_received_values(target):
    return [params["value"] for params in target.received()]


def test_failure_backs_off_exponentially_then_is_dead_lettered(run, target, out):
    target.down_for = "stuck"
    policy = {"backoff": timedelta(minutes=10), "max_retries": 2}
    status_dfs = [
        run(
            make_pulled_indicator("stuck", 0),
            **policy,
            run_time=time_after_noon(minutes=n),
        )
        for n in (0, 9, 10, 30, 999)
    ]
    assert [
        collect_sorted_rows(status_df, "outcome", "n_attempts", "due_at", "closed_run")[
            0
        ]
        for status_df in status_dfs
    ] == [
        ("open", 1, time_after_noon(minutes=10), None),
        ("open", 1, time_after_noon(minutes=10), None),
        ("open", 2, time_after_noon(minutes=30), None),
        *[("given_up", 3, None, 4)] * 2,
    ]
    assert read_sorted_rows(
        f"{out}/attempts", "run_no", "attempt_no", "http_status"
    ) == [(1, 1, 503), (3, 2, 503), (4, 3, 503)]
    [(closed_run, error, payload)] = read_sorted_rows(
        f"{out}/dead_letters", "closed_run", "last_error", "payload"
    )
    assert (closed_run, error) == (4, "http_error") and '"value":"stuck"' in payload
    assert get_received_values(target) == ["stuck"] * 3


def test_stale_value_never_overwrites_newer_value(spark, run, target):
    target.down_for, target.reply = "failing", '{"status":"ERROR"}'
    indicators = [
        make_pulled_indicator("failing", 1),
        make_pulled_indicator("newest", 4),
        make_pulled_indicator("newer", 3),
        make_pulled_indicator("late", 2),
    ]
    with scalable_plans(spark):
        status_dfs = [run(*indicators[:n_rows]) for n_rows in (1, 3, 4)]
    assert collect_sorted_rows(
        status_dfs[-1],
        "row_id",
        "outcome",
        "closed_run",
        "n_attempts",
        "last_http_status",
    ) == [
        (1, "superseded", 2, 1, 503),
        (2, "delivered", 2, 1, 200),
        (3, "superseded", 2, 0, None),
        (4, "superseded", 3, 0, None),
    ]
    assert get_received_values(target) == ["failing", "newest"]


def test_run_evaluates_input_once_and_skips_staging_for_single_wave(
    spark, queue, target
):
    target.down_for, row_counter, plans = "stuck", spark.sparkContext.accumulator(0), []

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    rows = [(1, "a", 1, "stuck"), (2, "b", 1, "fine"), (3, "c", 1, "next")]
    for input_rows in (rows[:1], rows[1:2], rows, rows):
        values_df, row_counter.value = make_value_payloads(spark, *input_rows), 0
        with scalable_plans(spark, plans):
            status_df = queue().run(
                values_df.mapInArrow(count_rows, values_df.schema), NOON
            )
        assert row_counter.value == len(input_rows)
    assert collect_sorted_rows(status_df, "id", "closed_run", "n_attempts") == [
        (1, 4, 4),
        (2, 2, 1),
        (3, 3, 1),
    ]
    assert not any("rangepartitioning" in plan for plan in plans)


@pytest.mark.parametrize("wave_size", [2, 100])
def test_outcomes_are_preserved_with_null_keys_duplicates_and_empty_input(
    spark, queue, target, wave_size
):
    target.down_for = "stuck"
    initial_rows = [
        (1, None, 1, "stuck"),
        (2, "a", None, "unranked"),
        (None, "b", 1, "no id"),
        *[(3, "c", 1, "old")] * 2,
    ]
    initial_rows.append((4, "c", 2, "new"))
    for input_rows in ([], initial_rows, [], [*initial_rows, (5, None, 2, "newer")]):
        status_df = queue(wave_size=wave_size).run(
            make_value_payloads(spark, *input_rows), NOON
        )
    assert collect_sorted_rows(
        status_df, "id", "outcome", "closed_run", "n_attempts"
    ) == [
        (None, "open", None, 0),
        (1, "superseded", 4, 2),
        (2, "delivered", 2, 1),
        *[(3, "superseded", 2, 0)] * 2,
        (4, "delivered", 2, 1),
        (5, "delivered", 4, 1),
    ]


@pytest.mark.parametrize("step", ["publish", "append_new"])
def test_interrupted_run_resumes_without_duplicate_attempts(run, target, out, step):
    target.down_for = "stuck"
    indicators = [
        make_pulled_indicator("fine", 1),
        make_pulled_indicator("stuck", 1, fiscal_year="2020"),
    ]
    with crashing(retry_queue, step):
        run(*indicators, max_retries=0)
    status_df = run(*indicators, make_pulled_indicator("next", 2), max_retries=0)
    assert collect_sorted_rows(status_df, "outcome", "closed_run", "n_attempts") == [
        ("delivered", 1, 1),
        ("given_up", 1, 1),
    ]
    assert sorted(get_received_values(target)) == [
        "fine",
        "stuck",
    ] and read_sorted_rows(f"{out}/dead_letters", "row_id") == [2]


def test_resending_dead_letter_resets_retry_budget_and_backoff(spark, run, target, out):
    target.down_for = "stuck"
    policy = {"backoff": timedelta(minutes=10), "max_retries": 1}
    run(make_pulled_indicator("stuck", 0), max_retries=0)
    resent_df = retries.resend_dead_letters(
        spark, out, url=URL, **policy, run_time=time_after_noon(minutes=60)
    )
    assert collect_sorted_rows(
        resent_df, "outcome", "n_attempts", "due_at", "closed_run"
    ) == [("open", 2, time_after_noon(minutes=70), None)]
    assert retries.list_dead_letters(spark, out).isEmpty()

    assert collect_sorted_rows(
        run(
            make_pulled_indicator("stuck", 0),
            **policy,
            run_time=time_after_noon(minutes=70),
        ),
        "outcome",
    ) == ["given_up"]
    assert collect_sorted_rows(
        retries.list_dead_letters(spark, out), "closed_run", "n_attempts", "is_outage"
    ) == [(3, 3, True)]
    target.down_for = "\0"
    assert collect_sorted_rows(
        retries.resend_dead_letters(spark, out, url=URL), "outcome", "n_attempts"
    ) == [("delivered", 4)]
    assert read_sorted_rows(f"{out}/dead_letters", "closed_run") == [1, 3]


def test_interrupted_resend_resumes_only_selected_dead_letters_and_preserves_newer_values(
    spark, run, target, out
):
    target.down_for = "stuck"
    indicators = [
        make_pulled_indicator("stuck a", 1, fiscal_year="2020"),
        make_pulled_indicator("stuck b", 1, fiscal_year="2021"),
        make_pulled_indicator("stuck c", 1),
    ]
    run(*indicators, max_retries=0)
    run(*indicators, make_pulled_indicator("newer", 2))
    target.down_for = "\0"
    with crashing(retry_queue, "publish"):
        retries.resend_dead_letters(spark, out, url=URL, period="2020July")
    outcomes = [
        collect_sorted_rows(
            retries.resend_dead_letters(spark, out, url=URL), "row_id", "outcome"
        )
        for _ in range(2)
    ]
    assert outcomes == [
        [(1, "delivered"), (2, "given_up"), (3, "given_up"), (4, "delivered")],
        [(1, "delivered"), (2, "delivered"), (3, "superseded"), (4, "delivered")],
    ]
    assert get_received_values(target)[3:] == ["newer", "stuck a", "stuck b"]


def test_only_target_side_failures_are_outages(spark):
    expected = {
        None: True,
        400: False,
        408: True,
        409: False,
        429: True,
        500: True,
        503: True,
    }
    http_statuses_df = spark.createDataFrame(
        [(status,) for status in expected], "status int"
    )
    assert (
        dict(
            http_statuses_df.select(
                "status", retries.is_outage(http_statuses_df.status)
            ).collect()
        )
        == expected
    )


def test_listing_dead_letters_requires_prior_push(spark, out):
    with pytest.raises(ConfigurationError, match="no value push"):
        retries.list_dead_letters(spark, out)


def test_retry_policy_rejects_negative_backoff():
    with pytest.raises(ConfigurationError):
        RetryPolicy(backoff=timedelta(seconds=-1))


def test_value_push_delivery_does_not_retry_superseded_value(spark, data, out, target):
    data_dir = data(
        indicator_projections=[
            make_pulled_indicator("older", 1),
            make_pulled_indicator("newer", 2),
        ],
        code_mappings=BUDGET_MAPPINGS,
    )
    for target.down_for in ("older", "\0"):
        outcomes_df = delivery.value_push_delivery(spark, data_dir, out, url=URL)
    assert collect_sorted_rows(outcomes_df, "row_id", "outcome") == [
        (1, "superseded"),
        (2, "delivered"),
    ]
    assert get_received_values(target) == ["older", "newer"]


def test_submission_push_does_not_retry_superseded_submission(spark, data, out, target):
    submissions = [submission(1, {"a": "older"}), submission(2, {"a": "newer"})]
    submissions.append(submission(3, {"a": "older"}, period="2024"))
    data_dir = data(
        submissions=submissions, code_mappings=[make_value_mapping("a", "A")]
    )
    for target.down_for in ("older", "\0"):
        outcomes_df = push.submission_push(spark, data_dir, out, url=URL)
    expected = [(1, "superseded", 1), (2, "delivered", 1), (3, "delivered", 2)]
    assert (
        collect_sorted_rows(outcomes_df, "submission_id", "outcome", "n_attempts")
        == expected
    )
