"""Tests for the command-line interface."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tallybridge import cli
from tallybridge.plans.budget.indicators import IndicatorCombos
from tests.support.rows import BUDGET_MAPPINGS, make_budget_line
from tests.support.tables import read_json_lines, read_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


@pytest.mark.parametrize(
    ("command", "option", "value"),
    [
        ("purge-log --cutoff 2025-03-01T03:00+03:00", "cutoff", datetime(2025, 3, 1)),
        ("search-log --from-date 2025-02-01", "from_date", date(2025, 2, 1)),
        ("search-accounts --no-admin", "admin", False),
        ("search-accounts", "admin", None),
        ("index-snapshots --lifetime 3600", "lifetime", timedelta(hours=1)),
        ("replay-changes --ids 4 5", "ids", [4, 5]),
        (
            "search-mappings --filters what=de code=a=b",
            "filters",
            {"what": "de", "code": "a=b"},
        ),
        (
            "indicator-sync --combos target_option=T",
            "combos",
            IndicatorCombos(target_option="T"),
        ),
        ("submission-value-sets --scheme uid", "scheme", "uid"),
    ],
)
def test_options_are_parsed_to_expected_types(command, option, value):
    assert (
        getattr(
            cli.build_parser().parse_args([*command.split(), "--data-dir", "data"]),
            option,
        )
        == value
    )


@pytest.mark.parametrize(
    "command",
    [
        "purge-log",
        "purge-log --cutoff soon",
        "indicator-sync --combos x=1",
        "submission-push --scheme name",
    ],
)
def test_rejects_missing_or_invalid_options(command):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([*command.split(), "--data-dir", "data"])


def test_data_dir_accepts_multiple_paths_without_splitting_on_commas():
    assert cli.build_parser().parse_args(
        ["search-log", "--data-dir", "a,b", "c"]
    ).data_dir.paths == ("a,b", "c")


def test_run_time_defaults_to_current_utc_time():
    run_time = (
        cli.build_parser().parse_args(["schedules-due", "--data-dir", "data"]).run_time
    )
    assert abs(datetime.now(UTC) - run_time.replace(tzinfo=UTC)) < timedelta(minutes=1)


def test_runs_job_end_to_end(data, out):
    data_dir = data(
        budget_outturns=[make_budget_line(q1_release=5.0, approved_budget=9.0)],
        code_mappings=BUDGET_MAPPINGS,
    )
    path_args = [
        "--data-dir",
        data_dir,
        "--output-dir",
        out,
        "--result-dir",
        f"{out}/result",
    ]
    assert cli.main(["outturn-sync", *path_args, "--combos", "release=Mine"]) == 0
    assert read_sorted_rows(f"{out}/result", "value", "option_combo") == [
        ("5", "Mine"),
        ("9", "abgX6hsxvaT"),
    ]
    assert len(read_json_lines(f"{out}/outbox")) == 1


def test_writes_result_as_json_lines(data, out):
    path_args = [
        "--data-dir",
        data(relay_servers=[{"name": "hub"}]),
        "--result-dir",
        out,
    ]
    cli.main(
        ["list-servers", *path_args, "--fields", "name", "--result-format", "json"]
    )
    assert [(row["name"], row["total"]) for row in read_json_lines(out)] == [("hub", 1)]


def test_rejected_job_prints_reason_to_stderr(empty, capsys):
    assert cli.main(["clear-requests", "--data-dir", empty]) == 2
    assert "name a batch or a district" in capsys.readouterr().err
