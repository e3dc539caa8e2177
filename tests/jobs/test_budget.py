"""Tests for the budget sync jobs, snapshot scans and change feed."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from tallybridge.errors import ConfigurationError
from tallybridge.plans.budget import delivery, indicators, outturns, scans, value_store
from tallybridge.plans.budget.indicators import IndicatorCombos
from tallybridge.plans.feeds import cache, changes
from tallybridge.storage.folders import Folder, stage
from tallybridge.storage.tables import list_live_versions
from tests.support.compare import collect_sorted_rows
from tests.support.plans import count_shuffled_rows
from tests.support.rows import (
    BUDGET_MAPPINGS,
    make_budget_line,
    make_indicator,
    make_landed_file,
    time_after_noon,
)
from tests.support.tables import NOON, read_json_lines, read_sorted_rows


def make_full_budget_line(start):
    """Build a budget line with nine consecutive amounts beginning at `start`."""
    return make_budget_line(
        **{amount.column: start + n for n, amount in enumerate(outturns.AMOUNT_COLUMNS)}
    )


def test_outturn_sync_posts_each_batch_once_and_quarantines_invalid_lines(
    spark, data, out, table
):
    lines = [
        make_full_budget_line(2.5),
        make_budget_line(vote_code="v1"),
        make_budget_line(item_code=None),
        make_budget_line(fiscal_year="FY24"),
    ]
    for input_lines in (lines, lines + [make_budget_line(q3_release=-0.4)]):
        outturns.outturn_sync(
            spark, data(budget_outturns=input_lines, code_mappings=BUDGET_MAPPINGS), out
        )
    outbox_records = sorted(
        read_json_lines(f"{out}/outbox"),
        key=lambda line: (line["row_id"], line["batch_no"]),
    )
    values = [
        [value["value"] for value in line["payload"]["dataValues"]]
        for line in outbox_records
    ]
    assert values == [["2", "4", "4", "6", "6"], ["8", "8", "10", "10"], ["0"]]
    cell = {
        "dataElement": "Element0001",
        "attributeOptionCombo": "FcZgA2sys1F",
        "period": "2025Q1",
    }
    assert outbox_records[2]["payload"] == {
        "dataValues": [{**cell, "orgUnit": "Ministry001", "value": "0"}]
    }
    expected_reasons = [
        (2, "unmapped_vote"),
        (3, "unmapped_element"),
        (4, "bad_fiscal_year"),
    ]
    assert (
        collect_sorted_rows(table("quarantine"), "row_id", "reason") == expected_reasons
    )


def test_outturn_sync_applies_filters_and_combo_options(spark, data):
    amounts = {"q1_expenditure": 1.0, "q1_release": 2.0, "approved_budget": 3.0}
    lines = [
        make_budget_line(**amounts),
        make_budget_line(**amounts, vote_code="V2"),
        make_budget_line(**amounts, fiscal_year="2023"),
    ]
    data_dir = data(
        budget_outturns=lines,
        code_mappings=[{**m, "instance_name": "trial"} for m in BUDGET_MAPPINGS],
    )
    options = {
        "fiscal_year": "2024-2025",
        "vote": "V1",
        "instance": "trial",
        "default_combo": "D",
    }
    values_df = outturns.outturn_sync(
        spark, data_dir, **options, combos={"release": "R", "approved": ""}
    )
    assert collect_sorted_rows(values_df, "row_id", "value", "option_combo") == [
        (1, "1", "D"),
        (1, "2", "R"),
        (1, "3", "D"),
    ]


@pytest.mark.parametrize("batch_size", [1, 4])
def test_bulk_payloads_contain_all_values_in_order(spark, data, out, batch_size):
    lines = [make_full_budget_line(start) for start in (1.0, 10.0, 19.0)]
    data_dir = data(
        budget_outturns=[*lines, make_budget_line()], code_mappings=BUDGET_MAPPINGS
    )
    batches_df = outturns.outturn_batch_payloads(
        spark, data_dir, out, batch_size=batch_size
    )
    [version] = list_live_versions(Folder(spark, out) / "bulk_outbox")
    payloads = [
        line["payload"]
        for line in sorted(
            read_json_lines(version.path), key=lambda line: line["batch_no"]
        )
    ]
    assert payloads == [
        json.loads(payload)
        for _, payload in collect_sorted_rows(batches_df, "batch_no", "payload")
    ]
    values = [
        [int(value["value"]) for value in payload["dataValues"]] for payload in payloads
    ]
    assert values == [
        list(range(start, min(start + batch_size, 28)))
        for start in range(1, 28, batch_size)
    ]


def test_merge_pull_is_order_independent_and_idempotent(spark, rough, out):
    lines_df = outturns.read_reporting_lines(spark, rough)
    for pull_df in (
        lines_df.filter("row_id > 300"),
        lines_df.filter("row_id <= 300"),
        lines_df.filter("row_id < 400"),
    ):
        store_df = value_store.merge_pull(pull_df, Folder(spark, out))
    assert collect_sorted_rows(store_df) == collect_sorted_rows(
        value_store.get_latest_cells(lines_df)
    )


def test_merge_shuffles_lines_before_exploding_values(spark, data):
    data_dir = data(
        budget_outturns=[make_full_budget_line(10.0 * n + 1) for n in range(20)],
        code_mappings=BUDGET_MAPPINGS,
    )
    lines_df = stage(outturns.read_reporting_lines(spark, data_dir))
    assert count_shuffled_rows(value_store.get_latest_cells(lines_df)) == 20


def test_skewed_scope_is_preaggregated_before_shuffle(spark, data, monkeypatch):
    monkeypatch.setattr(value_store, "MAX_SCOPE_LINES", 10)
    data_dir = data(
        budget_outturns=[make_budget_line(q1_release=5.0)] * 200,
        code_mappings=BUDGET_MAPPINGS,
    )
    cells_df = value_store.get_latest_cells(
        stage(outturns.read_reporting_lines(spark, data_dir))
    )
    assert count_shuffled_rows(cells_df) <= 2 and collect_sorted_rows(
        cells_df, "row_id", "n_writes", "n_distinct_values"
    ) == [(200, 200, 1)]


@pytest.mark.parametrize("max_scope_lines", [0, 2, 100])
def test_edge_case_lines_produce_same_cells_at_any_skew_threshold(
    spark, data, monkeypatch, max_scope_lines
):
    monkeypatch.setattr(value_store, "MAX_SCOPE_LINES", max_scope_lines)
    rows = [
        make_budget_line(row_id=1, q1_release=7.0, pulled_at=time_after_noon(hours=1)),
        *[make_budget_line(row_id=2, q1_release=5.0, fiscal_year="2024")] * 2,
        make_budget_line(row_id=3, q1_release=0.0, pulled_at=time_after_noon(hours=2)),
        make_budget_line(row_id=4, q1_release=1.0, vote_code=None),
        make_budget_line(row_id=5, q1_release=2.0, vote_code="V2"),
    ]
    lines_df = outturns.read_reporting_lines(
        spark, data(budget_outturns=rows, code_mappings=BUDGET_MAPPINGS)
    )
    cells_df = value_store.get_latest_cells(lines_df.replace("", None, "org_unit"))
    assert collect_sorted_rows(
        cells_df, "org_unit", "value", "row_id", "n_writes", "n_distinct_values"
    ) == [
        (None, "2", 5, 1, 1),
        ("Ministry001", "7", 1, 3, 2),
    ]


def test_indicator_sync_posts_batches_once_and_quarantines_unmapped_rows(
    spark, data, out, table
):
    valid_row = make_indicator(
        q1_actual_target="4", q1_reason="rain", q2_reason="alone", target_y1="9"
    )
    rows = [
        valid_row,
        make_indicator(vote_code=""),
        {**valid_row, "fiscal_year": "2020"},
    ]
    data_dir = data(indicator_projections=rows, code_mappings=BUDGET_MAPPINGS)
    for _ in range(2):
        combos = IndicatorCombos(target_option="T")
        indicators.indicator_sync(
            spark, data_dir, out, fiscal_year="2024-2025", combos=combos, batch_size=2
        )
    outbox_records = sorted(
        read_json_lines(f"{out}/outbox"), key=lambda line: line["batch_no"]
    )
    batches = [line["payload"]["dataValues"] for line in outbox_records]
    actual = [
        [(value.get("comment"), value.get("value"), value["period"]) for value in batch]
        for batch in batches
    ]
    assert actual == [
        [("rain", None, "2024Q3"), (None, "4", "2024Q3")],
        [(None, "9", "2024July")],
    ]
    assert batches[1][0]["categoryOption"] == "T"
    assert collect_sorted_rows(table("quarantine"), "row_id", "reason") == [
        (2, "unmapped_vote")
    ]


@pytest.mark.parametrize(
    "job", [indicators.indicator_sync, delivery.indicator_send_params]
)
def test_conflicting_codes_fail_sync_before_writing(spark, data, out, job):
    unused_conflicting_mappings = [
        {"what": "de", "code": "X"},
        {"what": "de", "code": "\xa0x", "instance_name": "trial"},
    ]
    data_dir = data(
        indicator_projections=[make_indicator(target_y1="1")],
        code_mappings=BUDGET_MAPPINGS + unused_conflicting_mappings,
    )
    with pytest.raises(ConfigurationError, match="'x'"):
        job(spark, data_dir, out)
    assert not Path(out).exists()


def test_parameter_sets_omit_missing_fields(spark, data, out):
    reason = 'a "wet"\\\nseason\x01 水'
    rows = [make_indicator(q1_actual_target="4", q1_reason=reason)]
    data_dir = data(indicator_projections=rows, code_mappings=BUDGET_MAPPINGS)
    delivery.indicator_send_params(spark, data_dir, out)
    comment_params, value_params = (
        line["payload"]
        for line in sorted(
            read_json_lines(f"{out}/param_sets"), key=lambda line: line["seq"]
        )
    )
    assert json.loads(comment_params.pop("comment")) == {
        "explanation": reason,
        "attachment": [],
    }
    assert value_params.pop("value") == "4"
    assert (
        list(comment_params)
        == list(value_params)
        == ["de", "pe", "ou", "co", "cc", "cp"]
    )


def test_values_without_category_combo_are_rejected(spark, data, out):
    data_dir = data(
        indicator_projections=[make_indicator(target_y1="1")],
        code_mappings=BUDGET_MAPPINGS,
    )
    assert delivery.indicator_send_params(
        spark, data_dir, out, combos=IndicatorCombos(category_combo="")
    ).isEmpty()
    assert read_sorted_rows(f"{out}/rejected_params", "row_id") == [1]


def test_delivery_rerun_retries_only_failed_values(spark, data, out):
    rows = [
        make_indicator(target_y1="1"),
        make_indicator(target_y1="2", vote_code="V2"),
    ]
    fixed_mappings = [
        {**mapping, "dest_orgunit": "Ministry002"} for mapping in BUDGET_MAPPINGS
    ]
    first_run_df = delivery.value_push_delivery(
        spark, data(indicator_projections=rows, code_mappings=BUDGET_MAPPINGS), out
    )
    second_run_df = delivery.value_push_delivery(
        spark, data(indicator_projections=rows, code_mappings=fixed_mappings), out
    )
    assert collect_sorted_rows(first_run_df) == [
        (1, 1, "delivered", 1, None),
        (2, 1, "failed", 1, "missing parameter: ou"),
    ]
    assert collect_sorted_rows(second_run_df) == [
        (1, 1, "delivered", 1, None),
        (2, 1, "delivered", 2, None),
    ]
    received = sorted(
        (params["value"], params["ou"])
        for params in read_json_lines(f"{out}/pushed_values")
    )
    assert received == [("1", "Ministry001"), ("2", "Ministry002")]


def test_restore_order_resends_newer_cell_values_after_late_arrival(spark, data, out):
    pulls = [
        make_indicator(target_y1=str(hour), pulled_at=time_after_noon(hours=hour))
        for hour in (1, 3, 2)
    ]
    for input_rows in (pulls[:2], pulls, pulls):
        data_dir = data(indicator_projections=input_rows, code_mappings=BUDGET_MAPPINGS)
        outcomes_df = delivery.value_push_delivery(
            spark, data_dir, out, restore_order=True
        )
    assert collect_sorted_rows(outcomes_df, "row_id", "n_attempts") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert [
        row_id
        for _, row_id in read_sorted_rows(f"{out}/value_attempts", "run_ns", "row_id")
    ] == [1, 2, 3, 2]


@pytest.mark.parametrize(
    ("job", "operation"),
    [
        (scans.outturn_snapshot_scan, "localOutturns"),
        (scans.indicator_snapshot_scan, "indicatorProjections"),
        (scans.outcome_snapshot_scan, "outcomeProjections"),
    ],
)
def test_malformed_snapshots_are_quarantined_with_full_content(
    spark, data, out, job, operation
):
    # The truncated file and the error response are synthetic.
    contents = [
        {"data": {operation: None}, operation: [{}]},
        '{"data":',
        '{"errors":[]}',
        {operation: []},
    ]
    files = [
        make_landed_file("snapshot", content, operation=operation)
        for content in contents
    ]
    assert collect_sorted_rows(
        job(spark, data(landed_files=files), out), "file_id"
    ) == [1]
    quarantined_rows = read_sorted_rows(f"{out}/quarantine", "content", "reason")
    assert quarantined_rows == [
        (contents[1], "not_json"),
        (contents[2], "no_record_list"),
    ]


def test_outturn_scan_filters_by_fiscal_year_and_vote(spark, data, out, table):
    records = [
        {"Fiscal_Year": year, "Vote_Code": vote}
        for year in ("2023", "2024")
        for vote in ("V1", "V2")
    ]
    data_dir = data(
        landed_files=[
            make_landed_file(
                "snapshot", {"centralOutturns": records}, operation="centralOutturns"
            )
        ]
    )
    scans.outturn_snapshot_scan(spark, data_dir, out, fiscal_year="2024", vote="V1")
    assert collect_sorted_rows(table("outturn_records"), "record_no") == [3]


def test_writes_vote_and_budget_output_code_lists(spark, data, out, table):
    code_lists = {
        "votes": [{"Vote_Code": "V1", "Vote_Name": "Water"}],
        "budgetOutputs": [{"Budget_Output_Code": "B1"}],
    }
    files = [
        make_landed_file("snapshot", code_lists, operation=operation)
        for operation in code_lists
    ]
    scans.budget_code_lists(
        spark, data(landed_files=files, budget_outturns=[make_budget_line()]), out
    )
    assert collect_sorted_rows(table("votes")) == [("V1", "Water", 1, 1)]
    assert collect_sorted_rows(table("budget_outputs")) == [("B1", None, 1, 0)]


@pytest.mark.parametrize(
    ("seconds", "state"), [(59, "stale"), (60, "fresh"), (0, "fresh"), (-1, "fresh")]
)
def test_snapshot_ttl(spark, data, seconds, state):
    data_dir = data(
        landed_files=[make_landed_file("snapshot", {"votes": []}, operation="votes")]
    )
    index_df = cache.index_snapshots(
        spark,
        data_dir,
        lifetime=timedelta(seconds=seconds),
        run_time=time_after_noon(minutes=1),
    )
    assert collect_sorted_rows(index_df, "state") == [state]


def test_pagination_resumes_from_cursor_with_tied_timestamps(spark, data, out, table):
    data_dir = data(
        events=[
            {"ts": time_after_noon(minutes=minute)} for minute in (1, 0, 0, 0, 2, 9)
        ]
    )
    options = {"since": NOON, "until": time_after_noon(minutes=2), "page_size": 2}
    first_page = (
        changes.page_changes(spark, data_dir, **options).filter("page_no = 1").first()
    )
    changes.page_changes(
        spark,
        data_dir,
        out,
        **options,
        after_ts=first_page.end_ts,
        after_id=first_page.end_id,
    )
    assert collect_sorted_rows(
        table("paged_changes"), "page_no", "item_no", "event_id"
    ) == [(1, 1, 4), (1, 2, 1), (2, 3, 5)]
    assert collect_sorted_rows(
        changes.replay_changes(spark, data_dir, ids=[6, 2, 99]), "event_id"
    ) == [2, 6]
