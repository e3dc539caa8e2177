"""Tests for the report of lines currently skipped by the sync jobs. Codes and mapping sheets are synthetic."""

from tallybridge.plans.budget import outturns, resync
from tests.support.compare import collect_sorted_rows
from tests.support.rows import (
    BUDGET_MAPPINGS,
    make_budget_line,
    make_indicator,
    make_landed_file,
)
from tests.support.tables import read_json_lines, read_sorted_rows

HEADER = (
    "code,what,instance_name,source_name,dataelement,source_orgunit,destination_orgunit"
)
LINES = [
    make_budget_line(q1_release=1.0, item_code="I2"),
    make_budget_line(q1_release=1.0, vote_code="V3", item_code=None),
]


def make_mapping_sheet(*rows):
    return make_landed_file("mapping_sheet", "\n".join([HEADER, *rows]))


def test_synced_lines_are_removed_from_skipped_list_and_resync_is_idempotent(
    spark, data, tmp_path
):
    out = str(tmp_path / "o,2")
    data_dir = data(
        budget_outturns=LINES,
        indicator_projections=[
            make_indicator(indicator_code="i2"),
            make_indicator(vote_code="V3", fiscal_year="FY24"),
        ],
        code_mappings=BUDGET_MAPPINGS,
        landed_files=[
            make_mapping_sheet(
                "I2,de,plan,budget,Element0002", "V3,ou,plan,budget,,V3,Ministry003"
            )
        ],
    )
    assert collect_sorted_rows(resync.skipped_lines_current(spark, data_dir, out)) == [
        ("indicator", 2, 2, "bad_fiscal_year", "FY24", "unmapped_vote"),
        ("outturn", 2, 2, "unmapped_element", None, "unmapped_vote"),
    ]
    rerun_rows = collect_sorted_rows(
        resync.sync_feeds(spark, data_dir, out), "row_id", "run_no", "first_reason"
    )
    assert rerun_rows == [(2, 3, "unmapped_vote")] * 2
    assert [line["row_id"] for line in read_json_lines(f"{out}/outturns/outbox")] == [1]


def test_run_aborted_by_conflicting_codes_is_reported_and_preserves_skipped_list(
    spark, data, out
):
    feeds = {
        "budget_outturns": LINES[:1],
        "indicator_projections": [make_indicator(indicator_code="i2")],
    }
    resync.sync_feeds(spark, data(**feeds, code_mappings=BUDGET_MAPPINGS), out)
    conflicting_mappings = [
        *BUDGET_MAPPINGS,
        {"what": "de", "code": "I2"},
        {"what": "de", "code": "i2"},
    ]
    skipped_df = resync.sync_feeds(
        spark, data(**feeds, code_mappings=conflicting_mappings), out
    )
    assert collect_sorted_rows(skipped_df, "feed", "run_no", "code") == [
        ("indicator", 1, "i2")
    ]
    [(feed, run_no, problem)] = read_sorted_rows(
        f"{out}/stopped_runs", "feed", "run_no", "problem"
    )
    assert (feed, run_no) == ("indicator", 2) and "'i2'" in problem


def test_filtered_sync_keeps_other_lines_quarantined(spark, data, out, table):
    outturns.outturn_sync(
        spark, data(budget_outturns=LINES, code_mappings=BUDGET_MAPPINGS), out
    )
    updated_mappings = [*BUDGET_MAPPINGS, {"what": "de", "code": "I2"}]
    outturns.outturn_sync(
        spark,
        data(budget_outturns=LINES, code_mappings=updated_mappings),
        out,
        vote="V1",
    )
    assert collect_sorted_rows(
        table("quarantine"), "row_id", "run_no", "vote_code"
    ) == [(2, 1, "V3")]
