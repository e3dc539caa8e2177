"""Tests for looking up a small set of keys in a large stored key set."""

import re
from pathlib import Path

import duckdb
import pytest

from tallybridge.operators import membership
from tallybridge.operators.membership import build_key_prefilter, filter_new_rows
from tallybridge.plans.submissions import intake
from tallybridge.storage.dated_tables import DatePartitionedTable
from tallybridge.storage.folders import Folder
from tallybridge.storage.outboxes import post_payloads, filter_not_in_outbox
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crashing
from tests.support.plans import (
    LARGE_TABLE_CONF,
    explain_plan,
    session_settings,
    count_shuffled_rows,
)
from tests.support.rows import submission
from tests.support.tables import read_sorted_rows

N_STORED = 300_000


@pytest.fixture(scope="module")
def outbox(spark, tmp_path_factory):
    folder = Folder(spark, str(tmp_path_factory.mktemp("posted") / "outbox"))
    post_payloads(
        spark.range(0, 2 * N_STORED, 2).selectExpr("id", "'{}' AS payload"),
        folder,
        ["id"],
    )
    return folder


@pytest.mark.parametrize("step", [301, 30_001], ids=["filtered", "listed"])
def test_small_rerun_with_sparse_ids_shuffles_only_candidate_keys(spark, outbox, step):
    ids = range(0, 2 * N_STORED, step)
    with session_settings(spark, LARGE_TABLE_CONF):
        new_df = filter_not_in_outbox(
            spark.range(0, 2 * N_STORED, step), outbox, ["id"]
        )
        assert collect_sorted_rows(new_df, "id") == list(ids[1::2])
        assert (
            len(ids) < count_shuffled_rows(new_df) <= 1.5 * len(ids) + 0.01 * N_STORED
        )


def test_small_id_lookup_is_pushed_down_to_parquet_bloom_filters(spark, outbox):
    assert re.search(
        r"PushedFilters: \[In\(id",
        explain_plan(filter_not_in_outbox(spark.range(7, 9), outbox, ["id"])),
    )
    [first_file, *_] = sorted(Path(f"{outbox.path}_keys").glob("*/*.parquet"))
    probe_sql = (
        "SELECT bool_and(bloom_filter_excludes) FROM parquet_bloom_probe(?, 'id', ?)"
    )
    assert [
        duckdb.execute(probe_sql, [str(first_file), key]).fetchone()[0]
        for key in (7, 8)
    ] == [True, False]


@pytest.mark.parametrize("max_filtered", [0, 100])
@pytest.mark.parametrize("keys", [["a", "b"], ["b", "a"]])
def test_matches_null_and_string_keys_with_and_without_prefilter(
    spark, monkeypatch, keys, max_filtered
):
    monkeypatch.setattr(membership, "MAX_FILTERED_KEYS", max_filtered)
    existing_rows = [(1, "x"), (None, "x"), (2, None), (None, None)]
    new_rows = [(None, "y"), (1, None), (2, "x")]
    incoming_df, existing_df = (
        spark.createDataFrame(rows, "a int, b string")
        for rows in (existing_rows + new_rows, existing_rows)
    )
    assert (
        collect_sorted_rows(filter_new_rows(incoming_df, existing_df, keys)) == new_rows
    )
    assert existing_df.filter(build_key_prefilter(incoming_df.limit(0), keys)).isEmpty()


@pytest.mark.parametrize(
    ("owner", "name"), [(DatePartitionedTable, "append"), (intake, "appending")]
)
def test_intake_recovers_from_crash_and_does_not_reparse_logged_bodies(
    spark, data, out, table, owner, name
):
    submitted = [submission(1), {"submission_id": 2}]
    with crashing(owner, name, on_call=2):
        intake.submission_intake(spark, data(submissions=submitted), out)
    first_result = collect_sorted_rows(
        intake.submission_intake(spark, data(submissions=submitted), out)
    )
    # Submissions 1 and 2 would swap statuses if their bodies were parsed again.
    resubmitted = [{"submission_id": 1}, submission(2), submission(3)]
    assert (
        collect_sorted_rows(
            intake.submission_intake(spark, data(submissions=resubmitted), out)
        )[:2]
        == first_result
    )
    logged_ids = [
        collect_sorted_rows(table(name), "submission_id")
        for name in ("submissions", "submission_events")
    ]
    assert (
        logged_ids
        == [read_sorted_rows(f"{out}/queued", "submission_id")] * 2
        == [[1, 3]] * 2
    )
    assert read_sorted_rows(f"{out}/rejects", "submission_id") == [2]
