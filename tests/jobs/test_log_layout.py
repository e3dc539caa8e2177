"""Tests that delivery log partitioning and bucketing avoid scans, rewrites and shuffles. Reports are synthetic."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallybridge.errors import ConfigurationError
from tallybridge.plans.submissions import log, purge, retention
from tallybridge.plans.submissions.delivery_log import DeliveryLog, create_log
from tallybridge.sources.tables import read_table
from tallybridge.storage import dated_tables
from tallybridge.storage.dated_tables import UNDATED, DatePartitionedTable
from tallybridge.storage.folders import Folder
from tallybridge.storage.tables import Table
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crashing
from tests.support.plans import (
    LARGE_TABLE_CONF,
    explain_plan,
    session_settings,
    count_shuffled_rows,
)
from tests.support.rows import make_event, time_after_noon, submission
from tests.support.tables import NOON, read_sorted_rows

DAYS = [date(2025, 3, day) for day in (10, 11, 12, 13)]


@pytest.fixture
def four_days(spark, data, out):
    """Create a log with four daily partitions of three submissions each.

    Two of every three submissions get a result at least a week later. One extra ID has only orphaned events.
    """
    submissions = [
        submission(n, received_at=time_after_noon(days=n // 3, hours=n % 3))
        for n in range(12)
    ]
    events = [
        make_event(n, n, "queued", "queued", event_at=request["received_at"])
        for n, request in enumerate(submissions)
    ]
    events += [
        make_event(20 + n, n, status="SUCCESS", event_at=time_after_noon(days=7 + n))
        for n in range(12)
        if n % 3
    ]
    events += [make_event(40, 99, minutes=1), make_event(41, 99, minutes=3 * 1440)]
    create_log(spark, out, period="day", n_buckets=2)
    delivery_log = DeliveryLog(Folder(spark, out))
    delivery_log.start_from(data(submissions=submissions, submission_events=events))
    return delivery_log


def list_partition_folders(table, day):
    return [
        Path(table.folder.path, f"version={version}", f"filed_on={day}")
        for version in table.live_parts()[day]
    ]


def test_purge_drops_expired_partitions_and_reclaims_only_cutoff_partition(
    spark, out, four_days
):
    tables = four_days.request_table, four_days.event_table
    partitions_before = [table.live_parts() for table in tables]
    cutoff = time_after_noon(days=1, minutes=30)
    purge.purge_log(spark, out, out, cutoff=cutoff)
    for table, partitions in zip(tables, partitions_before):
        assert table.live_parts() == {
            day: versions for day, versions in partitions.items() if day != DAYS[0]
        }
    [tombstone_path] = Path(out, "submissions", "deletions").glob("*-added")
    assert read_sorted_rows(tombstone_path, "marked_key") == [3]
    retained_rows = [collect_sorted_rows(table.read()) for table in tables]

    assert set(
        collect_sorted_rows(
            purge.purge_log(spark, out, out, cutoff=cutoff, reclaim=True), "n_deleted"
        )
    ) == {0}
    partitions_after = [table.live_parts() for table in tables]
    rewritten_days = [
        {day for day in new if new[day] != old[day]}
        for old, new in zip(partitions_before, partitions_after)
    ]
    assert rewritten_days == [{DAYS[1]}, {DAYS[1], UNDATED}]
    assert [collect_sorted_rows(table.read()) for table in tables] == retained_rows
    assert [
        read_sorted_rows(folder, "submission_id")
        for folder in list_partition_folders(tables[0], DAYS[1])
    ] == [[4, 5]]
    assert "Join" not in explain_plan(tables[1].read())
    assert collect_sorted_rows(
        log.search_log(spark, out, from_date=DAYS[3]), "submission_id"
    ) == [9, 10, 11, 99]


def test_retention_advances_daily_and_is_idempotent(spark, out, four_days):
    def run_retention(day):
        report_df = retention.log_retention(
            spark,
            out,
            out,
            keep_days=30,
            run_time=time_after_noon(days=day, minutes=30),
        )
        return collect_sorted_rows(
            report_df.filter("table_name = 'submissions'"),
            "filed_on",
            "action",
            "n_deleted",
            "n_kept",
        )

    untouched_partitions = [(day, "untouched", 0, 3) for day in DAYS[2:]]
    assert run_retention(31) == [
        (DAYS[0], "dropped", 3, 0),
        (DAYS[1], "rewritten", 1, 2),
        *untouched_partitions,
    ]
    assert run_retention(31) == [(DAYS[1], "untouched", 0, 2), *untouched_partitions]
    assert run_retention(32) == [
        (DAYS[1], "dropped", 2, 0),
        (DAYS[2], "rewritten", 1, 2),
        untouched_partitions[1],
    ]

    tables = four_days.request_table, four_days.event_table
    dead_folders = retention.list_dead_folders(spark, out).collect()
    live_folders = [
        folder
        for table in tables
        for day in table.live_parts()
        for folder in list_partition_folders(table, day)
    ]
    assert sorted([*live_folders, *(Path(row.path) for row in dead_folders)]) == sorted(
        Path(out).glob("*/version=*/filed_on=*")
    )
    assert {
        key
        for folder in live_folders
        for key in read_sorted_rows(folder, "submission_id")
    } == {7, 8, 9, 10, 11, 99}
    assert all(row.n_bytes > 0 for row in dead_folders)

    retained_rows = [collect_sorted_rows(table.read()) for table in tables]
    for path in (
        path for row in dead_folders for path in Path(row.path).glob("*.parquet")
    ):
        # Deliberately corrupt the file so that reading it would fail.
        path.write_text("not Parquet")
    assert [
        collect_sorted_rows(table.read(bucketed=True)) for table in tables
    ] == retained_rows


def test_uncommitted_write_is_reclaimable_only_after_later_commit(spark, out):
    table = DatePartitionedTable(
        Folder(spark, out), "key bigint, at timestamp_ntz", "key", "at"
    )
    df = spark.createDataFrame([(1, NOON)], table.schema)
    table.layout("day", 1)
    with crashing(Folder, "touch"):
        table.append(df, col("at"))
    assert table.dead_parts() == []
    table.append(df, col("at"))
    [(day, folder)] = table.dead_parts()
    assert day == NOON.date() and "version=00000001-" in folder.path


def test_retention_rejects_negative_period_and_missing_log(spark, empty, out):
    with pytest.raises(ConfigurationError):
        retention.log_retention(spark, empty, out, keep_days=-1)
    with pytest.raises(ConfigurationError):
        retention.list_dead_folders(spark, out)


def test_date_range_search_prunes_partitions_and_includes_later_events(
    spark, out, four_days
):
    for day in (DAYS[0], DAYS[3]):
        for path in list_partition_folders(four_days.event_table, day)[0].glob(
            "*.parquet"
        ):
            # Deliberately corrupt the file so that reading it would fail.
            path.write_text("not Parquet")
    result_df = log.search_log(spark, out, from_date=DAYS[1], to_date=DAYS[2])
    assert collect_sorted_rows(result_df, "submission_id", "status") == [
        (3, "queued"),
        (4, "SUCCESS"),
        (5, "SUCCESS"),
    ]
    assert re.search(
        r"PartitionFilters: \[.*filed_on#\d+ >= 2025-03-11", explain_plan(result_df)
    )


def test_open_tasks_join_requests_without_shuffling_log(spark, out, four_days):
    with session_settings(spark, LARGE_TABLE_CONF):
        pending_df = four_days.requests().join(four_days.open_tasks(), "submission_id")
        plan = explain_plan(pending_df)
        assert "Exchange" not in plan and plan.count("Bucketed: true") == 2
        assert collect_sorted_rows(pending_df, "submission_id", "send_no") == [
            (0, 1),
            (3, 1),
            (6, 1),
            (9, 1),
        ]

        purge.delete_submission(spark, out, out, submission_id=3)
        tasks_df = four_days.open_tasks()
        assert (
            collect_sorted_rows(tasks_df, "submission_id") == [0, 6, 9]
            and count_shuffled_rows(tasks_df) == 1
        )
        assert collect_sorted_rows(pending_df, "submission_id") == [0, 3, 6, 9]


def test_log_search_matches_source_table_search(spark, rough, out):
    DeliveryLog(Folder(spark, out)).start_from(rough)
    options = {
        "from_date": date(2025, 2, 10),
        "to_date": date(2025, 5, 1),
        "page_size": 1000,
    }
    assert (
        collect_sorted_rows(log.search_log(spark, out, **options))
        == collect_sorted_rows(log.search_log(spark, rough, **options))
        != []
    )


def test_appends_are_atomic_and_compacted_at_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dated_tables, "MAX_PENDING_UPSERTS", 2)
    table = DatePartitionedTable(
        Folder(spark, f"{tmp_path}/it's a, log"),
        "key bigint, at timestamp_ntz",
        "key",
        "at",
    )

    def append(*rows):
        table.append(spark.createDataFrame(rows, table.schema), col("at"))

    append((1, NOON), (2, time_after_noon(days=40)))
    with crashing(Folder, "touch"):
        append((0, NOON))
    append((3, NOON))
    assert collect_sorted_rows(table.read(bucketed=True), "key") == [1, 2, 3]
    append((4, NOON))
    assert list(map(len, table.live_parts().values())) == [1, 1]
    assert (
        collect_sorted_rows(table.read(bucketed=True), "key")
        == collect_sorted_rows(table.read(), "key")
        == [1, 2, 3, 4]
    )


def test_log_layout_is_immutable_and_rejects_incompatible_table(
    spark, empty, out, tmp_path
):
    for period in ("week", "day"):
        assert set(
            collect_sorted_rows(
                create_log(spark, out, period=period, n_buckets=3),
                "period",
                "n_buckets",
            )
        ) == {("week", 3)}
    Table(Folder(spark, str(tmp_path)) / "submissions").replace(
        read_table(spark, empty, "submissions")
    )
    for folder, n_buckets in ((tmp_path, 1), (tmp_path / "new", 0)):
        with pytest.raises(ConfigurationError):
            create_log(spark, str(folder), n_buckets=n_buckets)
