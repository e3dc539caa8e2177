"""Tests for reading the input tables."""

import pytest

from tallybridge.sources.streams import REPLAY_BATCHES, read_stream, create_replay_inbox
from tallybridge.sources.tables import DataFolders, read_table
from tallybridge.storage.folders import Folder
from tallybridge.storage.tables import Table
from tallybridge.streaming.runner import run_stream
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import session_settings
from tests.support.tables import SAMPLE_TABLES


@pytest.mark.parametrize("name", SAMPLE_TABLES)
def test_declared_column_types_match_parquet_schema(spark, sample, name):
    assert set(read_table(spark, sample, name).dtypes) <= set(
        spark.read.parquet(f"{sample}/{name}.parquet").dtypes
    )


def test_read_table_prefers_published_tables_and_earlier_folders(spark, data, out):
    first_dir = data(events=[{"event_id": 1}])
    second_dir = data(events=[{"event_id": 2}])
    folders = DataFolders(f"{out},{second_dir}", DataFolders(first_dir, second_dir))
    assert collect_sorted_rows(read_table(spark, folders, "events"), "event_id") == [1]
    Table(Folder(spark, first_dir) / "events").replace(
        read_table(spark, second_dir, "events").selectExpr("0 AS own", "*")
    )
    assert collect_sorted_rows(read_table(spark, first_dir, "events")) == [
        (2, None, None)
    ]


def test_replay_delivers_all_rows_across_micro_batches(spark, sample, out):
    batches = []
    inbox, files_per_batch = create_replay_inbox(spark, sample, "submissions")
    stream_df = read_stream(spark, inbox, "submissions", files_per_batch)
    run_stream(
        stream_df,
        lambda batch_df: batches.append(batch_df.collect()),
        Folder(spark, out),
    )
    assert len(batches) == REPLAY_BATCHES
    assert_same_rows(
        sum(batches, []), read_table(spark, sample, "submissions").collect()
    )


def test_warns_when_skew_join_is_disabled(spark, sample):
    with session_settings(
        spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ), pytest.warns(match="hot join keys"):
        read_table(spark, sample, "submissions")
