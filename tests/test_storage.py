"""Tests for ledgers, outboxes, tables and the shared folder."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallybridge.errors import ConfigurationError
from tallybridge.storage import outboxes, tables
from tallybridge.storage.folders import (
    LOCAL_FOLDER_ENV_VAR,
    Folder,
    checkpoint,
    fresh_folder,
    get_shared_folder,
    stage,
    staging,
)
from tallybridge.storage.ledgers import append_new, build_range_filter
from tallybridge.storage.outboxes import post_payloads, read_payloads
from tallybridge.storage.tables import Table, list_live_versions
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crashing
from tests.support.tables import read_json_lines


@pytest.fixture
def folder(spark, out):
    return Folder(spark, out)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key int, payload string")


def test_ledger_keeps_first_row_per_key(folder, pairs):
    append_new(pairs((1, "a"), (None, "b")), folder, ["key"])
    ledger_df = append_new(
        pairs((1, "again"), (None, "again"), (2, "c")), folder, ["key"]
    )
    assert collect_sorted_rows(ledger_df) == [(None, "b"), (1, "a"), (2, "c")]


def test_append_does_not_commit_leftover_files_from_killed_write(folder, pairs):
    pairs((1, "from the killed run")).write.parquet(
        f"{folder.path}/_temporary/0/task_202501010000_0001_m_000000"
    )
    assert collect_sorted_rows(
        append_new(pairs((1, "from the restart")), folder, ["key"])
    ) == [(1, "from the restart")]


def test_append_with_range_filter_skips_duplicate_keys(folder, pairs):
    append_new(pairs((1, "a"), (5, "b"), (9, "c")), folder, ["key"])
    batch_df = pairs((5, "again"), (7, "d"), (9, "again"))
    assert collect_sorted_rows(
        append_new(
            batch_df, folder, ["key"], within=build_range_filter(batch_df, "key")
        ),
        "payload",
    ) == list("abcd")


def test_outbox_stores_each_payload_once_as_json_line(folder, pairs):
    post_payloads(pairs((1, '{"a":\r\n"x\\n","payload":1}')), folder, ["key"])
    post_payloads(pairs((1, "{}"), (2, "[]")), folder, ["key"])
    lines = sorted(read_json_lines(folder.path), key=lambda line: line["key"])
    assert lines == [
        {"key": 1, "payload": {"a": "x\n", "payload": 1}},
        {"key": 2, "payload": []},
    ]
    stored_payloads = collect_sorted_rows(read_payloads(folder), "key", "payload")
    assert stored_payloads == [
        ('{"key":1}', '{"a":"x\\n","payload":1}'),
        ('{"key":2}', "[]"),
    ]


def test_post_payloads_does_not_read_existing_payloads(folder, pairs, monkeypatch):
    monkeypatch.setattr(outboxes, "MAX_PENDING_UPSERTS", 1)
    for key in (1, 2, 3):
        post_payloads(pairs(*((n, "{}") for n in range(1, key + 1))), folder, ["key"])
        assert read_json_lines(folder.path) == [{"key": key, "payload": {}}]
        for path in Path(folder.path).glob("part-*"):
            path.write_text("")


@pytest.mark.parametrize(
    "crash_at", [1, 2], ids=["before_the_lines", "before_their_keys"]
)
def test_post_payloads_recovers_from_crash(folder, pairs, crash_at):
    post_payloads(pairs((1, "{}")), folder, ["key"])
    with crashing(outboxes, "appending", crash_at):
        post_payloads(pairs((2, "{}")), folder, ["key"])
    for _ in range(2):
        post_payloads(pairs((1, "{}"), (2, "{}"), (3, "{}")), folder, ["key"])
    assert sorted(line["key"] for line in read_json_lines(folder.path)) == [1, 2, 3]


def test_upserts_update_insert_and_delete_rows_and_compact_past_threshold(
    folder, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 3)
    table = Table(folder, ["key"])
    is_deleted = col("payload") == "gone"
    table.upsert(pairs((1, "a"), (2, "b"), (3, "gone")), delete=is_deleted)
    first_snapshot_df = table.read()
    table.upsert(pairs((1, "gone"), (2, None), (None, "c")), delete=is_deleted)
    table.upsert(pairs((None, "d")))
    assert collect_sorted_rows(table.read()) == [(None, "d"), (2, None)]
    assert len(list_live_versions(folder)) == 3
    table.upsert(pairs((1, "back")))
    assert collect_sorted_rows(table.read()) == [(None, "d"), (1, "back"), (2, None)]
    assert len(list_live_versions(folder)) == 1
    assert collect_sorted_rows(first_snapshot_df) == [(1, "a"), (2, "b")]


def test_table_merges_upserts_with_custom_combine_function(folder, pairs):
    table = Table(
        folder,
        combine=lambda df: df.groupBy("key").agg(F.max("payload").alias("payload")),
    )
    for batch_df in (
        pairs((1, "m"), (2, "m")),
        pairs((1, "z")),
        pairs((1, "a"), (2, "a")),
    ):
        table.upsert(batch_df)
    assert collect_sorted_rows(table.read()) == [(1, "z"), (2, "m")]
    with pytest.raises(ConfigurationError):
        Table(folder).read()


def test_uncommitted_version_is_never_read(folder, pairs):
    table = Table(folder)
    table.replace(pairs((1, "old")))
    with crashing(Folder, "touch", on_call=2):
        table.replace(pairs((1, "half")))
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.replace(pairs((1, "new")))
    assert collect_sorted_rows(table.read()) == [(1, "new")]


def test_reading_missing_table_returns_default_or_raises(folder, pairs):
    assert collect_sorted_rows(Table(folder).read(pairs((1, "start")))) == [
        (1, "start")
    ]
    with pytest.raises(FileNotFoundError):
        Table(folder).read()


def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    paths_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - paths_before and df.count() == 3
    assert fresh_folder(spark).path.startswith(checkpoint_dir)


def test_staging_context_cleans_up_only_its_own_data(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    previously_staged_df = stage(spark.range(2))
    paths_before = set(shared_dir.glob("tallybridge-*"))
    with staging():
        assert (
            stage(previously_staged_df).count() == 2
            and len(set(shared_dir.glob("tallybridge-*")) - paths_before) == 1
        )
    assert (
        set(shared_dir.glob("tallybridge-*")) == paths_before
        and previously_staged_df.count() == 2
    )


@pytest.mark.parametrize(
    ("master", "local_folder"),
    [("yarn", "/a"), ("local-cluster[2,1,512]", "/a"), ("local", "")],
)
def test_raises_when_shared_folder_is_not_configured(monkeypatch, master, local_folder):
    monkeypatch.setenv(LOCAL_FOLDER_ENV_VAR, local_folder)
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
