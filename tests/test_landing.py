"""Tests for ingesting raw files into the input tables."""

import json
import os
from datetime import datetime

from tallybridge.sources.landing import land_files, land_projects
from tallybridge.sources.tables import read_table
from tests.support.compare import collect_sorted_rows
from tests.support.tables import read_sorted_rows


def test_files_are_ingested_once_oldest_first(spark, tmp_path, out):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()

    def upload(name, content, mtime):
        (upload_dir / name).write_bytes(content)
        os.utime(upload_dir / name, (mtime, mtime))

    upload("b.csv", "code\r\né".encode("utf-8-sig"), 1)
    # Deliberately invalid UTF-8.
    upload("a.csv", b"\xff\xfe", 2)
    land_files(spark, str(upload_dir), out, kind="mapping_csv")
    upload("c.csv", b"code", 3)
    assert collect_sorted_rows(
        land_files(spark, str(upload_dir), out, kind="mapping_sheet"), "file_id"
    ) == [3]
    assert collect_sorted_rows(
        read_table(spark, out, "landed_files"),
        "file_id",
        "landed_at",
        "kind",
        "content",
    ) == [
        (1, datetime(1970, 1, 1, 0, 0, 1), "mapping_csv", "code\r\né"),
        (2, datetime(1970, 1, 1, 0, 0, 2), "mapping_csv", None),
        (3, datetime(1970, 1, 1, 0, 0, 3), "mapping_sheet", "code"),
    ]


def test_project_ingestion_preserves_nested_fields_and_free_form_json(
    spark, tmp_path, out
):
    document = {
        "project_id": 7,
        "organization": {"parent": {"code": "V1"}},
        "investment_stats": {"cost": [1.5]},
    }
    (tmp_path / "projects.json").write_text(
        json.dumps([document, document, {"name": "no id"}], indent=2)
    )
    for new_ids in ([7], []):
        assert (
            collect_sorted_rows(
                land_projects(spark, str(tmp_path / "projects.json"), out), "project_id"
            )
            == new_ids
        )
    [(code, stats)] = collect_sorted_rows(
        read_table(spark, out, "projects"),
        "organization.parent.code",
        "investment_stats",
    )
    assert (code, json.loads(stats)) == ("V1", {"cost": [1.5]})


def test_upserts_latest_project_document_and_quarantines_invalid_records(
    spark, tmp_path, out
):
    source_dir = tmp_path / "fetched"
    source_dir.mkdir()

    def write_documents(name, mtime, *documents):
        (source_dir / name).write_text(json.dumps(documents))
        os.utime(source_dir / name, (mtime, mtime))

    invalid_documents = {"name": "no id"}, {"project_id": "x"}
    write_documents(
        "b.json",
        1,
        {"project_id": 1, "name": "older file"},
        {"project_id": 2},
        *invalid_documents,
    )
    write_documents(
        "a.json",
        2,
        {"project_id": 1, "name": "earlier"},
        {"project_id": 1, "name": "first"},
    )
    # Deliberately truncated JSON file.
    (source_dir / "cut.json").write_text("[{")
    land_projects(spark, str(source_dir), out)
    assert collect_sorted_rows(read_table(spark, out, "projects"), "name") == [
        None,
        "first",
    ]
    write_documents(
        "c.json",
        3,
        {"project_id": 1, "name": "second"},
        {"project_id": 2},
        {"project_id": 3},
    )
    assert collect_sorted_rows(land_projects(spark, str(source_dir), out)) == [
        (1, "updated"),
        (2, "kept"),
        (3, "created"),
    ]
    assert collect_sorted_rows(read_table(spark, out, "projects"), "name") == [
        None,
        None,
        "second",
    ]
    expected_quarantine = [
        ("bad_document", '{"project_id": "x"}'),
        ("no_id", '{"name": "no id"}'),
        ("not_json", "[{"),
    ]
    assert (
        read_sorted_rows(f"{out}/project_quarantine", "reason", "content")
        == expected_quarantine
    )
