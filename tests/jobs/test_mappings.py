"""Tests for mapping imports, upserts and exports. Malformed uploads are synthetic."""

import csv
import random
from pathlib import Path

import pytest

from tallybridge.errors import ConfigurationError
from tallybridge.plans.budget.resync import list_skipped_lines, mapping_import_resync
from tallybridge.plans.mappings import export, imports, upkeep
from tallybridge.plans.mappings.uploads import FILE_COLUMNS
from tallybridge.storage.folders import Folder
from tallybridge.storage.tables import list_live_versions
from tests.brute_force.common import matches_pattern
from tests.support.compare import collect_sorted_rows
from tests.support.rows import BUDGET_MAPPINGS, make_budget_line, make_landed_file
from tests.support.tables import NOON, read_json_lines, read_sorted_rows

STORED_MAPPING = {
    "mapping_id": 40,
    "uid": "Stored00001",
    "code": "old",
    "what": "de",
    "source_name": "",
    "instance_name": "",
}


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (imports.mapping_import_csv, "mapping_csv"),
        (imports.mapping_import_sheet, "mapping_sheet"),
    ],
)
def test_import_inserts_new_keys_once_with_new_ids(spark, data, out, table, job, kind):
    contents = [
        " What ,CODE\nde,old\nde,a",
        'code,what\r\na,de\r\n\r\n"b,""",de\r\n',
        'code\nc\n"d',
        "",
        "code",
    ]
    data_dir = data(
        code_mappings=[STORED_MAPPING],
        landed_files=[make_landed_file(kind, content) for content in contents],
    )
    first_outcomes, second_outcomes = (
        collect_sorted_rows(job(spark, data_dir, out), "outcome") for _ in range(2)
    )
    assert first_outcomes == ["file_rejected"] * 2 + ["ignored"] * 2 + ["inserted"] * 2
    assert "inserted" not in second_outcomes
    mappings_df = table("code_mappings")
    assert collect_sorted_rows(mappings_df, "mapping_id", "code") == [
        (40, "old"),
        (41, "a"),
        (42, 'b,"'),
    ]
    assert (
        len(
            {
                uid
                for uid in collect_sorted_rows(mappings_df, "uid")
                if matches_pattern("[A-Za-z][A-Za-z0-9]{10}", uid)
            }
        )
        == 3
    )
    assert read_sorted_rows(f"{out}/quarantine", "content", "reason") == [
        ("", "no_header"),
        (contents[2], "bad_quoting"),
    ]
    assert read_sorted_rows(f"{out}/records_read", "file_id", "n_records") == [
        (1, 2),
        (2, 2),
        (5, 0),
    ]


def test_only_sheet_import_accepts_ragged_rows(spark, data, out):
    content = "code,name,code\nx,y\nx,y,z,surplus"
    data_dir = data(
        landed_files=[
            make_landed_file("mapping_csv", content),
            make_landed_file("mapping_sheet", content),
        ]
    )
    imports.mapping_import_csv(spark, data_dir, out)
    assert read_sorted_rows(f"{out}/quarantine", "reason") == ["ragged_record"]
    padded_df = imports.mapping_import_sheet(spark, data_dir)
    assert collect_sorted_rows(padded_df, "code", "name", "what") == [
        ("", "y", ""),
        ("z", "y", ""),
    ]


def test_upsert_preserves_ids_and_dimensions_and_is_idempotent(spark, data, out, table):
    mapping = {
        **STORED_MAPPING,
        "description": "first",
        "dimensions": [{"source_field": "release"}],
    }
    sheet = make_landed_file(
        "mapping_sheet", "code,what,description\nold,de,second\nnew,de,x\nold,de,third"
    )
    data_dir = data(code_mappings=[mapping], landed_files=[sheet])
    imports.mapping_upsert(spark, data_dir, out)
    merged_df = table("code_mappings")
    assert collect_sorted_rows(
        merged_df, "mapping_id", "description", "dimensions.source_field"
    ) == [
        (40, "third", ["release"]),
        (41, "x", None),
    ]
    assert collect_sorted_rows(table("mapping_totals")) == [(1, 1)]
    imports.mapping_upsert(spark, data_dir, out)
    assert collect_sorted_rows(table("code_mappings")) == collect_sorted_rows(merged_df)


def test_upsert_preserves_omitted_columns_and_timestamps_only_changed_rows(
    spark, data, out, table
):
    existing_mapping = {
        **STORED_MAPPING,
        "description": "kept",
        "dataset": "D",
        "source_orgunit": "",
        "dest_orgunit": "",
        "name": "same",
    }
    sheet = make_landed_file(
        "mapping_sheet", "code,what,name\nold,de,same\nother,de,changed"
    )
    data_dir = data(
        code_mappings=[
            existing_mapping,
            {**existing_mapping, "mapping_id": 41, "code": "other"},
        ],
        landed_files=[sheet],
    )
    imports.mapping_upsert(spark, data_dir, out, run_time=NOON)
    actual = collect_sorted_rows(
        table("code_mappings"), "name", "description", "dataset", "updated_at"
    )
    assert actual == [("changed", "kept", "D", NOON), ("same", "kept", "D", None)]


def test_resync_sends_newly_mapped_lines_and_rerun_is_noop(spark, data, tmp_path):
    out = str(tmp_path / "o,2")

    def list_output_paths():
        return {
            path
            for name in ("code_mappings", "outturns/outbox")
            for path in Path(out, name).rglob("*")
        }

    lines = [
        make_budget_line(item_code=code, q1_release=1.0) for code in ("I1", "I2", "I3")
    ]
    sheet = make_landed_file(
        "mapping_sheet", "code,what,instance_name,dataelement\nI2,de,plan,Element0002"
    )
    data_dir = data(
        budget_outturns=lines, code_mappings=BUDGET_MAPPINGS, landed_files=[sheet]
    )
    assert collect_sorted_rows(
        mapping_import_resync(spark, data_dir, out), "row_id", "closed_gap"
    ) == [(1, None), (2, "element")]
    paths_before = list_output_paths()
    mapping_import_resync(spark, data_dir, out)
    assert list_output_paths() == paths_before
    assert sorted(
        line["row_id"] for line in read_json_lines(f"{out}/outturns/outbox")
    ) == [1, 2]
    assert collect_sorted_rows(list_skipped_lines(spark, out), "row_id", "reason") == [
        (3, "unmapped_element")
    ]


def test_mappings_are_deleted_by_uid(spark, data, out, table):
    data_dir = data(code_mappings=[STORED_MAPPING, {"uid": "Another0001"}])
    assert collect_sorted_rows(
        imports.delete_mappings(spark, data_dir, out, uids=["Stored00001", "none"]),
        "code",
    ) == ["old"]
    assert collect_sorted_rows(table("code_mappings"), "uid") == ["Another0001"]


def test_export_import_round_trip_preserves_arbitrary_text(spark, data, out):
    rng = random.Random(7)
    tokens = [
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "水",
        "📈",
        "NULL",
        "\0",
        "\ufeff",
        "code",
    ]
    texts = sorted(
        {"".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(600)}
    )
    export.mapping_export(spark, data(code_mappings=[STORED_MAPPING]), out)
    mappings = [{"code": text, "name": text, "dest_orgunit": text} for text in texts]
    exported_df = export.mapping_export(spark, data(code_mappings=mappings), out)
    expected = [(text, "", text, text) for text in texts]
    assert (
        collect_sorted_rows(exported_df, "code", "what", "name", "destination_orgunit")
        == expected
    )

    [version] = list_live_versions(Folder(spark, out) / "export")
    [template] = Path(version.path, "template").glob("*.csv")
    assert list(csv.reader(template.read_text().splitlines())) == [list(FILE_COLUMNS)]
    sheets = [
        make_landed_file("mapping_sheet", path.read_bytes().decode())
        for path in Path(version.path).glob("mappings/*.csv")
    ]
    imported_df = imports.mapping_import_sheet(spark, data(landed_files=sheets))
    assert (
        collect_sorted_rows(imported_df, "code", "what", "name", "dest_orgunit")
        == expected
    )


def test_search_filters_on_any_string_column(spark, data):
    data_dir = data(
        code_mappings=[STORED_MAPPING, {"code": "other", "dest_orgunit": "U"}]
    )
    assert collect_sorted_rows(upkeep.search_mappings(spark, data_dir), "total") == [
        2,
        2,
    ]
    assert collect_sorted_rows(
        upkeep.search_mappings(spark, data_dir, filters={"dest_orgunit": "U"}), "code"
    ) == ["other"]
    with pytest.raises(ConfigurationError, match="dimensions"):
        upkeep.search_mappings(spark, data_dir, filters={"dimensions": "x"})
