"""Tests for loading, storing and syncing org units."""

import json

import pytest

from tallybridge.plans.hierarchy import definitions, geometry, load, metadata, tree
from tests.support.compare import collect_sorted_rows
from tests.support.rows import make_landed_file, unit
from tests.support.tables import read_json_lines, read_sorted_rows

OUTER = [[0, 0], [4, 0], [0, 4.5], [0, 0]]
HOLE = [[1, 1], [2, 1], [1, 2], [1, 1]]
AREA = json.dumps({"type": "Polygon", "coordinates": [OUTER, HOLE]})
UNITS = [
    unit(
        1,
        "/A",
        geometry=AREA,
        unit_groups=[{"uid": "G2", "name": "Public"}, {"uid": "G1"}],
    ),
    unit(2, "/Z"),
    *(unit(n, f"/A/R{n}", parent_id=1, code="c") for n in (3, 4, 5)),
    unit(6, "/A/R3/D/S/F", parent_id=3),
]


def read_outbox_chunks(out):
    lines = read_json_lines(f"{out}/metadata_outbox")
    return [
        line["payload"]
        for line in sorted(lines, key=lambda x: (x["step"], x["chunk_no"]))
    ]


def test_hierarchy_is_posted_once_in_ordered_chunks(spark, data, out):
    for _ in range(2):
        metadata.hierarchy_sync(
            spark, data(org_units=UNITS), out, roots=["A"], chunk_size=2
        )
    groups, roots, *regions = read_outbox_chunks(out)
    assert groups == {
        "organisationUnitGroups": [{"id": "G1"}, {"id": "G2", "name": "Public"}]
    }
    outline = {"type": "Polygon", "coordinates": [OUTER]}
    assert roots == {
        "organisationUnits": [
            {"id": "A", "level": 1, "name": "A", "shortName": "", "geometry": outline}
        ]
    }
    parent_links = [
        [
            (org_unit["id"], org_unit["parent"]["id"])
            for org_unit in chunk["organisationUnits"]
        ]
        for chunk in regions
    ]
    assert parent_links == [[("R3", "A"), ("R4", "A")], [("R5", "A")]]
    assert len(read_json_lines(f"{out}/metadata_outbox/step=2")) == 2


def test_adding_unit_reposts_only_affected_chunk(spark, data, out):
    for units in (UNITS, [*UNITS, unit(7, "/A/R7", parent_id=1)]):
        metadata.hierarchy_sync(spark, data(org_units=units), out, chunk_size=2)
    [reposted_chunk] = (
        line
        for line in read_json_lines(f"{out}/metadata_outbox")
        if line["version"] > 1
    )
    assert [
        org_unit["id"] for org_unit in reposted_chunk["payload"]["organisationUnits"]
    ] == ["R5", "R7"]


def test_groups_are_posted_in_single_payload_regardless_of_count(spark, data, out):
    groups = [{"uid": f"G{n}"} for n in range(50_001)]
    metadata.hierarchy_sync(
        spark, data(org_units=[unit(1, "/A", unit_groups=groups)]), out
    )
    assert len(read_outbox_chunks(out)[0]["organisationUnitGroups"]) == 50_001


def test_sync_sends_loaded_units_without_reparenting_orphans(spark, data):
    units_file = make_landed_file(
        "units", [{"id": "N", "path": "/A/N", "level": 2, "openingDate": "2024-01-01"}]
    )
    data_dir = data(
        org_units=[unit(1, "/A"), unit(2, "/Lost/B", parent_id=3)],
        landed_files=[units_file],
    )
    load.org_unit_load(spark, data_dir, data_dir)
    sent_df = metadata.hierarchy_sync(spark, data_dir)
    assert collect_sorted_rows(sent_df, "uid", "parent_uid") == [
        ("A", None),
        ("B", None),
        ("N", "A"),
    ]


@pytest.mark.parametrize(
    ("n_held", "force", "n_sent"), [(6, False, 0), (6, True, 7), (5, False, 7)]
)
def test_target_with_facilities_is_skipped_unless_forced(
    spark, data, out, n_held, force, n_sent
):
    target_dir = data(org_units=UNITS[:n_held])
    sent_df = metadata.hierarchy_sync(
        spark, data(org_units=UNITS), out, target_dir=target_dir, force=force
    )
    assert sent_df.count() == n_sent
    assert bool(read_outbox_chunks(out)) == bool(n_sent)


def test_load_resolves_parents_records_failures_and_is_idempotent(
    spark, data, out, table
):
    def make_record(path, opening_date="2024-02-29"):
        return {
            "id": path.rsplit("/", 1)[1],
            "path": path,
            "level": path.count("/"),
            "openingDate": opening_date,
        }

    invalid_date_record = make_record("/A/X", opening_date="2023-02-29")
    records = [
        make_record("/A/N/Early"),
        make_record("/A/N"),
        make_record("/A/N/Late"),
        invalid_date_record,
        make_record("/Z/N"),
    ]
    # The second file is deliberately truncated.
    data_dir = data(
        org_units=UNITS,
        landed_files=[
            make_landed_file("units", records),
            make_landed_file("units", "[{"),
        ],
    )
    load.org_unit_load(spark, data_dir, out)
    failures = read_sorted_rows(f"{out}/unit_failures", "reason", "action", "object")
    assert [
        (*details, json.loads(record_json)) for *details, record_json in failures
    ] == [
        ("bad_date", "create", invalid_date_record),
        ("repeated", "create", records[4]),
    ]
    assert "inserted" not in collect_sorted_rows(
        load.org_unit_load(spark, data_dir, out), "outcome"
    )
    inserted_rows = collect_sorted_rows(
        table("org_units"), "unit_id", "uid", "parent_id"
    )[len(UNITS) :]
    assert inserted_rows == [(7, "Early", None), (8, "N", 1), (9, "Late", 8)]
    assert read_sorted_rows(f"{out}/quarantine", "file_id", "reason") == [
        (2, "not_json")
    ]


def test_outlines_are_stored_as_geojson(spark, data, out, table):
    point = {"type": "Point", "coordinates": [1.5, -2, 30]}
    shapes = [
        point,
        {"type": "MultiPolygon", "coordinates": [[OUTER, HOLE], [HOLE]]},
        {**point, "coordinates": [1]},
    ]
    units = [
        unit(n, f"/U{n}", geometry=json.dumps(shape)) for n, shape in enumerate(shapes)
    ]
    geometry.unit_geometry_outlines(spark, data(org_units=units), out)
    outlines = [
        geojson and json.loads(geojson)
        for _, geojson in collect_sorted_rows(
            table("unit_outlines"), "unit_id", "geometry"
        )
    ]
    assert outlines == [
        point,
        {"type": "MultiPolygon", "coordinates": [[OUTER], [HOLE]]},
        None,
    ]


def test_patch_is_posted_for_each_new_definition(spark, data, out):
    for name in ("first", "first", "second"):
        definition = json.dumps(
            {"name": name, "uid": "local", "geometry": {"type": ""}}
        )
        units = [
            unit(1, "/A", revisions=[{"revision": 1, "definition": definition}]),
            unit(2, "/B"),
        ]
        definitions.unit_patch_operations(spark, data(org_units=units), out)
    patches = [
        line["payload"]
        for line in sorted(
            read_json_lines(f"{out}/unit_patches"), key=lambda line: line["version"]
        )
    ]
    assert patches == [
        [{"op": "add", "path": "/name", "value": name}] for name in ("first", "second")
    ]


def test_children_with_sparse_ids_are_sorted_by_id(spark, data):
    ids = [-(2**40), -1, 5, 70_000, 2**40]
    units = [unit(1, "/A"), *(unit(n, f"/A/{n}", parent_id=1) for n in reversed(ids))]
    parent_df = tree.unit_children_and_groups(spark, data(org_units=units)).filter(
        "unit_id = 1"
    )
    assert collect_sorted_rows(parent_df, "child_uids") == [",".join(map(str, ids))]
