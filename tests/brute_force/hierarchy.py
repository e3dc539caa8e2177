"""Reference implementations of the org unit geometry, definition, load and rollup jobs."""

import math
from collections import Counter
from itertools import batched, pairwise

from tests.brute_force.common import (
    to_compact_json,
    get_default_mappings,
    get_nested,
    get_landed_files,
    matches_pattern,
    group_rows,
    is_date,
    is_number,
    get_nested_list,
    parse,
    get_nested_text,
)
from tests.brute_force.submissions import header, valid

LOCAL_KEYS = {
    "extras",
    "url",
    "uid",
    "mflId",
    "mflParent",
    "mflUID",
    "id",
    "organisationUnitGroups",
}


def has_nesting_depth(value, depth):
    if not isinstance(value, list):
        return False
    if depth == 0:
        return len(value) >= 2 and all(map(is_number, value))
    return bool(value) and all(has_nesting_depth(item, depth - 1) for item in value)


def parse_geometry(unit):
    """Return the geometry type and its coordinates as a list of polygons, or (None, None) if invalid."""
    geometry = parse(unit["geometry"])
    geom_type = get_nested_text(geometry, "type")
    coordinates = get_nested(geometry, "coordinates")
    polygons = {
        "Point": [[[coordinates]]],
        "Polygon": [coordinates],
        "MultiPolygon": coordinates,
    }.get(geom_type)
    return (geom_type, polygons) if has_nesting_depth(polygons, 3) else (None, None)


def ring_covers(ring, x, y):
    inside = False
    for (x1, y1, *_), (x2, y2, *_) in pairwise([*ring, ring[0]]):
        length_sq = (x2 - x1) ** 2 + (y2 - y1) ** 2
        projection = (
            min(max(((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / length_sq, 0), 1)
            if length_sq
            else 0
        )
        if (
            math.dist(
                (x, y), (x1 + projection * (x2 - x1), y1 + projection * (y2 - y1))
            )
            <= 1e-11
        ):
            return True
        if min(y1, y2) <= y < max(y1, y2) and x < x1 + (y - y1) / (y2 - y1) * (x2 - x1):
            inside = not inside
    return inside


def split_points_and_areas(tables):
    geometries = [(unit, *parse_geometry(unit)) for unit in tables["org_units"]]
    points = [
        (unit, polygons[0][0][0][:2])
        for unit, geom_type, polygons in geometries
        if geom_type == "Point"
    ]
    return points, {
        unit["unit_id"]: (unit, polygons)
        for unit, geom_type, polygons in geometries
        if geom_type not in (None, "Point")
    }


def unit_geometry_outlines(tables):
    for unit in tables["org_units"]:
        geom_type, polygons = parse_geometry(unit)
        if geom_type:
            xs, ys = (
                [float(position[axis]) for rings in polygons for position in rings[0]]
                for axis in (0, 1)
            )
            counts = (
                0 if geom_type == "Point" else len(polygons),
                len(xs),
                sum(len(rings) - 1 for rings in polygons),
            )
            yield unit["unit_id"], True, geom_type, *counts, min(xs), min(ys), max(
                xs
            ), max(ys)
        elif unit["geometry"] is not None:
            yield unit["unit_id"], False, *[None] * 8


def facility_covering_units(tables):
    points, areas = split_points_and_areas(tables)
    for unit, point in points:
        for area, polygons in areas.values():
            if any(ring_covers(rings[0], *point) for rings in polygons):
                yield unit["unit_id"], area["unit_id"], area["hierarchy_level"]


def facility_inside_parent(tables):
    points, areas = split_points_and_areas(tables)
    unit_ids = {unit["unit_id"] for unit in tables["org_units"]}
    for unit, point in points:
        parent_id = unit["parent_id"]
        if parent_id in areas:
            status = (
                "inside"
                if any(ring_covers(rings[0], *point) for rings in areas[parent_id][1])
                else "outside"
            )
        else:
            status = "no_boundary" if parent_id in unit_ids else "no_parent"
        yield unit["unit_id"], parent_id, status


def unit_payloads(tables):
    uid_by_id = {unit["unit_id"]: unit["uid"] for unit in tables["org_units"]}
    for unit in tables["org_units"]:
        groups = [
            {"id": group["uid"]}
            for group in get_nested_list(unit, "unit_groups")
            if get_nested(group, "uid") is not None
        ]
        fields = {
            "id": unit["uid"],
            "code": unit["code"] or None,
            "name": unit["name"],
            "shortName": unit["short_name"] or None,
            "address": unit["address"] or None,
            "openingDate": str(unit["opening_date"] or ""),
            "deleted": unit["deleted"] or None,
            "geometry": (
                unit["geometry"] if isinstance(parse(unit["geometry"]), dict) else None
            ),
            "organisationUnitGroups": groups or None,
            "parent": (
                {"id": uid_by_id[unit["parent_id"]]}
                if unit["parent_id"] in uid_by_id
                else None
            ),
        }
        json_fields = (
            f'"{k}":{v if k == "geometry" else to_compact_json(v)}'
            for k, v in fields.items()
            if v is not None
        )
        yield unit["unit_id"], (
            "{" + ",".join(json_fields) + "}"
            if matches_pattern("[A-Za-z0-9]{11}", unit["uid"])
            else None
        )


def parse_definitions(unit):
    revisions = [
        entry
        for entry in get_nested_list(unit, "revisions")
        if get_nested(entry, "revision") is not None
    ]
    parsed = (
        parse(entry["definition"])
        for entry in sorted(revisions, key=lambda entry: entry["revision"])
    )
    return [definition for definition in parsed if isinstance(definition, dict)]


def unit_revision_diff(tables):
    for unit in tables["org_units"]:
        for revision_no, (old, new) in enumerate(pairwise(parse_definitions(unit)), 2):
            changes = [(key, "removed", "null") for key in old.keys() - new.keys()]
            changes += [
                (key, "added", to_compact_json(new[key]))
                for key in new.keys() - old.keys()
            ]
            changes += [
                (k, "changed", to_compact_json(new[k]))
                for k in old.keys() & new
                if to_compact_json(old[k]) != to_compact_json(new[k])
            ]
            for change in changes or [(None, "same", None)]:
                yield unit["unit_id"], revision_no, *change


def unit_patch_operations(tables):
    for unit in tables["org_units"]:
        for latest in parse_definitions(unit)[-1:]:
            for key in latest.keys() - LOCAL_KEYS:
                if key != "geometry" or get_nested_text(latest, key, "type"):
                    yield unit["unit_id"], f"/{key}", "add", to_compact_json(
                        latest[key]
                    )


def apply_patch(definition, operations):
    result = dict(definition)
    for operation in operations if isinstance(operations, list) else [None]:
        op = get_nested_text(operation, "op")
        path = get_nested_text(operation, "path") or ""
        key = path[1:]
        if (
            not path.startswith("/")
            or "/" in key
            or (op != "add" and key not in result)
        ):
            return None
        if op == "remove":
            del result[key]
        elif op in ("add", "replace") and "value" in operation:
            result[key] = operation["value"]
        else:
            return None
    return result


def unit_patch_apply(tables):
    units_by_uid = {unit["uid"]: unit for unit in tables["org_units"]}
    for request in tables["relay_requests"]:
        if request["object_type"] != "UNIT_PATCH":
            continue
        if not (
            definitions := parse_definitions(units_by_uid.get(request["facility"]))
        ):
            yield request["request_id"], "no_definition", None
        elif (result := apply_patch(definitions[-1], parse(request["body"]))) is None:
            yield request["request_id"], "failed", to_compact_json(definitions[-1])
        else:
            yield request["request_id"], "applied", to_compact_json(result)


def org_unit_load(tables):
    existing_keys = {
        (key, unit[key]) for unit in tables["org_units"] for key in ("uid", "path")
    }
    seen_keys = set()
    known_uids = {unit["uid"] for unit in tables["org_units"]}
    for file in get_landed_files(tables, "units"):
        for record_no, record in enumerate(get_nested_list(parse(file["content"])), 1):
            uid, path, level = (
                get_nested_text(record, "id"),
                get_nested_text(record, "path"),
                get_nested(record, "level"),
            )
            unique_keys = {("uid", uid), ("path", path)}
            outcomes = {
                "incomplete": not (uid and path and type(level) is int and level > 0),
                "bad_date": not is_date(get_nested_text(record, "openingDate")),
                "uid_exists": ("uid", uid) in existing_keys,
                "path_exists": ("path", path) in existing_keys,
                "repeated": unique_keys & seen_keys,
                "inserted": True,
            }
            outcome = next(filter(outcomes.get, outcomes))
            parent_uid = None
            if outcome in ("repeated", "inserted"):
                seen_keys |= unique_keys
            if outcome == "inserted":
                parent_uid = next(
                    (
                        segment
                        for segment in path.split("/")[level - 1 : level]
                        if segment in known_uids
                    ),
                    None,
                )
                known_uids.add(uid)
            yield file["file_id"], record_no, uid, outcome, parent_uid


def reporting_completeness(tables):
    reports = [header(body) for _, body in valid(tables)]
    facilities = [
        unit
        for unit in tables["org_units"]
        if unit["hierarchy_level"] == 5 and not unit["deleted"]
    ]
    for district in (
        unit for unit in tables["org_units"] if unit["hierarchy_level"] == 3
    ):
        uids = [
            unit["uid"]
            for unit in facilities
            if unit["path"].startswith(district["path"] + "/")
        ]
        for (period, data_set), submissions in group_rows(
            (r for r in reports if r[0] in uids), lambda r: r[1:]
        ).items():
            n_reported = len(set(submissions))
            yield district["unit_id"], data_set, period, len(uids), n_reported, len(
                submissions
            ), n_reported / len(uids)


def hierarchy_value_rollup(tables):
    mappings = get_default_mappings(tables)
    units_by_uid = {unit["uid"]: unit for unit in tables["org_units"]}
    sorted_submissions = sorted(
        valid(tables),
        key=lambda pair: (pair[0]["received_at"], pair[0]["submission_id"]),
    )
    counts, totals = Counter(), Counter()
    for body in {
        header(body): body
        for _, body in sorted_submissions
        if body["orgUnit"] in units_by_uid
    }.values():
        ancestors = [
            units_by_uid[uid]
            for uid in units_by_uid.keys()
            & units_by_uid[body["orgUnit"]]["path"].split("/")
        ]
        for unit in (unit for unit in ancestors if 1 <= unit["hierarchy_level"] <= 3):
            for code, value in body["dataValues"].items():
                if code in mappings and is_number(value):
                    key = (
                        unit["unit_id"],
                        mappings[code]["dataelement"],
                        body["period"],
                        unit["hierarchy_level"],
                    )
                    counts[key] += 1
                    totals[key] += float(value)
    return ((*key, n, totals[key]) for key, n in counts.items())


def hierarchy_provisioning(tables):
    def serialize_definition(**fields):
        return to_compact_json(
            {key: value for key, value in fields.items() if value is not None},
            sort_keys=False,
        )

    for level in tables["unit_levels"]:
        definition = serialize_definition(
            id=level["uid"],
            code=level["code"] or None,
            name=level["name"],
            level=level["level"],
        )
        yield "organisationUnitLevels", level["uid"], 1, None, definition
    for uid in {
        get_nested(group, "uid")
        for unit in tables["org_units"]
        for group in get_nested_list(unit, "unit_groups")
    } - {None}:
        yield "organisationUnitGroups", uid, 2, None, None
    for row in tables["unit_attributes"]:
        identifiers = {
            "id": row["uid"],
            "code": row["code"] or None,
            "name": row["name"],
            "shortName": row["short_name"],
        }
        constraints = {
            "valueType": row["value_type"] or None,
            "mandatory": row["mandatory"],
            "unique": row["is_unique"],
        }
        definition = serialize_definition(
            **identifiers,
            **constraints,
            organisationUnitAttribute=row["for_units"] or None,
        )
        yield "attributes", row["uid"], 3, None, definition

    uid_by_id = {unit["unit_id"]: unit["uid"] for unit in tables["org_units"]}
    sorted_units = sorted(tables["org_units"], key=lambda unit: unit["unit_id"])
    units = [
        (unit["hierarchy_level"], unit["uid"], uid_by_id.get(unit["parent_id"]))
        for unit in sorted_units
    ]
    records_by_file = {
        file["file_id"]: parse(file["content"])
        for file in get_landed_files(tables, "units")
    }
    for file_id, record_no, uid, outcome, parent_uid in org_unit_load(tables):
        if outcome == "inserted":
            units.append(
                (records_by_file[file_id][record_no - 1]["level"], uid, parent_uid)
            )
    chunks = (
        chunk
        for level in range(1, 6)
        for chunk in batched((unit for unit in units if unit[0] == level), 50)
    )
    for payload_no, chunk in enumerate(chunks, 4):
        yield from (
            ("organisationUnits", uid, payload_no, parent_uid, None)
            for _, uid, parent_uid in chunk
        )


def hierarchy_paced_delivery(tables):
    level_by_uid = {
        unit["uid"]: unit["hierarchy_level"] for unit in tables["org_units"]
    }
    records_by_file = {
        file["file_id"]: parse(file["content"])
        for file in get_landed_files(tables, "units")
    }
    for file_id, record_no, uid, outcome, _ in org_unit_load(tables):
        if outcome == "inserted":
            level_by_uid[uid] = records_by_file[file_id][record_no - 1]["level"]
    payloads = sorted(
        group_rows(hierarchy_provisioning(tables), lambda row: row[2]).items()
    )
    for server in tables["relay_servers"]:
        send_offset = 0
        for payload_no, objects in (
            payloads
            if server["name"] in ("mirror_01", "mirror_03", "retired_01")
            else []
        ):
            collection, uid, *_ = objects[0]
            level = level_by_uid[uid] if collection == "organisationUnits" else None
            yield server["name"], payload_no, server["url"], collection, level, len(
                objects
            ), send_offset
            send_offset += {None: 0, 5: 3}.get(level, 5)


def unit_change_requests(tables):
    def get_group_uids(definition):
        return {
            get_nested_text(group, "id")
            for group in get_nested_list(definition, "organisationUnitGroups")
        } - {None}

    for unit in tables["org_units"]:
        requests, last_change_seq = [], None
        for revision_no, (old, new) in enumerate(
            pairwise([None, *parse_definitions(unit)]), 1
        ):
            n_ops = sum(
                key != "geometry" or bool(get_nested_text(new, key, "type"))
                for key in new.keys() - LOCAL_KEYS
            )
            if to_compact_json(old) != to_compact_json(new):
                change = (
                    ("create", None, None) if old is None else ("update", None, n_ops)
                )
                requests.append((revision_no, *change, last_change_seq))
                last_change_seq = len(requests)
            requests += [
                (revision_no, "group_add", uid, None, last_change_seq)
                for uid in sorted(get_group_uids(new) - get_group_uids(old))
            ]
        yield from (
            (unit["unit_id"], seq, *request) for seq, request in enumerate(requests, 1)
        )
