"""Brute-force reference implementations for tracked entity validation and project sync."""

import re
from collections import Counter

from tests.brute_force.common import (
    WHITESPACE,
    to_compact_json,
    get_nested,
    matches_pattern,
    fold,
    is_date,
    get_nested_list,
    parse,
    scalar_to_text,
    index_units_by_vote,
)

NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
NO_ROW = object()


def is_time_of_day(text):
    hour, *rest = map(int, text.split(":"))
    return hour < 24 and all(part < 60 for part in rest)


def is_coordinate(text):
    text = text.strip(WHITESPACE)
    while text.startswith("[") and text.endswith("]"):
        text = text[1:-1]
    parts = [part for part in re.split("[, ]", text) if part]
    return len(parts) == 2 and all(
        matches_pattern(NUMBER_PATTERN, p) and abs(float(p)) <= limit
        for p, limit in zip(parts, (180, 90))
    )


def matches_value_type(value, value_type):
    if value is None or not value.strip(WHITESPACE):
        return False
    match value_type.lower():
        case "number" | "percent":
            return matches_pattern(NUMBER_PATTERN, value)
        case "integer":
            return matches_pattern(r"-?\d+", value)
        case "integer_positive":
            return matches_pattern(r"-?\d+", value) and int(value) > 0
        case "integer_zero_or_positive":
            return matches_pattern(r"-?\d+", value) and int(value) >= 0
        case "boolean":
            return value.lower() in ("true", "false", "1", "0", "yes", "no")
        case "true_only":
            return value.lower() in ("true", "1", "yes")
        case "date":
            return is_date(value)
        case "datetime":
            parts = re.fullmatch(
                r"(.{10})T(\d\d:\d\d:\d\d)(?:\.\d+)?(?:Z|[+-](\d\d:\d\d))",
                value,
                re.ASCII,
            )
            return (
                bool(parts)
                and is_date(parts[1])
                and is_time_of_day(parts[2])
                and is_time_of_day(parts[3] or "0")
            )
        case "time":
            return matches_pattern(r"\d\d?:\d\d(:\d\d)?", value) and is_time_of_day(
                value
            )
        case "coordinate":
            return is_coordinate(value)
    return True


def get_rules_by_section(program):
    """Index rules by section, then by uid. The section key is None for attributes and the stage uid for a stage."""
    rule_lists = {None: get_nested_list(program, "attributes")}
    rule_lists.update(
        {
            stage["stage_uid"]: get_nested_list(stage, "elements")
            for stage in get_nested_list(program, "stages")
        }
    )
    return {
        stage: {rule["uid"]: rule for rule in rules}
        for stage, rules in rule_lists.items()
    }


def pair_entries_with_rules(entity, program):
    """Yield (stage, rules, [(uid, value), ...]) for an entity's attributes and each event that has a stage uid."""
    rules_by_section = get_rules_by_section(program)
    events = [
        e
        for e in get_nested_list(entity, "stage_events")
        if get_nested(e, "stage_uid") is not None
    ]
    for stage, entries in [
        (None, entity["attributes"]),
        *((e["stage_uid"], e["data_values"]) for e in events),
    ]:
        yield stage, rules_by_section.get(stage, {}), [
            (get_nested(entry, "uid"), get_nested(entry, "value"))
            for entry in entries or []
        ]


def iter_stored_sections(tables):
    programs = {
        program["program_uid"]: program for program in tables["tracker_programs"]
    }
    for entity in tables["tracked_entities"]:
        yield entity, list(
            pair_entries_with_rules(entity, programs.get(entity["program_uid"]))
        )


def error_keys(sections):
    keys = set()
    for stage, rules, entries in sections:
        for uid in rules.keys() - {uid for uid, _ in entries}:
            if rules[uid]["mandatory"]:
                keys.add(f"tea.{uid}" if stage is None else f"de.missing.{stage}.{uid}")
        for uid, value in entries:
            options = get_nested_list(rules, uid, "options")
            allowed_values = {
                get_nested(o, key)
                for o in options
                for key in ("id", "code" if stage is None else "name")
            }
            if options and not (value and value in allowed_values):
                keys.add(
                    f"tea.value.{uid}" if stage is None else f"de.value.{stage}.{uid}"
                )
            elif get_nested(rules, uid, "value_type") and not matches_value_type(
                value, rules[uid]["value_type"]
            ):
                keys.add(
                    f"tea.type.{uid}" if stage is None else f"de.type.{stage}.{uid}"
                )
    return sorted(keys)


def normalise(value, rule):
    def remove_separators(text):
        return text.replace(" ", "").replace("-", "")

    for match_type, transform in (
        ("alias", str),
        ("code", str),
        ("loose", remove_separators),
    ):
        list_field, key = (
            ("aliases", "alias") if match_type == "alias" else ("options", "code")
        )
        for entry in get_nested_list(rule, list_field):
            if None not in (
                get_nested(entry, "code"),
                get_nested(entry, key),
            ) and transform(entry[key].lower()) == transform(fold(value)):
                return entry["code"], match_type
    return value, "none"


def entity_validation(tables):
    for entity, sections in iter_stored_sections(tables):
        for key in error_keys(sections):
            yield entity["entity_uid"], key


def entity_value_types(tables):
    counts = Counter(
        (rules[uid]["value_type"].lower(), value)
        for _, sections in iter_stored_sections(tables)
        for _, rules, entries in sections
        for uid, value in entries
        if get_nested(rules, uid, "value_type")
    )
    return (
        (value_type, value, matches_value_type(value, value_type), n)
        for (value_type, value), n in counts.items()
    )


def option_normalisation(tables):
    counts = Counter(
        (entity["program_uid"], uid, value, *normalise(value, rules[uid]))
        for entity, ((_, rules, entries), *_) in iter_stored_sections(tables)
        for uid, value in entries
        if value is not None
        and (
            get_nested_list(rules, uid, "options")
            or get_nested_list(rules, uid, "aliases")
        )
    )
    return ((*key, n) for key, n in counts.items())


def get_project_program(tables):
    return next(
        (
            program
            for program in tables["tracker_programs"]
            if program["program_uid"] == "PrgProjects"
        ),
        None,
    )


def to_text(value):
    return (
        to_compact_json(value)
        if isinstance(value, dict | list)
        else scalar_to_text(value)
    )


def get_text_at_path(project, path):
    """Return the text at a path, None if it does not resolve, or NO_ROW if a path without ".#." ends at an empty list."""
    document = {
        **project,
        "investment_stats": get_nested(parse(project["investment_stats"])),
    }
    base_path, wildcard, element_path = path.partition(".#.")
    value = get_nested(document, *base_path.split("."))
    if wildcard:
        parts = [
            to_text(get_nested(entry, *element_path.split("."))) or ""
            for entry in get_nested_list(value)
        ]
        return ", ".join(parts) if isinstance(value, list) else None
    if isinstance(value, list):
        return to_text(value[0]) if value else NO_ROW
    return to_text(value)


def extract_field_values(project, program):
    for stage, rules in get_rules_by_section(program).items():
        for rule in rules.values():
            text = get_text_at_path(project, rule["path"]) if rule["path"] else NO_ROW
            value = rule["default_value"] if text is None else text
            if isinstance(value, str):
                yield stage, rule, value, text is None


def payload(project, program):
    """Return a project's payload values keyed by section, then by uid."""
    rules = get_nested_list(program, "attributes")
    constant_rules = (
        rule
        for rule in rules
        if rule["mandatory"] and not rule["path"] and rule["default_value"] is not None
    )
    sections = {None: {rule["uid"]: rule["default_value"] for rule in constant_rules}}
    for stage, rule, value, _ in extract_field_values(project, program):
        sections.setdefault(stage, {})[rule["uid"]] = (
            normalise(value, rule)[0] if stage is None else value
        )
    return sections


def matches(tables):
    """Yield each project with its outcome, org unit and matching entities (oldest first)."""
    program = get_project_program(tables)
    units = index_units_by_vote(tables)
    search_uid = get_nested(program, "search_attribute")
    path = get_nested(get_rules_by_section(program)[None], search_uid, "path")
    entities = sorted(
        tables["tracked_entities"],
        key=lambda entity: (entity["created_at"], entity["entity_uid"]),
    )
    for project in tables["projects"]:
        code = get_nested(project, "organization", "parent", "code")
        search_value = (
            get_nested(get_text_at_path(project, path), kind=str) if path else None
        )
        if not code or code not in units:
            yield project, "unmapped_org" if code else "no_org_code", None, []
        elif not search_value:
            yield project, "no_search_value", units[code], []
        else:
            candidates = (
                e
                for e in entities
                if (e["program_uid"], e["org_unit"]) == ("PrgProjects", units[code])
            )
            matched_entities = [
                e
                for e in candidates
                if {"uid": search_uid, "value": search_value}
                in get_nested_list(e, "attributes")
            ]
            yield project, "update" if matched_entities else "create", units[
                code
            ], matched_entities


def project_field_values(tables):
    for project in tables["projects"]:
        for stage, rule, value, is_default in extract_field_values(
            project, get_project_program(tables)
        ):
            yield project["project_id"], stage or "", rule["uid"], value, is_default


def project_entity_match(tables):
    for project, outcome, unit, matched_entities in matches(tables):
        yield project["project_id"], outcome, unit, (
            matched_entities[0]["entity_uid"] if matched_entities else None
        ), len(matched_entities)


def project_tracker_payloads(tables):
    for project, outcome, unit, _ in matches(tables):
        if outcome in ("create", "update"):
            for stage, values in payload(project, get_project_program(tables)).items():
                entries = ";".join(
                    f"{uid}={value}" for uid, value in sorted(values.items())
                )
                yield project["project_id"], stage or "", unit, len(values), entries


def project_attribute_changes(tables):
    for project, _, _, matched_entities in matches(tables):
        for entity in matched_entities[:1]:
            stored_values = {
                get_nested(entry, "uid"): get_nested(entry, "value")
                for entry in entity["attributes"]
            }
            for uid, value in payload(project, get_project_program(tables))[
                None
            ].items():
                if stored_values.get(uid) != value:
                    change_type = (
                        "added" if stored_values.get(uid) is None else "changed"
                    )
                    yield project["project_id"], uid, entity[
                        "entity_uid"
                    ], change_type, stored_values.get(uid), value


def project_sync(tables):
    program = get_project_program(tables)
    rules = get_rules_by_section(program)
    for project, outcome, unit, matched_entities in matches(tables):
        sections = payload(project, program)
        if outcome == "update":
            yield project["project_id"], outcome, unit, matched_entities[0][
                "entity_uid"
            ], len(sections[None]), 0, None
        elif outcome == "create":
            errors = ",".join(
                error_keys(
                    (stage, rules[stage], values.items())
                    for stage, values in sections.items()
                )
            )
            counts = len(sections[None]), len(sections) - 1
            yield project["project_id"], (
                "invalid" if errors else outcome
            ), unit, None, *counts, errors or None
        else:
            yield project["project_id"], outcome, unit, None, None, None, None
