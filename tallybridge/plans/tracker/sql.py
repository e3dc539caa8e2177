"""DuckDB reference queries for the entity reports. Tests run them on the input tables to verify the jobs' output."""

_RULES = """
SELECT program_uid, is_attribute, stage_uid, r.uid AS rule_uid, r,
       list_sort(list_distinct([text FOR text IN flatten([[o.id, if(is_attribute, o.code, o.name)] FOR o IN r.options])
                                IF text <> ''])) AS accepted
FROM (
    SELECT program_uid, true AS is_attribute, '' AS stage_uid, unnest(attributes) AS r FROM tracker_programs
    UNION ALL
    SELECT program_uid, false, s.stage_uid, unnest(s.elements)
    FROM (SELECT program_uid, unnest(stages) AS s FROM tracker_programs)
)
"""

_VALUES = """
SELECT entity_uid, program_uid, is_attribute, stage_uid, v.uid AS rule_uid, v.value
FROM (
    SELECT entity_uid, program_uid, true AS is_attribute, '' AS stage_uid, unnest(attributes) AS v FROM tracked_entities
    UNION ALL
    SELECT entity_uid, program_uid, false, e.stage_uid, unnest(e.data_values)
    FROM (SELECT *, unnest(stage_events) AS e FROM tracked_entities)
)
"""

RULE_USAGE = f"""
SELECT program_uid, stage_uid, rule_uid, r.name AS rule_name, r.value_type AS value_type,
       coalesce(r.mandatory, false) AS mandatory, coalesce(array_to_string(accepted, '|'), '') AS accepted,
       count(DISTINCT entity_uid) AS n_entities
FROM ({_RULES}) LEFT JOIN ({_VALUES}) USING (program_uid, is_attribute, stage_uid, rule_uid)
GROUP BY ALL
"""

OPTION_CHECKS = f"""
SELECT program_uid, stage_uid, rule_uid, value, coalesce(list_contains(accepted, value), false) AS valid,
       count(*) AS n_values, count(DISTINCT entity_uid) AS n_entities
FROM ({_RULES}) JOIN ({_VALUES}) USING (program_uid, is_attribute, stage_uid, rule_uid)
WHERE len(r.options) > 0
GROUP BY ALL
"""

ATTRIBUTE_GAPS = """
WITH uids AS (
    SELECT entity_uid, coalesce([a.uid FOR a IN e.attributes IF a.uid <> ''], []) AS present,
           coalesce([r.uid FOR r IN p.attributes], []) AS known,
           [r.uid FOR r IN p.attributes IF r.mandatory] AS demanded
    FROM tracked_entities e LEFT JOIN tracker_programs p USING (program_uid)
)
SELECT entity_uid,
       coalesce(array_to_string(list_sort([u FOR u IN demanded IF NOT list_contains(present, u)]), ','), '') AS missing,
       coalesce(array_to_string(list_sort(list_distinct([u FOR u IN present IF NOT list_contains(known, u)])), ','), '')
           AS extra,
       missing <> '' AS any_missing
FROM uids
"""

INDICATOR_TARGETS = """
WITH outcomes AS (
    SELECT *, generate_subscripts(outcomes, 1) AS outcome_no, unnest(outcomes) AS o FROM projects
), indicators AS (
    SELECT *, generate_subscripts(o.indicators, 1) AS indicator_no, unnest(o.indicators) AS i FROM outcomes
), targets AS (
    SELECT *, unnest(if(len(i.targets) > 0, generate_series(1, len(i.targets)), [0])) AS target_no FROM indicators
)
SELECT project_id, outcome_no::INT AS outcome_no, indicator_no::INT AS indicator_no, target_no::INT AS target_no,
       organization.parent.code AS vote_code, o.name AS outcome_name, i.name AS indicator_name, i.baseline AS baseline,
       i.targets[target_no].target_year AS target_year, i.targets[target_no].target AS target
FROM targets
"""
