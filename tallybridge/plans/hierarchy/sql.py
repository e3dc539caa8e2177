"""DuckDB reference queries over the input tables, used by the tests to verify the hierarchy jobs."""

PARENT_CHECKS = """
WITH resolved AS (
    SELECT unit_id,
           (SELECT min(p.unit_id) FROM org_units p WHERE p.unit_id = u.parent_id) AS by_id,
           (SELECT min(p.unit_id) FROM org_units p
            WHERE p.uid = nullif(string_split(u.path, '/')[greatest(u.hierarchy_level, 0)], '')) AS by_path,
           (SELECT min(p.unit_id) FROM org_units p WHERE p.mfl_id = nullif(u.mfl_parent, '')) AS by_mfl
    FROM org_units u
)
SELECT *, by_id IS NOT DISTINCT FROM by_path AND by_id IS NOT DISTINCT FROM by_mfl AS consistent FROM resolved
"""

CHILDREN_AND_GROUPS = """
WITH children AS (
    SELECT parent_id, count(*) AS n_children, string_agg(uid, ',' ORDER BY unit_id) AS child_uids
    FROM org_units GROUP BY parent_id
), units AS (
    SELECT unit_id, list_sort(list_distinct([g.uid FOR g IN unit_groups])) AS uids FROM org_units
)
SELECT unit_id, coalesce(n_children, 0) AS n_children, coalesce(child_uids, '') AS child_uids,
       coalesce(len(uids), 0)::INT AS n_groups, coalesce(array_to_string(uids, ','), '') AS group_uids
FROM units LEFT JOIN children ON parent_id = unit_id
"""

ANCESTORS = """
WITH RECURSIVE reached AS (
    SELECT unit_id, parent_id IS NULL AS rooted, unit_id AS root_id, 1 AS depth, '/' || uid AS rebuilt_path
    FROM org_units WHERE parent_id IS NULL OR parent_id NOT IN (SELECT unit_id FROM org_units)
    UNION ALL
    SELECT u.unit_id, rooted, root_id, depth + 1, rebuilt_path || '/' || u.uid
    FROM org_units u JOIN reached ON u.parent_id = reached.unit_id
)
SELECT unit_id, CASE ended.rooted WHEN true THEN 'rooted' WHEN false THEN 'dangling' ELSE 'loop' END AS state,
       r.root_id, r.depth, r.rebuilt_path, r.rebuilt_path <> path OR r.depth <> hierarchy_level AS is_stale
FROM org_units
LEFT JOIN reached ended USING (unit_id)
LEFT JOIN (SELECT * FROM reached WHERE rooted) r USING (unit_id)
"""

DISTRICT_UNITS = """
SELECT d.unit_id AS district_id, u.unit_id, d.name AS district_name, u.uid, u.name, u.hierarchy_level
FROM org_units d JOIN org_units u ON starts_with(u.path || '/', d.path || '/')
WHERE d.hierarchy_level = 3 AND d.name IN ('Velmora', 'Dunzhal', 'Nowhere')
"""

OBJECTS_SENT = """
SELECT 0 AS step, row_number() OVER (ORDER BY g.uid) AS item_no, 1::BIGINT AS chunk_no, g.uid AS uid,
       min(g.name) AS name, NULL AS short_name, NULL AS code, NULL AS opening_date, NULL AS parent_uid
FROM (SELECT unnest(unit_groups) AS g FROM org_units) WHERE g.uid IS NOT NULL GROUP BY g.uid
UNION ALL
SELECT u.hierarchy_level, row_number() OVER (PARTITION BY u.hierarchy_level ORDER BY u.unit_id) AS item_no,
       (item_no + 49) // 50, u.uid, u.name, u.short_name, coalesce(u.code, ''), u.opening_date::VARCHAR, p.uid
FROM org_units u LEFT JOIN org_units p ON p.unit_id = u.parent_id
WHERE u.hierarchy_level BETWEEN 1 AND 4
"""
