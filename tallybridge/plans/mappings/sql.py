"""DuckDB reference queries over the input tables, used by the tests to verify the mapping jobs."""

# SQL template that trims Unicode whitespace from the string `{0}` and lowercases it.
NORMALIZE_CODE_TEMPLATE = (
    r"lower(regexp_replace({0}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))"
)

CLASHING_CODES = f"""
SELECT source_name, {NORMALIZE_CODE_TEMPLATE.format("code")} AS code_key, count(*) AS n_mappings,
       count(DISTINCT dataelement) AS n_elements,
       min(mapping_id) AS first_mapping_id, max(mapping_id) AS last_mapping_id
FROM code_mappings
WHERE what = 'de'
GROUP BY ALL
HAVING count(*) > 1
"""

EXPORTED_MAPPINGS = """
SELECT code, coalesce(what, '') AS what, name, description, dataset, dataelement,
       coalesce(category_option_combo, '') AS category_option_combo,
       coalesce(category_option, '') AS category_option, coalesce(category_combo, '') AS category_combo,
       instance_name, source_name, coalesce(source_orgunit, '') AS source_orgunit,
       coalesce(dest_orgunit, '') AS destination_orgunit
FROM code_mappings
"""

BUDGET_ELEMENT_MAPPINGS = """
WITH matching AS (
    SELECT *, count(*) OVER () AS total FROM code_mappings
    WHERE what = 'de' AND instance_name = 'plan' AND source_name = 'budget'
), numbered AS (
    SELECT *, unnest(if(len(dimensions) > 0, generate_series(1, len(dimensions)), [0]))::INT AS dimension_no
    FROM matching
)
SELECT mapping_id, dimension_no, code, name, dataelement,
       dimensions[dimension_no].source_field AS source_field,
       dimensions[dimension_no].dimension_type AS dimension_type,
       dimensions[dimension_no].category_option_combo AS dimension_combo, total
FROM numbered
"""

UNMAPPED_CODES = f"""
WITH votes AS (
    SELECT 'outturn_vote' AS feed, vote_code AS code FROM budget_outturns
    UNION ALL SELECT 'indicator_vote', vote_code FROM indicator_projections
    UNION ALL SELECT 'project_org', organization.parent.code FROM projects
), unmapped AS (
    SELECT feed, v.code FROM votes v
    ANTI JOIN code_mappings m ON m.what = 'ou' AND m.instance_name = 'plan' AND m.source_orgunit = v.code
    UNION ALL
    SELECT 'outturn_item', item_code FROM budget_outturns
    ANTI JOIN code_mappings m ON m.what = 'de' AND m.instance_name = 'plan' AND m.code = item_code
    UNION ALL
    SELECT 'indicator_code', indicator_code FROM indicator_projections
    ANTI JOIN code_mappings m ON m.what = 'de' AND m.source_name = 'budget'
        AND {NORMALIZE_CODE_TEMPLATE.format("m.code")} = {NORMALIZE_CODE_TEMPLATE.format("indicator_code")}
)
SELECT feed, code, count(*) AS n_rows FROM unmapped GROUP BY ALL
"""
