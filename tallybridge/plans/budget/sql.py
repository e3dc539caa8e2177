"""DuckDB reference queries over the input tables, used by the tests to verify the budget jobs."""

from tallybridge.plans.mappings.sql import NORMALIZE_CODE_TEMPLATE

_UNIT_LOOKUP_SQL = """
SELECT source_orgunit AS vote_code, arg_min(coalesce(dest_orgunit, ''), mapping_id) AS org_unit
FROM code_mappings WHERE what = 'ou' AND instance_name = 'plan' GROUP BY ALL
"""

_ITEM_LOOKUP_SQL = """
SELECT code AS item_code, dataelement AS data_element, dimensions
FROM code_mappings WHERE what = 'de' AND instance_name = 'plan'
QUALIFY row_number() OVER (PARTITION BY code ORDER BY mapping_id) = 1
"""

_AMOUNTS_SQL = """
SELECT * FROM (
    SELECT *, unnest(range(9)) AS place,
           unnest([q1_expenditure, q1_release, q2_expenditure, q2_release, q3_expenditure, q3_release,
                   q4_expenditure, q4_release, approved_budget]) AS amount
    FROM budget_outturns
), LATERAL (SELECT if(place = 8, 'approved', if(place IN (0, 2, 4, 6), 'expenditure', 'release')) AS measure)
WHERE isfinite(amount) AND amount <> 0
"""

_FISCAL_YEAR_EXPR = "replace(fiscal_year, ' ', '')"
_VALID_FISCAL_YEAR_EXPR = (
    f"regexp_full_match({_FISCAL_YEAR_EXPR}, '[0-9]{{4}}([-/][0-9]{{4}})?')"
)
_PERIODS_EXPR = f"""[left({_FISCAL_YEAR_EXPR}, 4) || 'Q3', left({_FISCAL_YEAR_EXPR}, 4) || 'Q4', right({_FISCAL_YEAR_EXPR}, 4) || 'Q1',
                right({_FISCAL_YEAR_EXPR}, 4) || 'Q2', left({_FISCAL_YEAR_EXPR}, 4) || 'July']"""

OUTTURN_VALUES = f"""
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY place))::INT AS seq,
       (seq + 4) // 5 AS batch_no, measure, org_unit, data_element, {_PERIODS_EXPR}[place // 2 + 1] AS period,
       CASE measure WHEN 'approved' THEN 'abgX6hsxvaT' WHEN 'release' THEN 'FcZgA2sys1F' ELSE 'C26fobnyPLc' END
           AS option_combo,
       regexp_replace(printf('%.0f', amount), '^-0$', '0') AS value
FROM ({_AMOUNTS_SQL}) JOIN ({_UNIT_LOOKUP_SQL}) USING (vote_code) JOIN ({_ITEM_LOOKUP_SQL}) USING (item_code)
WHERE {_VALID_FISCAL_YEAR_EXPR}
"""

UNIT_BATCHES = f"""
WITH numbered AS (
    SELECT * EXCLUDE (batch_no), row_number() OVER (PARTITION BY org_unit ORDER BY row_id, seq) AS item_no
    FROM ({OUTTURN_VALUES})
)
SELECT org_unit, (item_no + 49) // 50 AS batch_no, count(*)::INT AS n_values,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       to_json({{dataValues: list({{dataElement: data_element, attributeOptionCombo: option_combo, period: period,
                                   orgUnit: org_unit, value: value}} ORDER BY item_no)}})::VARCHAR AS payload
FROM numbered GROUP BY 1, 2
"""

LATEST_CELLS = f"""
SELECT org_unit, data_element, period, option_combo, arg_max(value, (pulled_at, row_id)) AS value,
       arg_max(row_id, (pulled_at, row_id)) AS row_id, count(*) AS n_writes,
       count(DISTINCT value) AS n_distinct_values
FROM ({OUTTURN_VALUES}) JOIN budget_outturns USING (row_id)
GROUP BY ALL
"""

DIMENSION_TOTALS = f"""
SELECT fiscal_year, data_element, measure,
       coalesce(nullif([d.category_option_combo FOR d IN dimensions
                        IF d.dimension_type = 'attribution' AND {NORMALIZE_CODE_TEMPLATE.format("d.source_field")} = measure][1], ''),
                'HllvX50cXC0') AS option_combo,
       count(*) AS n_amounts, sum(amount) AS total
FROM ({_AMOUNTS_SQL}) JOIN ({_ITEM_LOOKUP_SQL}) USING (item_code)
GROUP BY 1, 2, 3, 4
"""

ABSORPTION = f"""
WITH pulls AS (
    SELECT row_id, pulled_at, government, left({_FISCAL_YEAR_EXPR}, 4)::INT AS start_year,
           coalesce(COLUMNS('(.*_code)'), '') AS '\\1'
    FROM budget_outturns WHERE {_VALID_FISCAL_YEAR_EXPR}
), lines AS (
    SELECT * FROM pulls
    QUALIFY row_number() OVER (
        PARTITION BY government, start_year, vote_code, programme_code, department_code, project_code,
                     budget_output_code, item_code
        ORDER BY pulled_at DESC, row_id DESC) = 1
)
SELECT ['programme', 'vote', '', 'year'][grouping(vote_code, programme_code) + 1] AS grain,
       start_year, vote_code, programme_code, count(DISTINCT row_id) AS n_lines,
       coalesce(sum(amount) FILTER (measure = 'approved'), 0) AS approved,
       coalesce(sum(amount) FILTER (measure = 'release'), 0) AS released,
       coalesce(sum(amount) FILTER (measure = 'expenditure'), 0) AS spent,
       CASE WHEN released >= 1 THEN spent / released END AS absorption
FROM lines LEFT JOIN (SELECT row_id, measure, amount FROM ({_AMOUNTS_SQL})) USING (row_id)
GROUP BY start_year, ROLLUP (vote_code, programme_code)
"""

INDICATOR_VALUES = f"""
WITH slots AS (
    SELECT *, unnest(range(1, 6)) AS place, unnest(['q1', 'q2', 'q3', 'q4', 'target']) AS slot,
           unnest([q1_actual_target, q2_cum_performance, q3_cum_performance, q4_cum_performance, target_y1]) AS figure,
           unnest([q1_reason, q2_reason, q3_reason, q4_reason, NULL]) AS reason
    FROM indicator_projections WHERE {_VALID_FISCAL_YEAR_EXPR}
), texts AS (
    SELECT *, unnest(['comment', 'value']) AS kind, unnest([reason, figure]) AS text FROM slots WHERE figure <> ''
)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY place, kind))::INT AS seq, slot, kind, org_unit,
       m.dataelement AS data_element, {_PERIODS_EXPR}[place] AS period, 'HllvX50cXC0' AS option_combo,
       'NWhCUsy6l47' AS category_combo, if(slot = 'target', 'Px8Lqkxy2si', 'HKtncMjp06U') AS category_option, text
FROM texts
JOIN ({_UNIT_LOOKUP_SQL}) USING (vote_code)
JOIN code_mappings m ON m.what = 'de' AND m.source_name = 'budget'
    AND {NORMALIZE_CODE_TEMPLATE.format("m.code")} = {NORMALIZE_CODE_TEMPLATE.format("indicator_code")}
WHERE text <> ''
"""

SEND_PARAMS = f"""
SELECT row_id, seq, data_element AS de, period AS pe, org_unit AS ou, option_combo AS co, category_combo AS cc,
       category_option AS cp, CASE WHEN kind = 'value' THEN text END AS value,
       CASE WHEN kind = 'comment' THEN to_json({{explanation: text, attachment: []}})::VARCHAR END AS comment
FROM ({INDICATOR_VALUES})
"""

FIRST_DELIVERY_OUTCOMES = f"""
SELECT row_id, seq, if(ou = '' OR de = '', 'failed', 'delivered') AS outcome, 1::BIGINT AS n_attempts,
       'missing parameter: ' || nullif(concat_ws(', ', if(de = '', 'de', NULL), if(ou = '', 'ou', NULL)), '') AS error
FROM ({SEND_PARAMS})
"""
