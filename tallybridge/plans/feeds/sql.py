"""DuckDB reference queries over the input tables, used by the tests to verify the change feed and year cache jobs."""

CHANGE_PAGES = """
WITH changes AS (
    SELECT DISTINCT ts, event_id FROM events WHERE ts BETWEEN TIMESTAMP '2024-01-03' AND TIMESTAMP '2024-01-29'
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY ts, event_id) AS item_no, count(*) OVER () AS total FROM changes
)
SELECT (item_no + 199) // 200 AS page_no, count(*)::INT AS n_changes,
       min(ts) AS first_ts, arg_min(event_id, item_no) AS first_id,
       max(ts) AS end_ts, arg_max(event_id, item_no) AS end_id, max(item_no) < max(total) AS has_next
FROM numbered GROUP BY 1
"""

CACHED_RECORDS = """
SELECT row_id, fiscal_year, row_number() OVER (PARTITION BY fiscal_year ORDER BY row_id) AS record_no,
       count(*) OVER (PARTITION BY fiscal_year) AS n_records, vote_code, indicator_code, target_y1,
       q1_actual_target AS q1_value, q1_reason, q2_cum_performance AS q2_value, q2_reason,
       q3_cum_performance AS q3_value, q3_reason, q4_cum_performance AS q4_value, q4_reason
FROM indicator_projections
"""
