"""DuckDB reference queries over the input tables, used by tests to verify the streaming jobs' final results."""

from tallybridge.plans.budget.sql import INDICATOR_VALUES

CHANGE_WINDOWS = """
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS window_start, event_type AS kind,
       count(*) AS n_changes, max(ts) AS last_ts
FROM (SELECT DISTINCT event_id, ts, event_type FROM events WHERE ts IS NOT NULL)
GROUP BY ALL
"""

CURRENT_STATUSES = """
SELECT submission_id, status, event_id AS last_event_id, event_at AS last_event_at,
       count(*) OVER own AS n_events, count(*) FILTER (kind = 'retry') OVER own AS retry_count
FROM (SELECT DISTINCT * FROM submission_events)
WINDOW own AS (PARTITION BY submission_id)
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY event_at DESC, event_id DESC) = 1
"""

INDICATOR_STORE = f"""
SELECT org_unit, data_element, period, category_option,
       arg_max(text, (pulled_at, row_id)) FILTER (kind = 'value') AS value,
       arg_max(text, (pulled_at, row_id)) FILTER (kind = 'comment') AS comment,
       arg_max(row_id, (pulled_at, row_id)) FILTER (kind = 'value') AS row_id
FROM ({INDICATOR_VALUES}) JOIN indicator_projections USING (row_id)
GROUP BY ALL
"""
