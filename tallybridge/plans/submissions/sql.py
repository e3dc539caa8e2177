"""DuckDB reference queries for the log reports, run on the input tables. Tests compare job output against them."""

LOG_ENTRIES = """
SELECT submission_id, min(event_at) AS submitted_at, last(status ORDER BY event_at, event_id) AS status,
       (count(*) FILTER (kind = 'retry'))::INT AS retry_count,
       max(event_at) FILTER (kind IN ('result', 'retry')) AS last_attempt_at,
       last(task_id ORDER BY event_at, event_id) FILTER (task_id IS NOT NULL) AS task_id,
       last(errors ORDER BY event_at, event_id) FILTER (kind = 'result') AS errors,
       last(response ORDER BY event_at, event_id) FILTER (response <> '') AS response
FROM (SELECT DISTINCT * FROM submission_events)
GROUP BY submission_id
"""

SUCCESSFUL_LOG_PAGE = f"""
SELECT submission_id, row_number() OVER (ORDER BY submitted_at DESC, submission_id) AS item_no, submitted_at,
       count(*) OVER () AS total, (total + 19) // 20 AS total_pages, least(total, 40) AS last_item,
       total > 40 AS has_next
FROM ({LOG_ENTRIES})
WHERE status = 'SUCCESS' AND submitted_at BETWEEN TIMESTAMP '2025-02-01' AND TIMESTAMP '2025-06-01'
QUALIFY item_no BETWEEN 21 AND 40
"""

DAILY_STATUS_COUNTS = f"""
SELECT log_date, count(submission_id) AS n_received,
       count(*) FILTER (status IN ('SUCCESS', 'success', 'WARNING')) AS n_delivered,
       count(*) FILTER (status IN ('failed', 'ERROR')) AS n_failed,
       count(*) FILTER (status = 'queued') AS n_queued,
       n_received - n_delivered - n_failed - n_queued AS n_other
FROM (SELECT DATE '2025-07-01' - range::INT AS log_date FROM range(200))
LEFT JOIN (SELECT DISTINCT submission_id, received_at::DATE AS log_date FROM submissions) USING (log_date)
LEFT JOIN ({LOG_ENTRIES}) USING (submission_id)
GROUP BY log_date
"""

PURGE_COUNTS = """
WITH received AS (
    SELECT DISTINCT submission_id, received_at FROM submissions
), dated AS (
    SELECT 'submissions' AS table_name, received_at::DATE AS log_date, received_at AS deciding_time FROM received
    UNION ALL
    SELECT 'submission_events', event_at::DATE, coalesce(received_at, event_at)
    FROM (SELECT DISTINCT * FROM submission_events) LEFT JOIN received USING (submission_id)
)
SELECT table_name, log_date, count(*) FILTER (deciding_time < TIMESTAMP '2025-03-01') AS n_deleted,
       count(*) - n_deleted AS n_kept
FROM dated GROUP BY 1, 2
"""

RETAINED_PARTITIONS = """
WITH received AS (
    SELECT DISTINCT submission_id, received_at FROM submissions
), filed AS (
    SELECT 'submissions' AS table_name, received_at AS filing_time, received_at AS deciding_time FROM received
    UNION ALL
    SELECT 'submission_events', if(received_at IS NULL, NULL, min(event_at) OVER (PARTITION BY submission_id)),
           coalesce(received_at, event_at)
    FROM (SELECT DISTINCT * FROM submission_events) LEFT JOIN received USING (submission_id)
), counted AS (
    SELECT table_name, date_trunc('month', filing_time)::DATE AS filed_on,
           count(*) FILTER (deciding_time < TIMESTAMP '2025-07-01' - INTERVAL 100 DAY) AS n_deleted,
           count(*) - n_deleted AS n_kept
    FROM filed GROUP BY 1, 2
)
SELECT table_name, filed_on,
       CASE WHEN n_kept = 0 THEN 'dropped' WHEN n_deleted = 0 THEN 'untouched' ELSE 'rewritten' END AS action,
       n_deleted, n_kept
FROM counted
"""

FAILED_SUBMISSIONS = f"""
WITH last_events AS (
    SELECT submission_id, last(errors ORDER BY event_at, event_id) AS errors FROM submission_events GROUP BY 1
)
SELECT submission_id, row_number() OVER (ORDER BY submitted_at DESC, submission_id) AS item_no, submitted_at,
       retry_count, last_events.errors,
       CASE WHEN body IS NULL THEN 'no_payload' WHEN retry_count < 3 THEN 'retry' ELSE 'give_up' END AS action
FROM ({LOG_ENTRIES})
JOIN last_events USING (submission_id)
LEFT JOIN (SELECT DISTINCT * FROM submissions) USING (submission_id)
WHERE status = 'failed'
"""
