"""DuckDB reference queries over the input tables. Tests compare the relay queue jobs' output against these."""

ENQUEUED_REQUESTS = """
WITH copies AS (
    SELECT request_id, list(server_id ORDER BY place) AS ids
    FROM (SELECT request_id, unnest(cc_servers) AS name, generate_subscripts(cc_servers, 1) AS place
          FROM relay_requests)
    JOIN relay_servers USING (name) GROUP BY request_id
)
SELECT request_id,
       CASE WHEN s.name IS NULL THEN 'unknown_source' WHEN d.name IS NULL THEN 'unknown_destination' ELSE 'ready' END
           AS outcome,
       s.server_id AS source_id, d.server_id AS destination_id, coalesce(array_to_string(ids, ','), '') AS cc_ids,
       concat('{', array_to_string(['"' || id || '":{"status":"","errors":"","retries":0,"statusCode":"","response":""}'
                                    FOR id IN list_sort(list_distinct(ids))], ','), '}') AS cc_initial,
       coalesce(report_year, isoyear(created_at))::INT AS report_year,
       coalesce(nullif(report_month, ''), month(created_at)::VARCHAR) AS report_month,
       coalesce(nullif(report_week, ''), week(created_at)::VARCHAR) AS report_week
FROM relay_requests
LEFT JOIN copies USING (request_id)
LEFT JOIN relay_servers s ON s.name = source_server
LEFT JOIN relay_servers d ON d.name = destination_server
"""

UNLISTED_REQUESTS = r"""
SELECT request_id, msisdn, object_type, status
FROM relay_requests
WHERE msisdn = '' OR msisdn NOT IN (
    SELECT trim(unnest(string_split(content, E'\n')), E' \t\r') FROM landed_files WHERE kind = 'blacklist')
"""

REQUESTS_AFTER_CLEARING = """
WITH deleted AS (SELECT request_id FROM relay_requests WHERE batch_id = 'NightlyLoad' OR district = 'Velmora')
SELECT request_id, batch_id, district, status,
       coalesce(depends_on IN (SELECT request_id FROM deleted), false) AS dependency_deleted
FROM relay_requests ANTI JOIN deleted USING (request_id)
"""

MOST_RETRIED_REQUESTS = """
SELECT request_id, row_number() OVER (ORDER BY retries DESC, created_at, request_id) AS item_no, status, retries,
       created_at, d.name AS destination_name, d.url AS destination_url, count(*) OVER () AS total
FROM relay_requests r LEFT JOIN relay_servers d ON d.name = destination_server
WHERE content_type = 'application/json' AND NOT r.suspended AND retries BETWEEN 1 AND 7
  AND created_at > TIMESTAMP '2025-01-10 12:00:00' AND created_at <= TIMESTAMP '2025-06-20'
QUALIFY item_no <= 50
"""

DISPATCH_CHECKS = """
SELECT r.request_id, list_contains(d.allowed_sources, r.source_server) AS source_allowed,
       18 BETWEEN d.start_hour AND d.end_hour AS in_window,
       if(r.depends_on IS NULL, '', p.status) AS dependency_status,
       coalesce(source_allowed AND in_window AND dependency_status IN ('', 'completed')
                AND NOT r.suspended AND NOT d.suspended, false) AS dispatchable
FROM relay_requests r
LEFT JOIN relay_servers d ON d.name = r.destination_server
LEFT JOIN relay_requests p ON p.request_id = r.depends_on
WHERE r.status = 'ready'
"""

DEPENDENCY_CHAINS = """
WITH RECURSIVE reached AS (
    SELECT request_id, status <> 'completed' AS unfinished, depends_on IS NULL AS rooted, request_id AS root_id,
           0 AS depth, 0 AS n_unfinished, NULL::BIGINT AS blocker_id
    FROM relay_requests WHERE depends_on IS NULL OR depends_on NOT IN (SELECT request_id FROM relay_requests)
    UNION ALL
    SELECT r.request_id, r.status <> 'completed', rooted, root_id, depth + 1, n_unfinished + unfinished::INT,
           coalesce(blocker_id, if(unfinished, reached.request_id, NULL))
    FROM relay_requests r JOIN reached ON r.depends_on = reached.request_id
)
SELECT request_id, CASE ended.rooted WHEN true THEN 'rooted' WHEN false THEN 'dangling' ELSE 'loop' END AS state,
       r.root_id, r.depth, r.n_unfinished, r.blocker_id
FROM relay_requests
LEFT JOIN reached ended USING (request_id)
LEFT JOIN (SELECT * FROM reached WHERE rooted) r USING (request_id)
WHERE depends_on IS NOT NULL
"""

FIRST_ERRORS = """
WITH indexed AS (
    SELECT *, status IN ('failed', 'error') AS failed,
           row_number() OVER (PARTITION BY batch_id ORDER BY created_at, request_id) - 1 AS place
    FROM relay_requests WHERE batch_id <> ''
)
SELECT batch_id, count(*) AS n_requests, count(*) FILTER (failed) AS n_failed,
       min(place) FILTER (failed) AS error_index, arg_min(request_id, place) FILTER (failed) AS error_request_id,
       arg_min(coalesce(errors, ''), place) FILTER (failed) AS error_text
FROM indexed GROUP BY batch_id
"""

ALLOWED_TRAFFIC = """
WITH servers AS (
    SELECT server_id, name,
           (SELECT list(a.name ORDER BY a.name) FROM relay_servers a WHERE list_contains(s.allowed_sources, a.name))
               AS allowed
    FROM relay_servers s
)
SELECT server_id, name, coalesce(array_to_string(allowed, ','), '') AS allowed_names, count(request_id) AS n_requests,
       count(*) FILTER (list_contains(allowed, source_server)) AS n_allowed, n_requests - n_allowed AS n_refused
FROM servers LEFT JOIN relay_requests ON destination_server = name
GROUP BY 1, 2, 3
"""

DUE_SCHEDULES = """
SELECT request_id, sched_type, repeat_kind,
       (epoch_us(TIMESTAMP '2025-07-01') - epoch_us(next_run_at)) // 1000000 AS overdue_seconds,
       TIMESTAMP '2025-07-01' + CASE repeat_kind
           WHEN 'interval' THEN to_seconds(if(repeat_seconds > 0, repeat_seconds, NULL))
           WHEN 'hourly' THEN INTERVAL 1 HOUR WHEN 'daily' THEN INTERVAL 1 DAY WHEN 'weekly' THEN INTERVAL 7 DAY
           WHEN 'monthly' THEN INTERVAL 1 MONTH WHEN 'yearly' THEN INTERVAL 1 YEAR END AS new_next_run_at
FROM (SELECT request_id, schedule.* FROM relay_requests)
WHERE is_active AND next_run_at <= TIMESTAMP '2025-07-01'
"""
