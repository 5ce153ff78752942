WITH parsed AS (SELECT DISTINCT * FROM ({{plans/silver_job}})),
served AS (
    SELECT list_id, strftime(requested_at, '%Y%m%d_%H%M%S') AS new_run_id, arg_max(run_id, request_id) AS source_run_id
    FROM run_requests
    SEMI JOIN parsed USING (list_id, run_id)
    WHERE stage = 'silver'
    GROUP BY ALL
),
silver_cards AS (
    SELECT parsed.* REPLACE (new_run_id AS run_id)
    FROM parsed JOIN served ON served.list_id = parsed.list_id AND source_run_id = parsed.run_id
)
SELECT star.list_id, run_id, source_run_id, star.* EXCLUDE (list_id, run_id)
FROM ({{plans/gold_job}}) AS star
JOIN served ON served.list_id = star.list_id AND new_run_id = star.run_id
