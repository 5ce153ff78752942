WITH present AS (
    SELECT 'bronze' AS stage, list_id, run_id, count(*) AS input_rows
    FROM (SELECT DISTINCT * FROM page_snapshots) GROUP BY ALL
    UNION ALL
    SELECT 'silver', list_id, run_id, count(*) FROM (SELECT DISTINCT * FROM bronze_cards) GROUP BY ALL
    UNION ALL
    SELECT 'gold', list_id, run_id, count(*) FROM (SELECT DISTINCT * FROM silver_cards) GROUP BY ALL
),
requested AS (
    SELECT stage, list_id, run_id, count(*) AS requests
    FROM run_requests
    WHERE stage IN ('bronze', 'silver', 'gold') AND run_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    stage, list_id, run_id, if(requests IS NULL, 'never_requested', 'missing_input') AS finding,
    coalesce(requests, 0) AS requests, coalesce(input_rows, 0) AS input_rows
FROM present
FULL JOIN requested USING (stage, list_id, run_id)
WHERE requested.requests IS NULL OR present.input_rows IS NULL
