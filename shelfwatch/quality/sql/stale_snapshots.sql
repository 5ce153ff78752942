WITH contents AS (
    SELECT list_id, run_id, list_sort(list(DISTINCT {r: ranking, i: id_producto, p: precio_final})) AS content
    FROM silver_cards
    GROUP BY ALL
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY list_id ORDER BY run_id)
        - row_number() OVER (PARTITION BY list_id, content ORDER BY run_id) AS series
    FROM contents
)
SELECT list_id, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS snapshots, len(content) AS cards
FROM numbered
GROUP BY list_id, content, series
HAVING count(*) > 1
