WITH calendar AS (
    SELECT unnest(generate_series(min(fecha_ingesta), max(fecha_ingesta), INTERVAL 1 DAY))::DATE AS fecha_ingesta
    FROM silver_cards
),
due AS (
    SELECT list_id, fecha_ingesta
    FROM ranking_lists
    JOIN calendar ON fecha_ingesta >= active_from AND (active_to IS NULL OR fecha_ingesta <= active_to)
),
missed AS (
    SELECT *, fecha_ingesta - row_number() OVER (PARTITION BY list_id ORDER BY fecha_ingesta)::INTEGER AS stretch
    FROM due ANTI JOIN silver_cards USING (list_id, fecha_ingesta)
)
SELECT list_id, min(fecha_ingesta) AS gap_start, max(fecha_ingesta) AS gap_end, count(*)::INTEGER AS missed_days
FROM missed
GROUP BY list_id, stretch
