WITH weeks AS (SELECT DISTINCT id_producto, date_trunc('week', fecha_ingesta)::DATE AS monday FROM {{chart_rows}}),
debuts AS (SELECT id_producto, min(monday) AS cohort_week FROM weeks GROUP BY ALL),
followed AS (
    SELECT *, unnest(generate_series(0, ((SELECT max(monday) FROM weeks) - cohort_week) // 7))::INTEGER AS weeks_since
    FROM debuts
)
SELECT cohort_week, weeks_since, count(*) AS cohort_size, count(monday) AS active, count(monday) / count(*) AS retention
FROM followed
LEFT JOIN weeks ON weeks.id_producto = followed.id_producto AND monday = cohort_week + 7 * weeks_since
GROUP BY ALL
