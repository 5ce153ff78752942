SELECT *, run_id[1:4] AS "year", run_id[5:6] AS "month", run_id[7:8] AS "day"
FROM {{reloaded_silver}}
