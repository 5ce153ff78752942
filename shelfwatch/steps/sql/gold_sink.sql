SELECT {{day_folder}} AS folder, count(*) AS stored_rows, gold_table
FROM (
    SELECT run_id, 'dim_editorial' AS gold_table FROM ({{operators/gold_dim_editorial}})
    UNION ALL SELECT run_id, 'dim_autor' FROM ({{operators/gold_dim_autor}})
    UNION ALL SELECT run_id, 'dim_libro' FROM ({{operators/gold_dim_libro}})
    UNION ALL SELECT run_id, 'fact_ranking' FROM ({{operators/gold_fact_ranking}})
)
WHERE {{is_valid_run}}
GROUP BY ALL
