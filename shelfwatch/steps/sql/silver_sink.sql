SELECT {{day_folder}} AS folder, count(*) AS stored_rows FROM ({{plans/silver_job}}) GROUP BY ALL
