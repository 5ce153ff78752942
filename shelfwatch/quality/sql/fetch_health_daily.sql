WITH fetches AS (
    SELECT DISTINCT *, coalesce(status BETWEEN 200 AND 299, false) AS ok FROM page_snapshots
),
snapshots AS (
    SELECT
        list_id, min(fetched_at)::DATE AS fetch_date, count(*) AS fetches, first(ok ORDER BY attempt) AS first_ok,
        bool_or(ok) AS any_ok, count(*) - count(status) AS unanswered
    FROM fetches
    GROUP BY list_id, run_id
)
SELECT
    coalesce(store, 'unknown') AS store, fetch_date, count(*) AS snapshots, sum(fetches)::BIGINT AS fetches,
    count(*) FILTER (first_ok) AS first_try_ok, count(*) FILTER (any_ok AND NOT first_ok) AS recovered,
    count(*) FILTER (NOT any_ok) AS lost, sum(unanswered)::BIGINT AS unanswered
FROM snapshots
LEFT JOIN ranking_lists USING (list_id)
GROUP BY ALL
