WITH spellings AS (
    SELECT kind, spelling, {{folded_spelling}} AS folded, count(DISTINCT id_producto) AS products
    FROM (
        SELECT id_producto, unnest(['autor', 'editorial']) AS kind, unnest([autor, editorial]) AS spelling
        FROM silver_cards
    )
    GROUP BY kind, spelling
)
SELECT *, first_value(spelling) OVER (PARTITION BY kind, folded ORDER BY products DESC, spelling) AS preferred
FROM spellings
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY kind, folded) > 1
