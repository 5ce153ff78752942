WITH cards AS (SELECT DISTINCT * FROM silver_cards),
names AS (
    SELECT unnest(['autor', 'editorial']) AS kind, lower(trim(unnest([autor, editorial]), {{white_space}})) AS name
    FROM cards
)
SELECT kind, name, count(*) AS cards
FROM names
WHERE name <> ''
GROUP BY ALL
HAVING 200 * count(*) >= (SELECT count(*) FROM cards)
