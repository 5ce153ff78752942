WITH RECURSIVE printed AS (
    SELECT DISTINCT id_producto, lower(trim(autor, {{white_space}})) AS name FROM silver_cards WHERE name <> ''
),
links AS (SELECT DISTINCT a.name AS one, b.name AS other FROM printed AS a JOIN printed AS b USING (id_producto)),
reached AS (
    SELECT one AS name, other AS alias FROM links
    UNION
    SELECT name, other FROM reached JOIN links ON one = alias
),
sizes AS (SELECT name, count(*) AS products FROM printed GROUP BY ALL)
SELECT own.name, own.products, first(alias ORDER BY theirs.products DESC, alias) AS canonical_name, count(*) AS aliases
FROM reached
JOIN sizes AS own ON own.name = reached.name
JOIN sizes AS theirs ON theirs.name = alias
GROUP BY own.name, own.products
