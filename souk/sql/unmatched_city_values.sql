-- @base
, values_used AS (
    SELECT v, sum(o) AS o, sum(c) AS c FROM (
        SELECT ville_livraison AS v, count(*) AS o, 0 AS c FROM orders_feed GROUP BY 1
        UNION ALL SELECT ville, 0, count(*) FROM customers_feed GROUP BY 1) GROUP BY v),
mapped AS (
    SELECT u.v, u.o, u.c,
           CASE WHEN u.v = '' THEN 'Inconnue' WHEN a.nom_ville_standard IS NOT NULL THEN a.nom_ville_standard
                ELSE @title(@strip(u.v)) END AS ville,
           (u.v <> '' AND a.nom_ville_standard IS NOT NULL) AS matched
    FROM values_used u LEFT JOIN aliases a ON a.alias = lower(@strip(u.v)))
SELECT ville, CAST(sum(o) AS BIGINT) AS order_rows, CAST(sum(c) AS BIGINT) AS customer_rows, count(*) AS spellings
FROM mapped WHERE NOT matched AND ville NOT IN ('Inconnue', '') GROUP BY ville
