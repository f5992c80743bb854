-- @base
SELECT v AS raw_ville,
       CASE WHEN v = '' THEN 'Inconnue' WHEN a.nom_ville_standard IS NOT NULL THEN a.nom_ville_standard
            ELSE @title(@strip(v)) END AS ville,
       (v <> '' AND a.nom_ville_standard IS NOT NULL) AS matched
FROM (SELECT ville_livraison AS v FROM orders_feed UNION SELECT ville FROM customers_feed) s
LEFT JOIN aliases a ON a.alias = lower(@strip(v))
