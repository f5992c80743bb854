-- @base
, p AS (SELECT region_admin, id_produit, CAST(sum(montant_ligne) AS DECIMAL(20,2)) AS ca, count(*) AS n
        FROM fact_rows JOIN dim_region USING (id_region) GROUP BY ALL)
SELECT region_admin, CAST(rang AS INTEGER) AS rang, id_produit, ca AS chiffre_affaires, n AS nb_lignes
FROM (SELECT *, row_number() OVER (PARTITION BY region_admin ORDER BY ca DESC, id_produit) AS rang FROM p)
WHERE rang <= 5
