-- @base
SELECT categorie, mode_paiement, count(*) AS nb_lignes, CAST(sum(a_retour) AS BIGINT) AS nb_retours,
       CAST(floor((20000 * sum(a_retour) + count(*)) / (2 * count(*))) / 100 AS DECIMAL(5,2)) AS taux_retour_pct
FROM fact_rows JOIN dim_product USING (id_produit) GROUP BY ALL
