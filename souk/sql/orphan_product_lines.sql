-- @base
SELECT id_produit, count(*) AS nb_lignes, CAST(sum(montant_ligne) AS DECIMAL(20,2)) AS chiffre_affaires
FROM fact_rows WHERE id_produit NOT IN (SELECT id_produit FROM dim_product) GROUP BY id_produit
