-- @base
SELECT f.id_produit, p.nom_produit, count(*) AS nb_lignes, CAST(sum(f.montant_ligne) AS DECIMAL(20,2)) AS chiffre_affaires,
       max(d.date_complete) AS derniere_vente
FROM fact_rows f JOIN dim_product p USING (id_produit) LEFT JOIN dim_date d USING (id_temps)
WHERE p.actif = false GROUP BY ALL
