-- @base
SELECT p.categorie, p.sous_categorie, p.marque, p.tranche_prix, d.annee, d.mois, d.est_ramadan,
       CAST(sum(f.quantite) AS BIGINT) AS total_quantite,
       CAST(sum(f.montant_ligne) AS DECIMAL(20,2)) AS chiffre_affaires,
       CAST(sum(f.a_retour) AS BIGINT) AS nb_retours,
       CAST(floor((20000 * sum(f.a_retour) + count(*)) / (2 * count(*))) / 100 AS DECIMAL(5,2)) AS taux_retour_pct
FROM fact_rows f JOIN dim_date d USING (id_temps) JOIN dim_product p USING (id_produit)
GROUP BY ALL
