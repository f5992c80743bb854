-- @base
SELECT r.region_admin, r.nom_ville_standard, r.zone_geo, d.annee, d.mois, d.nom_mois, d.trimestre, d.est_ramadan,
       count(DISTINCT f.id_commande) AS nb_commandes,
       CAST(sum(f.montant_ligne) AS DECIMAL(20,2)) AS chiffre_affaires,
       sum(CAST(f.montant_ligne AS DOUBLE)) / count(*) AS panier_moyen,
       CAST(sum(f.quantite) AS BIGINT) AS total_articles,
       CAST(sum(f.a_retour) AS BIGINT) AS nb_retours,
       CAST(floor((20000 * sum(f.a_retour) + count(*)) / (2 * count(*))) / 100 AS DECIMAL(5,2)) AS taux_retour_pct
FROM fact_rows f JOIN dim_date d USING (id_temps) JOIN dim_region r USING (id_region)
GROUP BY ALL
