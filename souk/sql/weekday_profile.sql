-- @base
SELECT jour_semaine, nom_jour, count(*) AS nb_lignes, CAST(sum(montant_ligne) AS DECIMAL(20,2)) AS chiffre_affaires,
       count(DISTINCT id_temps) AS nb_jours, CAST(sum(montant_ligne) AS DOUBLE) / count(DISTINCT id_temps) AS ca_moyen_jour
FROM fact_rows JOIN dim_date USING (id_temps) GROUP BY ALL
