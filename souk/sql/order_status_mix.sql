-- @base
SELECT annee, mois, statut_commande, count(*) AS nb_lignes, CAST(sum(montant_ligne) AS DECIMAL(20,2)) AS chiffre_affaires
FROM fact_rows JOIN dim_date USING (id_temps) GROUP BY ALL
