-- @base
SELECT f.id_livreur, count(*) AS nb_lignes,
       count(*) FILTER (WHERE statut_commande = 'livree') AS livrees,
       count(*) FILTER (WHERE statut_commande = 'retournee') AS retournees,
       count(*) FILTER (WHERE statut_commande = 'annulee') AS annulees,
       CAST(sum(montant_ligne) AS DECIMAL(20,2)) AS chiffre_affaires,
       avg(CASE WHEN date_diff('day', d.date_complete, f.date_livraison) >= 0
                THEN date_diff('day', d.date_complete, f.date_livraison) END) AS delai_moyen_jours
FROM fact_rows f LEFT JOIN dim_date d USING (id_temps)
GROUP BY f.id_livreur
