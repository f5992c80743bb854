-- @base
SELECT f.id_client, min(d.date_complete) AS first_order, max(d.date_complete) AS last_order,
       count(DISTINCT f.id_commande) AS nb_commandes, count(*) AS nb_lignes,
       CAST(sum(f.montant_ligne) AS DECIMAL(20,2)) AS chiffre_affaires, CAST(sum(f.a_retour) AS BIGINT) AS nb_retours,
       f.id_client IN (SELECT id_client FROM clean_customers) AS connu
FROM fact_rows f JOIN dim_date d USING (id_temps) GROUP BY f.id_client
