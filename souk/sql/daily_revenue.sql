-- @base
, per_day AS (SELECT id_temps, count(*) AS n, count(DISTINCT id_commande) AS o, sum(montant_ligne) AS ca
              FROM fact_rows JOIN dim_date USING (id_temps) GROUP BY id_temps)
SELECT d.id_temps, d.date_complete, d.est_weekend, d.est_ramadan,
       CAST(coalesce(p.n, 0) AS BIGINT) AS nb_lignes, CAST(coalesce(p.o, 0) AS BIGINT) AS nb_commandes,
       CAST(coalesce(p.ca, 0) AS DECIMAL(20,2)) AS chiffre_affaires
FROM dim_date d LEFT JOIN per_day p USING (id_temps)
WHERE d.id_temps BETWEEN (SELECT min(id_temps) FROM per_day) AND (SELECT max(id_temps) FROM per_day)
