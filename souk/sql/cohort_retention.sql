-- @base
, cm AS (SELECT DISTINCT id_client, date_trunc('month', date_complete) AS mois
         FROM fact_rows JOIN dim_date USING (id_temps)),
first AS (SELECT id_client, min(mois) AS cohorte FROM cm GROUP BY 1),
sizes AS (SELECT cohorte, count(*) AS taille FROM first GROUP BY 1)
SELECT CAST(f.cohorte AS DATE) AS cohorte, CAST(date_diff('month', f.cohorte, cm.mois) AS INTEGER) AS k,
       count(*) AS actifs, any_value(s.taille) AS taille_cohorte,
       CAST(floor((20000 * count(*) + any_value(s.taille)) / (2 * any_value(s.taille))) / 100 AS DECIMAL(5,2)) AS retention_pct
FROM cm JOIN first f USING (id_client) JOIN sizes s ON s.cohorte = f.cohorte
GROUP BY 1, 2
