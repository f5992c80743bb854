-- @base
, cm AS (SELECT id_client, date_trunc('month', date_complete) AS mois, sum(montant_ligne) AS ca
         FROM fact_rows JOIN dim_date USING (id_temps) GROUP BY 1, 2),
first AS (SELECT id_client, min(mois) AS premier FROM cm GROUP BY 1)
SELECT CAST(cm.mois AS DATE) AS mois, count(*) FILTER (WHERE cm.mois = f.premier) AS nouveaux,
       count(*) FILTER (WHERE cm.mois > f.premier) AS fideles,
       CAST(coalesce(sum(ca) FILTER (WHERE cm.mois = f.premier), 0) AS DECIMAL(20,2)) AS ca_nouveaux,
       CAST(coalesce(sum(ca) FILTER (WHERE cm.mois > f.premier), 0) AS DECIMAL(20,2)) AS ca_fideles
FROM cm JOIN first f USING (id_client) GROUP BY 1
