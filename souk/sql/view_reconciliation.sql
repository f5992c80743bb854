-- @base
, total AS (SELECT d.annee, d.mois, sum(f.montant_ligne) AS t FROM fact_rows f JOIN dim_date d USING (id_temps) GROUP BY ALL),
regional AS (SELECT d.annee, d.mois, sum(f.montant_ligne) AS r
             FROM fact_rows f JOIN dim_date d USING (id_temps) JOIN dim_region USING (id_region) GROUP BY ALL),
unknown AS (SELECT d.annee, d.mois, sum(f.montant_ligne) AS u
            FROM fact_rows f JOIN dim_date d USING (id_temps)
            WHERE f.id_region NOT IN (SELECT id_region FROM dim_region) GROUP BY ALL)
SELECT t.annee, t.mois, CAST(t.t AS DECIMAL(20,2)) AS revenue_total,
       CAST(coalesce(r.r, 0) AS DECIMAL(20,2)) AS revenue_regions,
       CAST(coalesce(u.u, 0) AS DECIMAL(20,2)) AS revenue_unknown_city,
       CAST(t.t - coalesce(r.r, 0) - coalesce(u.u, 0) AS DECIMAL(20,2)) AS difference
FROM total t LEFT JOIN regional r USING (annee, mois) LEFT JOIN unknown u USING (annee, mois)
