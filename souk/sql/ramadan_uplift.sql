-- @base
, days AS (SELECT annee, count(*) FILTER (WHERE est_ramadan = 1) AS jr, count(*) FILTER (WHERE est_ramadan = 0) AS jh
           FROM dim_date GROUP BY annee),
rev AS (SELECT p.categorie, d.annee, sum(f.montant_ligne) FILTER (WHERE d.est_ramadan = 1) AS car,
               sum(f.montant_ligne) FILTER (WHERE d.est_ramadan = 0) AS cah
        FROM fact_rows f JOIN dim_date d USING (id_temps) JOIN dim_product p USING (id_produit) GROUP BY ALL)
SELECT r.categorie, r.annee, CAST(coalesce(r.car, 0) AS DOUBLE) / d.jr AS ca_jour_ramadan,
       CASE WHEN d.jh > 0 THEN CAST(coalesce(r.cah, 0) AS DOUBLE) / d.jh END AS ca_jour_hors,
       CASE WHEN d.jh > 0 AND coalesce(r.cah, 0) <> 0
            THEN 100.0 * ((CAST(coalesce(r.car, 0) AS DOUBLE) / d.jr) / (CAST(r.cah AS DOUBLE) / d.jh) - 1) END
            AS uplift_pct
FROM rev r JOIN days d USING (annee) WHERE d.jr > 0
