-- @base
, d AS (SELECT coalesce(r.region_admin, 'Autre Maroc') AS region_admin, dd.annee,
               date_diff('day', dd.date_complete, f.date_livraison) AS j
        FROM fact_rows f JOIN dim_date dd USING (id_temps) LEFT JOIN dim_region r USING (id_region)
        WHERE date_diff('day', dd.date_complete, f.date_livraison) >= 0)
SELECT region_admin, annee, count(*) AS n, CAST(min(j) AS INTEGER) AS min_jours,
       CAST(list_sort(list(j))[(count(*) + 1) // 2] AS INTEGER) AS p50_jours,
       CAST(list_sort(list(j))[(9 * count(*) + 9) // 10] AS INTEGER) AS p90_jours,
       CAST(max(j) AS INTEGER) AS max_jours
FROM d GROUP BY ALL
