-- @base
,
seen AS (
    SELECT DISTINCT d.annee * 12 + d.mois - 1 AS m, unnest([r.region_admin, 'Toutes']) AS region_admin, f.id_client
    FROM fact_rows f JOIN dim_date d USING (id_temps) LEFT JOIN dim_region r USING (id_region)),
months AS (SELECT unnest(generate_series(min(m), max(m))) AS m FROM seen),
regions AS (SELECT DISTINCT region_admin FROM dim_region UNION ALL SELECT 'Toutes')
SELECT CAST(months.m // 12 AS SMALLINT) AS annee, CAST(months.m % 12 + 1 AS SMALLINT) AS mois, regions.region_admin,
       count(DISTINCT s.id_client) FILTER (s.m = months.m) AS actifs_1m,
       count(DISTINCT s.id_client) FILTER (s.m > months.m - 3) AS actifs_3m,
       count(DISTINCT s.id_client) AS actifs_12m
FROM months CROSS JOIN regions
LEFT JOIN seen s ON s.region_admin = regions.region_admin AND s.m BETWEEN months.m - 11 AND months.m
GROUP BY ALL
