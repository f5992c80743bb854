-- @base
, z AS (SELECT zone_geo, categorie, CAST(sum(montant_ligne) AS DECIMAL(20,2)) AS ca
        FROM fact_rows JOIN dim_region USING (id_region) JOIN dim_product USING (id_produit) GROUP BY ALL)
SELECT zone_geo, categorie, ca AS chiffre_affaires,
       CASE WHEN sum(ca) OVER (PARTITION BY zone_geo) <> 0
            THEN CAST(round(100 * ca / sum(ca) OVER (PARTITION BY zone_geo), 2) AS DECIMAL(5,2)) END AS part_pct
FROM z
