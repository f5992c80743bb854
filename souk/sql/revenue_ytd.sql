-- @base
, m AS (SELECT annee, mois, CAST(sum(montant_ligne) AS DECIMAL(20,2)) AS ca
        FROM fact_rows JOIN dim_date USING (id_temps) GROUP BY ALL)
SELECT annee, mois, ca AS chiffre_affaires,
       CAST(sum(ca) OVER (PARTITION BY annee ORDER BY mois) AS DECIMAL(20,2)) AS cumul_annee
FROM m
