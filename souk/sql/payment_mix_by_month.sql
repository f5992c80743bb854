-- @base
, m AS (SELECT annee, mois, mode_paiement, count(*) AS nb_lignes, CAST(sum(montant_ligne) AS DECIMAL(20,2)) AS ca
        FROM fact_rows JOIN dim_date USING (id_temps) GROUP BY ALL)
SELECT annee, mois, mode_paiement, nb_lignes, ca AS chiffre_affaires,
       CASE WHEN sum(ca) OVER (PARTITION BY annee, mois) <> 0
            THEN CAST(round(100 * ca / sum(ca) OVER (PARTITION BY annee, mois), 2) AS DECIMAL(5,2)) END AS part_pct
FROM m
