-- @base
, m AS (SELECT annee, mois, CAST(sum(montant_ligne) AS DECIMAL(20,2)) AS ca
        FROM fact_rows JOIN dim_date USING (id_temps) GROUP BY ALL)
SELECT a.annee, a.mois, a.ca AS chiffre_affaires, b.ca AS chiffre_affaires_n_1,
       CASE WHEN b.ca <> 0 THEN CAST(round(100 * (a.ca - b.ca) / b.ca, 2) AS DECIMAL(12,2)) END AS croissance_pct
FROM m a LEFT JOIN m b ON b.annee = a.annee - 1 AND b.mois = a.mois
