-- @base
,
signups AS (
    SELECT id_client, date_inscription AS signup, lower(@strip(canal_acquisition)) AS canal FROM clean_customers
    WHERE date_inscription IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_client ORDER BY date_inscription, lower(@strip(canal_acquisition))) = 1),
first_years AS (
    SELECT s.id_client, s.canal, year(s.signup) AS annee, count(f.id_commande) AS lines, coalesce(sum(f.montant_ligne), 0) AS spent
    FROM signups s LEFT JOIN (SELECT *, CAST(strptime(CAST(id_temps AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM fact_rows) f
      ON f.id_client = s.id_client AND f.day BETWEEN s.signup AND s.signup + 364
    WHERE s.signup BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' GROUP BY ALL)
SELECT canal, CAST(annee AS SMALLINT) AS annee_inscription, count(*) AS nb_clients, count(*) FILTER (lines > 0) AS nb_acheteurs,
       CAST(sum(spent) AS DECIMAL(20,2)) AS chiffre_affaires,
       CAST(((CAST(sum(spent) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*))) / 100 AS DECIMAL(20,2)) AS ca_par_client
FROM first_years GROUP BY canal, annee
