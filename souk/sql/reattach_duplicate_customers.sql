-- @base
,
successors AS (
    SELECT f.id_client, min(l.id_client) AS kept
    FROM customers_feed f JOIN customers_latest l ON l.email_key = lower(@strip(f.email)) WHERE l.email_key <> '' GROUP BY 1)
SELECT f.id_commande, f.id_client,
       CASE WHEN f.id_client IN (SELECT id_client FROM clean_customers) THEN f.id_client ELSE s.kept END AS client_rattache,
       f.montant_ligne
FROM fact_rows f LEFT JOIN successors s USING (id_client)
