-- @base
SELECT id_client, count(*) AS nb_lignes FROM fact_rows
WHERE id_client NOT IN (SELECT id_client FROM clean_customers) GROUP BY id_client
