-- @base
SELECT k.email_key, k.nb_ids, k.nb_rows, l.id_client AS kept_id_client
FROM (SELECT lower(@strip(email)) AS email_key, count(DISTINCT id_client) AS nb_ids, count(*) AS nb_rows
      FROM customers_feed GROUP BY 1 HAVING count(DISTINCT id_client) >= 2) k
LEFT JOIN customers_latest l USING (email_key)
