-- @base
, o AS (SELECT (SELECT count(*) FROM orders_feed) AS raw, count(*) AS kept,
               count(*) FILTER (WHERE d_cmd IS NULL) AS undated,
               count(*) FILTER (WHERE d_cmd IS NOT NULL AND id_livreur = '') AS courier,
               count(*) FILTER (WHERE d_cmd IS NOT NULL AND NOT coalesce(q > 0, false)) AS badq,
               count(*) FILTER (WHERE d_cmd IS NOT NULL AND coalesce(q > 0, false) AND NOT coalesce(p > 0, false)) AS badp,
               count(*) FILTER (WHERE d_cmd IS NOT NULL AND coalesce(q > 0 AND p > 0, false) AND st = 'inconnu') AS unmapped
        FROM orders_parsed),
c AS (SELECT (SELECT count(*) FROM customers_feed) AS raw, count(*) AS kept,
             count(*) FILTER (WHERE birth IS NOT NULL AND NOT (years BETWEEN 0 AND 120)) AS nulled,
             count(*) FILTER (WHERE NOT coalesce(regexp_full_match(@strip(email), '[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_-]+\.[a-zA-Z]{2,}'), false)) AS invalid
      FROM customers_staged),
p AS (SELECT count(*) AS n, count(*) FILTER (WHERE actif = false) AS inactive,
             count(*) FILTER (WHERE prix_manquant = 1) AS missing FROM clean_products),
f AS (SELECT (SELECT count(*) FROM clean_orders) AS n, (SELECT count(*) FROM fact_rows) AS kept,
             (SELECT count(DISTINCT id_client) FROM fact_rows WHERE id_client NOT IN (SELECT id_client FROM clean_customers)) AS orphans)
SELECT 'orders' AS stage, 'duplicate_id' AS rule, raw AS rows_in, raw - kept AS rows_hit, kept AS rows_out FROM o
UNION ALL SELECT 'orders', 'undated', kept, undated, kept - undated FROM o
UNION ALL SELECT 'orders', 'courier_filled', kept - undated, courier, kept - undated FROM o
UNION ALL SELECT 'orders', 'bad_quantity', kept - undated, badq, kept - undated - badq FROM o
UNION ALL SELECT 'orders', 'bad_price', kept - undated - badq, badp, kept - undated - badq - badp FROM o
UNION ALL SELECT 'orders', 'status_unmapped', kept - undated - badq - badp, unmapped, kept - undated - badq - badp FROM o
UNION ALL SELECT 'customers', 'duplicate_email', raw, raw - kept, kept FROM c
UNION ALL SELECT 'customers', 'birth_nulled', kept, nulled, kept FROM c
UNION ALL SELECT 'customers', 'email_invalid', kept, invalid, kept FROM c
UNION ALL SELECT 'products', 'inactive', n, inactive, n FROM p
UNION ALL SELECT 'products', 'price_missing', n, missing, n FROM p
UNION ALL SELECT 'fact', 'amount_overflow', n, n - kept, kept FROM f
UNION ALL SELECT 'fact', 'orphan_customer', kept, orphans, kept FROM f
