-- @base
SELECT CAST(ingested_at AS DATE) AS landing_date, count(*) AS nb_lignes,
       count(*) FILTER (WHERE date_diff('day', @orderdate(date_commande), CAST(ingested_at AS DATE)) > 30) AS late_lines,
       count(*) FILTER (WHERE @orderdate(date_commande) IS NULL) AS unparsed_lines,
       CAST(max(date_diff('day', @orderdate(date_commande), CAST(ingested_at AS DATE))) AS INTEGER) AS max_days_late
FROM orders_feed GROUP BY 1
