-- @base
SELECT raw_date, @orderdate(raw_date) AS parsed
FROM (SELECT date_commande AS raw_date FROM orders_feed UNION SELECT date_livraison FROM orders_feed)
