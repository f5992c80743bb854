-- @base
SELECT * FROM clean_orders
