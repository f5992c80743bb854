-- @base
SELECT * FROM clean_customers
