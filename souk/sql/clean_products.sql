-- @base
SELECT * FROM clean_products
