-- @base
SELECT * FROM dim_date
