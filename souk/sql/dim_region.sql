-- @base
SELECT * FROM dim_region
