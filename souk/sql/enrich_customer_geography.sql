-- @base
SELECT ville, region_admin, zone_geo, count(*) AS nb_clients FROM clean_customers GROUP BY ALL
