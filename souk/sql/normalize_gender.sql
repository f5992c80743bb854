-- @base
SELECT sexe AS raw_sexe,
       CASE lower(@strip(sexe)) WHEN 'h' THEN 'M' WHEN 'm' THEN 'M' WHEN '1' THEN 'M' WHEN 'homme' THEN 'M'
            WHEN 'male' THEN 'M' WHEN 'f' THEN 'F' WHEN '0' THEN 'F' WHEN '2' THEN 'F' WHEN 'femme' THEN 'F'
            WHEN 'female' THEN 'F' WHEN 'fe' THEN 'F' ELSE 'Inconnu' END AS sexe,
       count(*) AS nb_clients
FROM customers_feed GROUP BY sexe
