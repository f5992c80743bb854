-- @base
SELECT statut AS raw_statut, any_value(st) AS statut, count(*) AS nb_lignes
FROM (SELECT statut, CASE lower(@strip(statut))
            WHEN 'livree' THEN 'livree' WHEN 'ok' THEN 'livree' WHEN 'done' THEN 'livree' WHEN 'oui' THEN 'livree'
            WHEN '1' THEN 'livree' WHEN 'validated' THEN 'livree' WHEN 'annulee' THEN 'annulee' WHEN 'ko' THEN 'annulee'
            WHEN 'en_cours' THEN 'en_cours' WHEN 'retournee' THEN 'retournee'
            WHEN 'en_preparation' THEN 'en_preparation' WHEN 'expedie' THEN 'expedie' ELSE 'inconnu' END AS st
      FROM orders_feed)
GROUP BY statut
