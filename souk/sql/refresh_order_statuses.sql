-- @base
, last_copies AS (
    SELECT id_commande, id_produit,
           CASE lower(@strip(statut))
               WHEN 'livree' THEN 'livree' WHEN 'ok' THEN 'livree' WHEN 'done' THEN 'livree' WHEN 'oui' THEN 'livree'
               WHEN '1' THEN 'livree' WHEN 'validated' THEN 'livree' WHEN 'annulee' THEN 'annulee' WHEN 'ko' THEN 'annulee'
               WHEN 'en_cours' THEN 'en_cours' WHEN 'retournee' THEN 'retournee'
               WHEN 'en_preparation' THEN 'en_preparation' WHEN 'expedie' THEN 'expedie' ELSE 'inconnu' END AS st,
           @orderdate(date_livraison) AS d, CASE WHEN id_livreur = '' THEN 'INCONNU' ELSE id_livreur END AS courier
    FROM orders_feed
    QUALIFY row_number() OVER (PARTITION BY id_commande, id_produit ORDER BY source_file DESC, line_no DESC) = 1)
SELECT f.id_commande, f.statut_commande AS statut_initial, c.st AS statut_commande, c.d AS date_livraison, c.courier AS id_livreur,
       CAST(c.st = 'retournee' AS SMALLINT) AS a_retour,
       f.statut_commande <> c.st OR f.date_livraison IS DISTINCT FROM c.d OR f.id_livreur IS DISTINCT FROM c.courier AS modifie
FROM fact_rows f JOIN last_copies c USING (id_commande, id_produit)
