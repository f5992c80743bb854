-- @base
SELECT c.id_commande, c.ville_livraison, CAST(coalesce(r.id_region, -1) AS INTEGER) AS id_region
FROM clean_orders c LEFT JOIN (SELECT nom_ville_standard, min(id_region) AS id_region FROM dim_region GROUP BY 1) r
  ON r.nom_ville_standard = c.ville_livraison
