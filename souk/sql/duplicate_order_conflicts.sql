SELECT id_commande, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT (id_commande, id_client, id_produit, date_commande, date_livraison, quantite, prix_unitaire,
                       statut, ville_livraison, mode_paiement, id_livreur)) AS versions,
       count(DISTINCT (id_commande, id_client, id_produit, date_commande, date_livraison, quantite, prix_unitaire,
                       statut, ville_livraison, mode_paiement, id_livreur)) > 1 AS conflicting,
       arg_min(source_file, (source_file, line_no)) AS first_file, arg_min(line_no, (source_file, line_no)) AS first_line
FROM raw_orders GROUP BY id_commande HAVING count(*) >= 2
