SELECT id_commande, id_client, id_produit, date_commande, date_livraison, quantite, prix_unitaire, statut,
       ville_livraison, mode_paiement, id_livreur, source_file, line_no, ingested_at
FROM raw_orders
QUALIFY row_number() OVER (PARTITION BY id_commande ORDER BY source_file, line_no) = 1
