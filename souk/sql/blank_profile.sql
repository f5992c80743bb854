SELECT table_name, column_name, blank_rows FROM (
    UNPIVOT (SELECT 'raw_orders' AS table_name,
                    count(*) FILTER (WHERE id_commande = '') AS id_commande, count(*) FILTER (WHERE id_client = '') AS id_client,
                    count(*) FILTER (WHERE id_produit = '') AS id_produit, count(*) FILTER (WHERE date_commande = '') AS date_commande,
                    count(*) FILTER (WHERE date_livraison = '') AS date_livraison, count(*) FILTER (WHERE quantite = '') AS quantite,
                    count(*) FILTER (WHERE prix_unitaire = '') AS prix_unitaire, count(*) FILTER (WHERE statut = '') AS statut,
                    count(*) FILTER (WHERE ville_livraison = '') AS ville_livraison,
                    count(*) FILTER (WHERE mode_paiement = '') AS mode_paiement, count(*) FILTER (WHERE id_livreur = '') AS id_livreur,
                    count(*) FILTER (WHERE source_file = '') AS source_file
             FROM raw_orders)
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE blank_rows
    UNION ALL
    UNPIVOT (SELECT 'raw_customers' AS table_name,
                    count(*) FILTER (WHERE id_client = '') AS id_client, count(*) FILTER (WHERE nom = '') AS nom,
                    count(*) FILTER (WHERE prenom = '') AS prenom, count(*) FILTER (WHERE email = '') AS email,
                    count(*) FILTER (WHERE sexe = '') AS sexe, count(*) FILTER (WHERE date_naissance = '') AS date_naissance,
                    count(*) FILTER (WHERE ville = '') AS ville, count(*) FILTER (WHERE date_inscription = '') AS date_inscription,
                    count(*) FILTER (WHERE canal_acquisition = '') AS canal_acquisition,
                    count(*) FILTER (WHERE source_file = '') AS source_file
             FROM raw_customers)
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE blank_rows
    UNION ALL
    UNPIVOT (SELECT 'ref_cities' AS table_name,
                    count(*) FILTER (WHERE code_ville = '') AS code_ville,
                    count(*) FILTER (WHERE nom_ville_standard = '') AS nom_ville_standard,
                    count(*) FILTER (WHERE province = '') AS province, count(*) FILTER (WHERE region_admin = '') AS region_admin,
                    count(*) FILTER (WHERE zone_geo = '') AS zone_geo, count(*) FILTER (WHERE population = '') AS population,
                    count(*) FILTER (WHERE code_postal = '') AS code_postal
             FROM ref_cities)
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE blank_rows)
WHERE blank_rows > 0
