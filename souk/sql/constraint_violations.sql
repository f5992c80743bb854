-- @base
, staged_fact AS (
    SELECT c.id_commande, c.id_client, c.id_produit, c.statut AS statut_commande, c.mode_paiement, c.ville_livraison,
           c.id_livreur, c.prix_unitaire, c.montant_ligne
    FROM clean_orders c),
product_rows AS (
    SELECT id_produit, nom AS nom_produit, categorie, sous_categorie, marque, fournisseur, origine_pays,
           prix_catalogue, tranche_prix
    FROM clean_products WHERE id_produit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_produit ORDER BY received_at DESC, feed_id DESC, position DESC) = 1),
checks AS (
    SELECT 'dim_temps' AS table_name, 'primary_key' AS constraint_name, 'id_temps' AS column_name,
           (SELECT coalesce(sum(n), 0) FROM (SELECT id_temps, count(*) AS n FROM dim_date GROUP BY 1)
            WHERE n > 1 OR id_temps IS NULL) AS violating_rows
    UNION ALL SELECT 'dim_temps', 'not_null', 'date_complete', (SELECT count(*) FROM dim_date WHERE date_complete IS NULL)
    UNION ALL SELECT 'dim_temps', 'length', 'nom_mois', (SELECT count(*) FROM dim_date WHERE length(nom_mois) > 20)
    UNION ALL SELECT 'dim_temps', 'length', 'nom_jour', (SELECT count(*) FROM dim_date WHERE length(nom_jour) > 20)
    UNION ALL SELECT 'dim_region', 'primary_key', 'id_region',
           (SELECT coalesce(sum(n), 0) FROM (SELECT id_region, count(*) AS n FROM dim_region GROUP BY 1)
            WHERE n > 1 OR id_region IS NULL)
    UNION ALL SELECT 'dim_region', 'length', 'code_ville', (SELECT count(*) FROM dim_region WHERE length(code_ville) > 20)
    UNION ALL SELECT 'dim_region', 'length', 'nom_ville_standard', (SELECT count(*) FROM dim_region WHERE length(nom_ville_standard) > 100)
    UNION ALL SELECT 'dim_region', 'length', 'province', (SELECT count(*) FROM dim_region WHERE length(province) > 150)
    UNION ALL SELECT 'dim_region', 'length', 'region_admin', (SELECT count(*) FROM dim_region WHERE length(region_admin) > 150)
    UNION ALL SELECT 'dim_region', 'length', 'zone_geo', (SELECT count(*) FROM dim_region WHERE length(zone_geo) > 50)
    UNION ALL SELECT 'dim_client', 'not_null', 'date_debut_validite', 0
    UNION ALL SELECT 'dim_client', 'length', 'id_client', (SELECT count(*) FROM clean_customers WHERE length(id_client) > 20)
    UNION ALL SELECT 'dim_client', 'length', 'nom', (SELECT count(*) FROM clean_customers WHERE length(nom) > 100)
    UNION ALL SELECT 'dim_client', 'length', 'prenom', (SELECT count(*) FROM clean_customers WHERE length(prenom) > 100)
    UNION ALL SELECT 'dim_client', 'length', 'nom_complet', (SELECT count(*) FROM clean_customers WHERE length(nom_complet) > 200)
    UNION ALL SELECT 'dim_client', 'length', 'email', (SELECT count(*) FROM clean_customers WHERE length(email) > 200)
    UNION ALL SELECT 'dim_client', 'length', 'sexe', (SELECT count(*) FROM clean_customers WHERE length(sexe) > 10)
    UNION ALL SELECT 'dim_client', 'length', 'ville', (SELECT count(*) FROM clean_customers WHERE length(ville) > 100)
    UNION ALL SELECT 'dim_client', 'length', 'region_admin', (SELECT count(*) FROM clean_customers WHERE length(region_admin) > 150)
    UNION ALL SELECT 'dim_client', 'length', 'zone_geo', (SELECT count(*) FROM clean_customers WHERE length(zone_geo) > 50)
    UNION ALL SELECT 'dim_client', 'length', 'segment', (SELECT count(*) FROM clean_customers WHERE length(segment) > 50)
    UNION ALL SELECT 'dim_client', 'length', 'canal_acquisition', (SELECT count(*) FROM clean_customers WHERE length(canal_acquisition) > 50)
    UNION ALL SELECT 'dim_produit', 'primary_key', 'id_produit',
           (SELECT coalesce(sum(n), 0) FROM (SELECT id_produit, count(*) AS n FROM product_rows GROUP BY 1)
            WHERE n > 1 OR id_produit IS NULL)
    UNION ALL SELECT 'dim_produit', 'length', 'id_produit', (SELECT count(*) FROM product_rows WHERE length(id_produit) > 20)
    UNION ALL SELECT 'dim_produit', 'length', 'nom_produit', (SELECT count(*) FROM product_rows WHERE length(nom_produit) > 300)
    UNION ALL SELECT 'dim_produit', 'length', 'categorie', (SELECT count(*) FROM product_rows WHERE length(categorie) > 100)
    UNION ALL SELECT 'dim_produit', 'length', 'sous_categorie', (SELECT count(*) FROM product_rows WHERE length(sous_categorie) > 100)
    UNION ALL SELECT 'dim_produit', 'length', 'marque', (SELECT count(*) FROM product_rows WHERE length(marque) > 100)
    UNION ALL SELECT 'dim_produit', 'length', 'fournisseur', (SELECT count(*) FROM product_rows WHERE length(fournisseur) > 150)
    UNION ALL SELECT 'dim_produit', 'length', 'origine_pays', (SELECT count(*) FROM product_rows WHERE length(origine_pays) > 100)
    UNION ALL SELECT 'dim_produit', 'length', 'tranche_prix', (SELECT count(*) FROM product_rows WHERE length(tranche_prix) > 30)
    UNION ALL SELECT 'dim_produit', 'decimal_range', 'prix_catalogue', (SELECT count(*) FROM product_rows WHERE abs(prix_catalogue) >= 1e8)
    UNION ALL SELECT 'fact_commandes', 'length', 'id_commande', (SELECT count(*) FROM staged_fact WHERE length(id_commande) > 20)
    UNION ALL SELECT 'fact_commandes', 'length', 'id_client', (SELECT count(*) FROM staged_fact WHERE length(id_client) > 20)
    UNION ALL SELECT 'fact_commandes', 'length', 'id_produit', (SELECT count(*) FROM staged_fact WHERE length(id_produit) > 20)
    UNION ALL SELECT 'fact_commandes', 'length', 'id_livreur', (SELECT count(*) FROM staged_fact WHERE length(id_livreur) > 20)
    UNION ALL SELECT 'fact_commandes', 'length', 'statut_commande', (SELECT count(*) FROM staged_fact WHERE length(statut_commande) > 50)
    UNION ALL SELECT 'fact_commandes', 'length', 'mode_paiement', (SELECT count(*) FROM staged_fact WHERE length(mode_paiement) > 50)
    UNION ALL SELECT 'fact_commandes', 'length', 'ville_livraison', (SELECT count(*) FROM staged_fact WHERE length(ville_livraison) > 100)
    UNION ALL SELECT 'fact_commandes', 'decimal_range', 'prix_unitaire', (SELECT count(*) FROM staged_fact WHERE abs(prix_unitaire) >= 1e8)
    UNION ALL SELECT 'fact_commandes', 'decimal_range', 'montant_ligne', (SELECT count(*) FROM staged_fact WHERE abs(montant_ligne) >= 1e8))
SELECT table_name, constraint_name, column_name, CAST(violating_rows AS BIGINT) AS violating_rows
FROM checks WHERE violating_rows > 0
