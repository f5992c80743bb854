WITH
-- the city reference and its alias lookup (names, codes, known variants)
variants(base, alias) AS (VALUES
    ('casablanca', 'casa'), ('casablanca', 'casbla'),
    ('tanger', 'tng'), ('tanger', 'tanja'), ('tanger', 'tnger'),
    ('fès', 'fes'), ('fès', 'fez'), ('fès', 'fès'),
    ('meknès', 'meknes'), ('kénitra', 'kenitra'), ('salé', 'sale'), ('tétouan', 'tetouan')),
alias_candidates AS (
    SELECT lower(nom_ville_standard) AS alias, nom_ville_standard, line_no, 0 AS prio FROM ref_cities
    UNION ALL SELECT lower(code_ville), nom_ville_standard, line_no, 0 FROM ref_cities
    UNION ALL SELECT v.alias, c.nom_ville_standard, c.line_no, 1
      FROM ref_cities c JOIN variants v ON contains(lower(c.nom_ville_standard), v.base)),
aliases AS (
    SELECT alias, nom_ville_standard FROM alias_candidates
    QUALIFY row_number() OVER (PARTITION BY alias ORDER BY prio DESC, line_no DESC) = 1),
geo AS (
    SELECT nom_ville_standard, region_admin, zone_geo FROM ref_cities
    QUALIFY row_number() OVER (PARTITION BY nom_ville_standard ORDER BY line_no) = 1),
dim_region AS (
    SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS id_region, code_ville, nom_ville_standard,
           province, region_admin, zone_geo,
           CAST(trunc(coalesce(CASE WHEN regexp_full_match(population, '@ws*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?@ws*')
                              THEN TRY_CAST(@strip(population) AS DOUBLE) END, 0)) AS INTEGER) AS population,
           CAST(trunc(coalesce(CASE WHEN regexp_full_match(code_postal, '@ws*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?@ws*')
                              THEN TRY_CAST(@strip(code_postal) AS DOUBLE) END, 0)) AS INTEGER) AS code_postal
    FROM ref_cities),
-- the calendar 2019-2030
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS id_temps, CAST(d AS DATE) AS date_complete,
           CAST(day(d) AS SMALLINT) AS jour, CAST(month(d) AS SMALLINT) AS mois, monthname(d) AS nom_mois,
           CAST(quarter(d) AS SMALLINT) AS trimestre, CAST(year(d) AS SMALLINT) AS annee,
           CAST(week(d) AS SMALLINT) AS semaine, CAST(isodow(d) AS SMALLINT) AS jour_semaine, dayname(d) AS nom_jour,
           CAST(isodow(d) >= 6 AS SMALLINT) AS est_weekend,
           CAST(d BETWEEN DATE '2023-03-22' AND DATE '2023-04-20' OR d BETWEEN DATE '2024-03-11' AND DATE '2024-04-09'
                OR d BETWEEN DATE '2025-03-01' AND DATE '2025-03-29' AS SMALLINT) AS est_ramadan
    FROM (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS d)),
-- orders: dedup on the raw number (first in feed order), then parse and validate
orders_feed AS (
    SELECT coalesce(id_commande, '') AS id_commande, coalesce(id_client, '') AS id_client,
           coalesce(id_produit, '') AS id_produit, coalesce(date_commande, '') AS date_commande,
           coalesce(date_livraison, '') AS date_livraison, coalesce(quantite, '') AS quantite,
           coalesce(prix_unitaire, '') AS prix_unitaire, coalesce(statut, '') AS statut,
           coalesce(ville_livraison, '') AS ville_livraison, coalesce(mode_paiement, '') AS mode_paiement,
           coalesce(id_livreur, '') AS id_livreur, source_file, line_no, ingested_at
    FROM raw_orders),
orders_first AS (
    SELECT * FROM orders_feed
    QUALIFY row_number() OVER (PARTITION BY id_commande ORDER BY source_file, line_no) = 1),
orders_parsed AS (
    SELECT o.*,
        @orderdate(date_commande) AS d_cmd,
        @orderdate(date_livraison) AS d_liv,
        @number(quantite) AS q,
        @number(prix_unitaire) AS p,
        CASE lower(@strip(statut))
            WHEN 'livree' THEN 'livree' WHEN 'ok' THEN 'livree' WHEN 'done' THEN 'livree' WHEN 'oui' THEN 'livree'
            WHEN '1' THEN 'livree' WHEN 'validated' THEN 'livree' WHEN 'annulee' THEN 'annulee' WHEN 'ko' THEN 'annulee'
            WHEN 'en_cours' THEN 'en_cours' WHEN 'retournee' THEN 'retournee'
            WHEN 'en_preparation' THEN 'en_preparation' WHEN 'expedie' THEN 'expedie' ELSE 'inconnu' END AS st
    FROM orders_first o),
clean_orders AS (
    SELECT o.id_commande, o.id_client, o.id_produit, o.d_cmd AS date_commande, o.d_liv AS date_livraison,
           o.q AS quantite, o.p AS prix_unitaire, o.st AS statut,
           CASE WHEN o.ville_livraison = '' THEN 'Inconnue' WHEN a.nom_ville_standard IS NOT NULL THEN a.nom_ville_standard
                ELSE @title(@strip(o.ville_livraison)) END AS ville_livraison,
           o.mode_paiement,
           CASE WHEN o.id_livreur = '' THEN 'INCONNU' ELSE o.id_livreur END AS id_livreur,
           round_even(o.q * o.p * 100, 0) / 100 AS montant_ligne,
           CAST(o.st = 'retournee' AS SMALLINT) AS a_retour
    FROM orders_parsed o LEFT JOIN aliases a ON a.alias = lower(@strip(o.ville_livraison))
    WHERE o.d_cmd IS NOT NULL AND o.q > 0 AND o.p > 0),
fact_rows AS (
    SELECT c.id_commande, c.id_client, c.id_produit,
           CAST(year(c.date_commande) * 10000 + month(c.date_commande) * 100 + day(c.date_commande) AS INTEGER) AS id_temps,
           coalesce(r.id_region, -1) AS id_region, CAST(round_even(c.quantite, 0) AS INTEGER) AS quantite,
           CAST(c.prix_unitaire AS DECIMAL(10,2)) AS prix_unitaire, CAST(c.montant_ligne AS DECIMAL(10,2)) AS montant_ligne,
           c.statut AS statut_commande, c.mode_paiement, c.ville_livraison, c.id_livreur, c.date_livraison, c.a_retour
    FROM clean_orders c LEFT JOIN (SELECT nom_ville_standard, min(id_region) AS id_region FROM dim_region GROUP BY 1) r
      ON r.nom_ville_standard = c.ville_livraison
    WHERE abs(c.prix_unitaire) < 1e8 AND abs(c.montant_ligne) < 1e8),
-- catalogue entries, cleaned, and the latest entry per product
catalog_entries AS (
    SELECT feed_id, source_file, received_at, CAST(pos - 1 AS INTEGER) AS position, produits[pos] AS e
    FROM (SELECT *, unnest(generate_series(1, len(produits))) AS pos FROM catalog_feeds WHERE produits IS NOT NULL)),
clean_products AS (
    SELECT feed_id, position, received_at, e.id_produit AS id_produit, e.nom AS nom,
           @title(@strip(e.categorie)) AS categorie, @title(@strip(e.sous_categorie)) AS sous_categorie,
           @title(@strip(e.marque)) AS marque, @title(@strip(e.fournisseur)) AS fournisseur,
           @title(@strip(e.origine_pays)) AS origine_pays,
           coalesce(@number(e.prix_catalogue), 0) AS prix_catalogue,
           CAST(@number(e.prix_catalogue) IS NULL AS SMALLINT) AS prix_manquant,
           CASE WHEN coalesce(@number(e.prix_catalogue), 0) = 0 THEN 'Non renseigné'
                WHEN @number(e.prix_catalogue) < 0 THEN NULL
                WHEN @number(e.prix_catalogue) < 100 THEN '< 100 MAD'
                WHEN @number(e.prix_catalogue) < 500 THEN '100-500 MAD'
                WHEN @number(e.prix_catalogue) < 1000 THEN '500-1000 MAD'
                WHEN @number(e.prix_catalogue) < 5000 THEN '1000-5000 MAD'
                ELSE '> 5000 MAD' END AS tranche_prix,
           CASE WHEN e.actif IN ('true', 'True') THEN true WHEN e.actif IN ('false', 'False') THEN false END AS actif,
           @isodate(e.date_creation) AS date_creation
    FROM catalog_entries),
dim_product AS (
    SELECT id_produit, nom AS nom_produit, categorie, sous_categorie, marque, fournisseur, origine_pays,
           TRY_CAST(prix_catalogue AS DECIMAL(10,2)) AS prix_catalogue, tranche_prix, prix_manquant, actif, date_creation
    FROM clean_products WHERE id_produit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_produit ORDER BY received_at DESC, feed_id DESC, position DESC) = 1),
-- customers: one row per normalized e-mail, then cleaned
customers_feed AS (
    SELECT coalesce(id_client, '') AS id_client, nom, prenom,
           coalesce(email, '') AS email, coalesce(sexe, '') AS sexe, coalesce(date_naissance, '') AS date_naissance,
           coalesce(ville, '') AS ville, coalesce(date_inscription, '') AS date_inscription,
           coalesce(canal_acquisition, '') AS canal_acquisition, source_file, line_no, exported_at
    FROM raw_customers),
customers_latest AS (
    SELECT *, lower(@strip(email)) AS email_key FROM customers_feed
    QUALIFY row_number() OVER (PARTITION BY lower(@strip(email))
                               ORDER BY @isodate(date_inscription) DESC NULLS LAST, source_file, line_no) = 1),
customers_staged AS (
    SELECT c.*, @isodate(date_naissance) AS birth,
           date_diff('day', @isodate(date_naissance), DATE '2026-04-30') / 365.25 AS years,
           CASE WHEN c.ville = '' THEN 'Inconnue' WHEN a.nom_ville_standard IS NOT NULL THEN a.nom_ville_standard
                ELSE @title(@strip(c.ville)) END AS ville_h
    FROM customers_latest c LEFT JOIN aliases a ON a.alias = lower(@strip(c.ville))),
clean_customers AS (
    SELECT c.id_client,
           CASE WHEN c.nom IS NULL THEN 'Inconnu' ELSE @title(@strip(c.nom)) END AS nom,
           CASE WHEN c.prenom IS NULL THEN 'Inconnu' ELSE @title(@strip(c.prenom)) END AS prenom,
           (CASE WHEN c.prenom IS NULL THEN 'Inconnu' ELSE @title(@strip(c.prenom)) END) || ' ' ||
           (CASE WHEN c.nom IS NULL THEN 'Inconnu' ELSE @title(@strip(c.nom)) END) AS nom_complet,
           c.email,
           coalesce(regexp_full_match(@strip(c.email), '[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_-]+\.[a-zA-Z]{2,}'), false) AS email_valide,
           CASE lower(@strip(c.sexe)) WHEN 'h' THEN 'M' WHEN 'm' THEN 'M' WHEN '1' THEN 'M' WHEN 'homme' THEN 'M'
                WHEN 'male' THEN 'M' WHEN 'f' THEN 'F' WHEN '0' THEN 'F' WHEN '2' THEN 'F' WHEN 'femme' THEN 'F'
                WHEN 'female' THEN 'F' WHEN 'fe' THEN 'F' ELSE 'Inconnu' END AS sexe,
           CASE WHEN c.years BETWEEN 0 AND 120 THEN c.birth END AS date_naissance,
           CASE WHEN c.years BETWEEN 0 AND 120 THEN CAST(round(c.years) AS INTEGER) END AS age,
           c.ville_h AS ville, coalesce(g.region_admin, 'Autre Maroc') AS region_admin,
           coalesce(g.zone_geo, 'Inconnue') AS zone_geo, 'Standard' AS segment,
           @isodate(c.date_inscription) AS date_inscription, c.canal_acquisition
    FROM customers_staged c LEFT JOIN geo g ON g.nom_ville_standard = c.ville_h)
