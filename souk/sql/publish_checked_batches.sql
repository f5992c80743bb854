-- @base
,
judged AS (
    SELECT o.source_file, count(*) AS nb_lignes,
           count(*) FILTER (length(c.id_commande) > 20 OR length(c.id_client) > 20 OR length(c.id_produit) > 20
                            OR length(c.id_livreur) > 20 OR length(c.statut) > 50 OR length(c.mode_paiement) > 50
                            OR length(c.ville_livraison) > 100 OR c.prix_unitaire >= 1e8 OR c.montant_ligne >= 1e8) AS lignes_fautives
    FROM clean_orders c JOIN orders_first o USING (id_commande) GROUP BY 1)
SELECT source_file, nb_lignes, lignes_fautives, lignes_fautives = 0 AS publie,
       CAST(sum(CASE WHEN lignes_fautives = 0 THEN nb_lignes ELSE 0 END) OVER (ORDER BY source_file) AS BIGINT) AS lignes_visibles
FROM judged
