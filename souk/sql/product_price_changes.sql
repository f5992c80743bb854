-- @base
SELECT id_produit, feed_id, position, received_at, old_price, new_price, prix_manquant FROM (
    SELECT id_produit, feed_id, position, received_at, prix_catalogue AS new_price, prix_manquant,
           lag(prix_catalogue) OVER (PARTITION BY id_produit ORDER BY received_at, feed_id, position) AS old_price
    FROM clean_products WHERE id_produit IS NOT NULL)
WHERE old_price IS NOT NULL AND old_price <> new_price
