-- @base
SELECT f.id_commande, f.id_produit, f.prix_unitaire, p.prix_catalogue,
       CAST(round(100 * (f.prix_unitaire - p.prix_catalogue) / p.prix_catalogue, 2) AS DECIMAL(12,2)) AS ecart_pct
FROM fact_rows f JOIN dim_product p USING (id_produit)
WHERE p.prix_catalogue <> 0 AND abs(f.prix_unitaire - p.prix_catalogue) > p.prix_catalogue / 2
