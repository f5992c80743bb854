-- @base
, pairs AS (
    SELECT * FROM orders_feed
    QUALIFY row_number() OVER (PARTITION BY id_commande, id_produit ORDER BY source_file, line_no) = 1),
further AS (
    SELECT p.*, @orderdate(p.date_commande) AS d, @number(p.quantite) AS q, @number(p.prix_unitaire) AS price
    FROM pairs p JOIN orders_first k ON k.id_commande = p.id_commande AND k.id_produit <> p.id_produit),
lost AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS id_temps,
           CAST(round_even(q * price * 100, 0) / 100 AS DECIMAL(10,2)) AS amount
    FROM further WHERE d IS NOT NULL AND q > 0 AND price > 0 AND price < 1e8 AND round_even(q * price * 100, 0) / 100 < 1e8),
lines AS (
    SELECT id_temps, amount, 1 AS n, true AS is_lost FROM lost
    UNION ALL SELECT id_temps, montant_ligne, 0, false FROM fact_rows),
months AS (
    SELECT annee, mois, CAST(sum(n) AS BIGINT) AS lignes_perdues,
           CAST(coalesce(sum(amount) FILTER (is_lost), 0) AS DECIMAL(20,2)) AS ca_perdu,
           CAST(coalesce(sum(amount) FILTER (NOT is_lost), 0) AS DECIMAL(20,2)) AS ca_faits
    FROM lines JOIN dim_date USING (id_temps) GROUP BY annee, mois)
SELECT *, CAST(round(CAST(ca_perdu AS DOUBLE) * 100 / nullif(CAST(ca_perdu + ca_faits AS DOUBLE), 0), 2) AS DECIMAL(5,2)) AS perte_pct FROM months
