-- @base
, s AS (SELECT f.id_client, max(d.date_complete) AS last_order, count(DISTINCT f.id_commande) AS freq,
               sum(f.montant_ligne) AS mon
        FROM fact_rows f JOIN dim_date d USING (id_temps) GROUP BY f.id_client),
scored AS (
    SELECT id_client, CAST(date_diff('day', last_order, DATE '2026-04-30') AS INTEGER) AS recence_jours,
           CAST(ntile(5) OVER (ORDER BY date_diff('day', last_order, DATE '2026-04-30') DESC, id_client) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY freq, id_client) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY mon, id_client) AS INTEGER) AS m_score
    FROM s)
SELECT id_client, recence_jours, r_score, f_score, m_score, r_score * 100 + f_score * 10 + m_score AS rfm FROM scored
