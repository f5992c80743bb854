import math

from pyspark.sql import functions as F

from souk.jobs import estimates
from souk.operators.joins import broadcast_bounded
from souk.plans.build import StarBuilder


def month_lines(spark, tables_dir):
    b = StarBuilder(spark, tables_dir)
    return b.fact_rows.join(broadcast_bounded(b.dim_date.select("id_temps", "annee", "mois", "date_complete"),
                                              b.calendar_rows), "id_temps")


def test_distinct_estimates_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {(r.annee, r.mois): r.n for r in month_lines(spark, d).groupBy("annee", "mois")
             .agg(F.count_distinct("id_client").alias("n")).collect()}
    est = {(r.annee, r.mois): r.nb_clients_estime for r in estimates.approx_active_customers(spark, d).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_error(spark, small_tables):
    lines = month_lines(spark, small_tables)
    values = {}
    for r in lines.select("annee", "mois", F.col("montant_ligne").cast("double").alias("m")).collect():
        values.setdefault((r.annee, r.mois), []).append(r.m)
    for r in estimates.approx_basket_quantiles(spark, small_tables).collect():
        v = sorted(values[(r.annee, r.mois)])
        n = len(v)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = v[max(math.ceil((q - 0.01) * n), 1) - 1]
            hi = v[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert got in v and lo <= got <= hi


def test_heavy_hitters_exact_shares(spark, small_tables):
    fact = StarBuilder(spark, small_tables).fact_rows
    n = fact.count()
    counts = {r.id_produit: r.c for r in fact.groupBy("id_produit").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.id_produit: r.lignes_estimees for r in estimates.heavy_hitter_products(spark, small_tables).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_sample_is_reproducible_and_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    a = estimates.stratified_order_sample(spark, d)
    b = estimates.stratified_order_sample(spark, d)
    assert sorted(r.id_commande for r in a.collect()) == sorted(r.id_commande for r in b.collect())
    sizes = {(r.annee, r.mois): r.c for r in a.groupBy("annee", "mois").agg(F.count(F.lit(1)).alias("c")).collect()}
    months = {(r.annee, r.mois): r.c for r in month_lines(spark, d).groupBy("annee", "mois")
              .agg(F.count(F.lit(1)).alias("c")).collect()}
    for k, n in months.items():
        m = 0.01 * n
        assert m - 4 * math.sqrt(m) - 2 <= sizes.get(k, 0) <= m + 4 * math.sqrt(m) + 2
    assert a.select("id_commande").distinct().count() == a.count()


def auc(pairs):
    pos = sorted(p for p, y in pairs if y == 1)
    neg = sorted(p for p, y in pairs if y == 0)
    import bisect
    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
               for p in pos)
    return wins / (len(pos) * len(neg))


def test_return_risk_quality_on_later_lines(spark, data_root):
    d = f"{data_root}/sf0.01"
    scores = estimates.return_risk_model(spark, d)
    labels = StarBuilder(spark, d).fact_rows.select("id_commande", "a_retour")
    pairs = [(r.p_retour, r.a_retour) for r in scores.join(labels, "id_commande").collect()]
    assert len(pairs) == scores.count() > 0 and all(0 <= p <= 1 for p, _ in pairs)
    assert auc(pairs) >= 0.60
    mean_p = sum(p for p, _ in pairs) / len(pairs)
    rate = sum(y for _, y in pairs) / len(pairs)
    assert abs(mean_p - rate) <= 0.25 * rate


def test_forecast_error_bound(spark, data_root):
    rows = estimates.monthly_revenue_forecast(spark, f"{data_root}/sf0.01").collect()
    assert rows and sum(abs(r.prevision - r.reel) for r in rows) <= 0.25 * sum(r.reel for r in rows)
