"""KPI views: distinct orders, and what their aggregation shuffles."""

import datetime as dt
import re

from souk.plans import marts, star


def views(spark):
    # Made-up lines: an order with two lines, one without a number, and two cities of one name.
    lines = [("o1", "c1", 20240105, 1), ("o1", "c1", 20240106, 2), (None, None, 20240107, 1), ("o2", "c1", 20240108, 3)]
    fact = spark.createDataFrame(lines, "id_commande string, id_client string, id_temps int, id_region int").selectExpr(
        "*", "1 AS quantite", "0 AS a_retour", "CAST(2.5 AS decimal(10,2)) AS montant_ligne")
    cities = spark.createDataFrame([(1, "R", "A", "Z"), (2, "R", "A", "Z"), (3, None, "B", "Z")],
                                   "id_region int, region_admin string, nom_ville_standard string, zone_geo string")
    days = star.dim_date(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    return marts.sales_by_region(fact, days, cities, 31), marts.monthly_kpis(fact, days, 31)


def test_orders_are_counted_once_per_city_and_month(spark):
    regions, months = views(spark)
    assert {(r.region_admin, r.nom_ville_standard): (r.nb_commandes, float(r.chiffre_affaires)) for r in regions.collect()} == {("R", "A"): (1, 7.5), (None, "B"): (1, 2.5)}
    assert [(r.nb_commandes, r.nb_clients_actifs, float(r.chiffre_affaires)) for r in months.collect()] == [(2, 1, 10.0)]


def test_order_numbers_are_shuffled_without_the_texts_of_their_group(spark, capsys):
    for view in views(spark):
        view.explain()
        shuffles = [s for s in re.findall(r"hashpartitioning\(([^)]*)\)", capsys.readouterr().out) if "id_commande" in s]
        assert shuffles and not any("nom_" in s for s in shuffles)
