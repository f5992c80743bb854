"""Approximate aggregates, sampling, models, identity resolution and fuzzy matching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.dates import parse_iso_date
from souk.functions.text import blank_if_null, lower_strip
from souk.operators import sketches
from souk.operators.fuzzy import nearest_by_edit_distance
from souk.operators.graph import connected_components
from souk.operators.joins import broadcast_bounded
from souk.plans import analytics, demand, models, quality
from souk.plans.build import StarBuilder

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101
RISK_CUTOFF = dt.date(2025, 7, 1)
FORECAST_LAST_KNOWN_MONTH = dt.date(2025, 9, 1)
DEMAND_QUARTER = (dt.date(2025, 10, 1), dt.date(2025, 12, 31))


def _calendar(b: StarBuilder, *cols: str) -> DataFrame:
    return broadcast_bounded(b.dim_date.select("id_temps", *cols), b.calendar_rows)


def approx_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active customers per month (HyperLogLog++)."""
    b = StarBuilder(spark, tables_dir)
    lines = b.fact_rows.join(_calendar(b, "annee", "mois"), "id_temps")
    return sketches.approx_distinct(lines, ["annee", "mois"], "id_client", "nb_clients_estime")


def approx_basket_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per month."""
    b = StarBuilder(spark, tables_dir)
    lines = b.fact_rows.join(_calendar(b, "annee", "mois"), "id_temps")
    return sketches.approx_quantiles(lines, ["annee", "mois"], "montant_ligne", [0.5, 0.9, 0.99],
                                     ["p50", "p90", "p99"])


def approx_distinct_orders_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct orders per city and year."""
    b = StarBuilder(spark, tables_dir)
    lines = (b.fact_rows.join(b.dim_region.select("id_region", "nom_ville_standard"), "id_region")
             .join(_calendar(b, "annee"), "id_temps"))
    return sketches.approx_distinct(lines, ["nom_ville_standard", "annee"], "id_commande", "nb_commandes_estime")


def heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least 1% of all order lines."""
    return sketches.heavy_hitters(StarBuilder(spark, tables_dir).fact_rows, "id_produit", 0.01, "lignes_estimees")


def stratified_order_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible 1% Bernoulli sample of the calendar's order lines in every month."""
    b = StarBuilder(spark, tables_dir)
    lines = b.fact_rows.join(_calendar(b, "annee", "mois"), "id_temps")
    return sketches.bernoulli_sample(lines, ["id_commande"], SAMPLE_FRACTION, SAMPLE_SEED).select(
        "id_commande", "annee", "mois", "id_client", "montant_ligne", "a_retour")


def return_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return probability of the lines ordered from 2025-07-01, learned on earlier lines."""
    b = StarBuilder(spark, tables_dir)
    return models.return_risk_model(b.fact_rows, b.dim_date, b.dim_product, b.dim_region, b.calendar_rows,
                                    RISK_CUTOFF)


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category revenue forecast for 2025-10 to 2025-12 from the months up to 2025-09."""
    b = StarBuilder(spark, tables_dir)
    return models.monthly_revenue_forecast(b.fact_rows, b.dim_date, b.dim_product, b.calendar_rows,
                                           FORECAST_LAST_KNOWN_MONTH)


def customer_kmeans_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behavioural customer segments from k-means on recency, frequency and spending."""
    b = StarBuilder(spark, tables_dir)
    summary = analytics.customer_order_summary(b.fact_rows, b.dim_date, b.customer_ids, b.calendar_rows)
    return models.customer_kmeans_segments(summary, b.as_of)


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids linked by a shared e-mail, or by name and birth date, transitively."""
    feed = StarBuilder(spark, tables_dir).customers_feed
    email = lower_strip(blank_if_null("email"))
    nom, prenom = lower_strip(blank_if_null("nom")), lower_strip(blank_if_null("prenom"))
    birth = parse_iso_date("date_naissance")
    by_email = feed.where(email != "").select(F.col("id_client").alias("id"),
                                              F.concat(F.lit("e:"), email).alias("key"))
    by_person = feed.where((nom != "") & (prenom != "") & birth.isNotNull()).select(
        F.col("id_client").alias("id"),
        F.to_json(F.struct(nom.alias("n"), prenom.alias("p"), birth.cast("string").alias("b"))).alias("key"))
    ids = feed.select(F.col("id_client").alias("id"))
    comp = connected_components(ids, by_email.unionByName(by_person))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(F.col("id").alias("id_client"),
                                                F.col("component").alias("cluster_id"), "cluster_size")


def city_fuzzy_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest standard city (edit distance <= 2) of each unmatched city spelling."""
    b = StarBuilder(spark, tables_dir)
    unmatched = quality.unmatched_city_values(b.orders_feed, b.customers_feed, b.aliases).select("ville")
    return nearest_by_edit_distance(unmatched, "ville", b.cities, "nom_ville_standard", 2)


def customer_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected and real orders of every known customer in the last quarter of the data."""
    b = StarBuilder(spark, tables_dir)
    return demand.forecast_orders(b.fact_rows, b.dim_date, *DEMAND_QUARTER)
