"""Customer type-2 history and product type-1 upserts built on the cleaned feeds."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.text import py_strip
from souk.operators import scd
from souk.operators.cities import enrich_geography, harmonize_city
from souk.plans.cleaning import clean_product_entries
from souk.rules import HISTORY_START
from souk.sources.feeds import catalog_entries

log = logging.getLogger(__name__)

TRACKED = ["ville", "segment"]
CUSTOMER_HISTORY_COLUMNS = ["id_client", "version", "ville", "region_admin", "zone_geo", "segment",
                            "date_debut_validite", "date_fin_validite", "est_courant"]
PRODUCT_ATTRIBUTES = ["nom_produit", "categorie", "sous_categorie", "marque", "fournisseur", "prix_catalogue",
                      "tranche_prix", "prix_manquant", "actif"]
PRODUCT_DIMENSION_COLUMNS = ["sk_produit", "id_produit", *PRODUCT_ATTRIBUTES, "last_feed_id"]


def prepare_customer_changes(updates: DataFrame, aliases: DataFrame) -> DataFrame:
    """Change rows with the tracked values normalized; null means unchanged.

    Exact repeats count once. The city is harmonized unless null; the segment is
    stripped, and null or blank keeps the previous one (case kept).
    """
    distinct = updates.select("id_client", "ville", "segment", "effective_date", "batch_id", "exported_at") \
        .dropDuplicates()
    harmonized = harmonize_city(distinct.withColumn("__raw_ville", F.col("ville")), "ville", aliases)
    seg = py_strip(F.col("segment"))
    return harmonized.select(
        "id_client", "effective_date", "exported_at", "batch_id",
        F.when(F.col("__raw_ville").isNotNull(), F.col("ville")).alias("ville"),
        F.when(seg != "", seg).alias("segment"))


def initial_customer_history(dim_customer: DataFrame, start: dt.date = HISTORY_START) -> DataFrame:
    """Version 1 of each customer of the dimension, valid from `start`."""
    return scd.initial_history(dim_customer.select("id_client", *TRACKED), start, TRACKED)


def with_geography(history: DataFrame, cities: DataFrame) -> DataFrame:
    return enrich_geography(history, "ville", cities).select(*CUSTOMER_HISTORY_COLUMNS)


def apply_customer_changes(history: DataFrame, changes: DataFrame, cities: DataFrame) -> DataFrame:
    """Apply prepared changes to a customer history; region and zone follow the city."""
    core = history.select("id_client", "version", *TRACKED, "date_debut_validite", "date_fin_validite",
                          "est_courant")
    applied = scd.apply_type2(core, changes.select("id_client", "effective_date", "exported_at", *TRACKED), TRACKED)
    return with_geography(applied, cities)


def unknown_customer_changes(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Change rows naming customers absent from the history."""
    return changes.join(history.select("id_client").distinct(), "id_client", "left_anti")


def customer_history(dim_customer: DataFrame, updates: DataFrame, aliases: DataFrame,
                     cities: DataFrame) -> DataFrame:
    """The type-2 customer history after the whole change feed."""
    changes = prepare_customer_changes(updates, aliases)
    base = with_geography(initial_customer_history(dim_customer), cities)
    return apply_customer_changes(base, changes, cities)


def customer_region_moves(history: DataFrame) -> DataFrame:
    """Per month and pair of regions, customers whose next version changes region."""
    w = Window.partitionBy("id_client").orderBy("version")
    moves = (history.withColumn("region_depart", F.lag("region_admin").over(w))
             .withColumn("prev_version", F.lag("version").over(w))
             .where((F.col("prev_version") == F.col("version") - 1)
                    & ~F.col("region_depart").eqNullSafe(F.col("region_admin"))))
    return (moves.groupBy(F.trunc("date_debut_validite", "month").alias("mois"), "region_depart",
                          F.col("region_admin").alias("region_arrivee"))
            .agg(F.count_distinct("id_client").alias("nb_clients")))


def product_entries(docs: DataFrame) -> DataFrame:
    """Cleaned catalogue entries in the shape the product upsert takes."""
    clean = clean_product_entries(catalog_entries(docs))
    return clean.select("id_produit", F.col("nom").alias("nom_produit"), "categorie", "sous_categorie", "marque",
                        "fournisseur", F.col("prix_catalogue").try_cast("decimal(10,2)").alias("prix_catalogue"),
                        "tranche_prix", "prix_manquant", "actif", "received_at", "feed_id", "position")


def upsert_products(existing: DataFrame | None, docs: DataFrame) -> DataFrame:
    """Upsert catalogue documents into a stored type-1 product dimension."""
    return scd.apply_type1(existing, product_entries(docs), PRODUCT_ATTRIBUTES)


def product_price_changes(clean_entries: DataFrame) -> DataFrame:
    """Every entry whose cleaned price differs from the product's previous entry."""
    w = Window.partitionBy("id_produit").orderBy("received_at", "feed_id", "position")
    prev = clean_entries.where(F.col("id_produit").isNotNull()).withColumn("old_price",
                                                                           F.lag("prix_catalogue").over(w))
    return prev.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("prix_catalogue"))).select(
        "id_produit", "feed_id", "position", "received_at", "old_price",
        F.col("prix_catalogue").alias("new_price"), "prix_manquant")
