"""Customer history and product upsert jobs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.dates import key_to_date
from souk.operators import scd
from souk.plans import history
from souk.plans.build import StarBuilder
from souk.session import new_work_dir
from souk.sinks import Warehouse
from souk.sources.feeds import catalog_quarantine

log = logging.getLogger(__name__)

SNAPSHOT_DAY = dt.date(2024, 6, 30)


def _history(b: StarBuilder) -> DataFrame:
    return history.customer_history(b.clean_customers, b.customer_updates, b.aliases, b.cities)


def scd2_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the customer change feed as type-2 history, written as a new snapshot."""
    b = StarBuilder(spark, tables_dir)
    changes = history.prepare_customer_changes(b.customer_updates, b.aliases)
    unknown = history.unknown_customer_changes(changes, b.customer_ids).count()
    log.info("%d customer changes name unknown customers and were ignored", unknown)
    wh = Warehouse(spark, new_work_dir(spark, "customer-history"))
    wh.replace("dim_client_history", _history(b))
    return wh.read("dim_client_history").select(*history.CUSTOMER_HISTORY_COLUMNS)


def customer_as_of_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension as it stood on 2024-06-30."""
    h = _history(StarBuilder(spark, tables_dir))
    return scd.as_of(h, SNAPSHOT_DAY).select("id_client", "version", "ville", "region_admin", "zone_geo", "segment")


def fact_with_customer_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact line with the customer version valid on its order date."""
    b = StarBuilder(spark, tables_dir)
    facts = b.fact_rows.select("id_commande", "id_client", key_to_date("id_temps").alias("order_date"),
                               "montant_ligne")
    h = _history(b).select("id_client", "date_debut_validite", "date_fin_validite", "version",
                           F.col("ville").alias("ville_client"), "segment")
    j = scd.attach_version(facts, h, "id_client", "order_date", ["version", "ville_client", "segment"])
    return j.select("id_commande", "id_client", "order_date", "version", "ville_client", "segment", "montant_ligne")


def customer_region_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers moving between administrative regions, per month."""
    return history.customer_region_moves(_history(StarBuilder(spark, tables_dir)))


def scd1_product_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every catalogue document into an empty product dimension, written as a new
    snapshot; documents without the root key go to a quarantine."""
    b = StarBuilder(spark, tables_dir)
    wh = Warehouse(spark, new_work_dir(spark, "product-dimension"))
    wh.replace("quarantine_catalogue", catalog_quarantine(b.catalog_docs))
    wh.replace("dim_produit_scd1", history.upsert_products(None, b.catalog_docs))
    return wh.read("dim_produit_scd1").select(*history.PRODUCT_DIMENSION_COLUMNS)


def product_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a product's catalogue price between consecutive entries."""
    return history.product_price_changes(StarBuilder(spark, tables_dir).clean_products)
