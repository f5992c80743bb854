"""Cleaned tables and the star schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.keys import assign_dense_keys
from souk.operators.cities import region_keys
from souk.plans.build import StarBuilder
from souk.plans.cleaning import CLEAN_CUSTOMER_COLUMNS, CLEAN_ORDER_COLUMNS
from souk.plans.star import fact_from_staged, fits_decimal, refused_rows
from souk.sinks import Warehouse
from souk.session import new_work_dir

log = logging.getLogger(__name__)


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned order lines."""
    return StarBuilder(spark, tables_dir).clean_orders.select(*CLEAN_ORDER_COLUMNS)


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned customers, one per e-mail."""
    return StarBuilder(spark, tables_dir).clean_customers.select(*CLEAN_CUSTOMER_COLUMNS)


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned product entry of the catalogue documents."""
    return StarBuilder(spark, tables_dir).clean_products


def enrich_customer_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each harmonized customer city with its region, zone and customer count."""
    cc = StarBuilder(spark, tables_dir).clean_customers
    return cc.groupBy("ville", "region_admin", "zone_geo").agg(F.count(F.lit(1)).alias("nb_clients"))


def order_region_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean order line with the key of its delivery city (-1 when unknown)."""
    b = StarBuilder(spark, tables_dir)
    return region_keys(b.clean_orders.select("id_commande", "ville_livraison"), "ville_livraison", b.dim_region)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar dimension (2019-2030)."""
    return StarBuilder(spark, tables_dir).dim_date


def dim_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city dimension."""
    return StarBuilder(spark, tables_dir).dim_region


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The initial type-2 customer dimension."""
    return StarBuilder(spark, tables_dir).dim_customer


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension with the latest catalogue values."""
    return StarBuilder(spark, tables_dir).dim_product


def fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-line fact table; rows whose amounts overflow decimal(10,2) are written
    to a quarantine table. The keyed order lines are staged once, then split."""
    b = StarBuilder(spark, tables_dir)
    wh = Warehouse(spark, new_work_dir(spark, "fact"))
    wh.replace("_staging_fact", b.fact_build.staged)
    staged = wh.read("_staging_fact")
    wh.replace("quarantine_fact", refused_rows(staged))
    orphans = (staged.where(fits_decimal(staged)).select("id_client").distinct()
               .join(b.customer_ids, "id_client", "left_anti").count())
    log.info("fact rows name %d customer ids absent from the customer dimension", orphans)
    return fact_from_staged(staged)


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys 1..N for the clean customers as a batch appended to an empty table."""
    batch = StarBuilder(spark, tables_dir).clean_customers.select("id_client", "email", "date_inscription")
    return assign_dense_keys(batch, "sk", 0).select("id_client", "email", "date_inscription", "sk")
