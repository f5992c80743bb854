"""Data-quality audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from souk.plans import corrections, quality
from souk.plans.build import StarBuilder
from souk.plans.star import dim_customer_rows, dim_product_rows, orphan_customer_ids
from souk.session import new_work_dir
from souk.sinks import Warehouse

log = logging.getLogger(__name__)


def blank_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly blank values per text column of the raw order, customer and city feeds."""
    b = StarBuilder(spark, tables_dir)
    return quality.blank_profile({"raw_orders": b.raw("raw_orders"), "raw_customers": b.raw("raw_customers"),
                                  "ref_cities": b.raw("ref_cities")})


def rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, hit and out of every cleaning rule."""
    b = StarBuilder(spark, tables_dir)
    return quality.rule_audit(b.orders_feed, b.customers_feed, b.clean_products, b.customer_ids, b.as_of)


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star rows that the typed warehouse tables would reject."""
    b = StarBuilder(spark, tables_dir)
    return quality.constraint_violations({
        "dim_temps": b.dim_date, "dim_region": b.dim_region, "dim_client": dim_customer_rows(b.clean_customers, b.as_of),
        "dim_produit": dim_product_rows(b.clean_products), "fact_commandes": b.fact_build.staged.drop("id_fait")})


def orphan_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact customer ids missing from the customer dimension."""
    b = StarBuilder(spark, tables_dir)
    return orphan_customer_ids(b.fact_rows, b.customer_ids)


def orphan_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact products missing from the product dimension."""
    b = StarBuilder(spark, tables_dir)
    return quality.orphan_product_lines(b.fact_rows, b.dim_product)


def duplicate_order_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order numbers on several rows and whether their copies disagree."""
    return quality.duplicate_order_conflicts(StarBuilder(spark, tables_dir).raw("raw_orders"))


def email_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized e-mails shared by several customer ids."""
    return quality.email_collisions(StarBuilder(spark, tables_dir).customers_feed)


def unmatched_city_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City spellings that no alias matched, with their usage."""
    b = StarBuilder(spark, tables_dir)
    return quality.unmatched_city_values(b.orders_feed, b.customers_feed, b.aliases)


def price_deviation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines priced far from the product's catalogue price."""
    b = StarBuilder(spark, tables_dir)
    return quality.price_deviation_audit(b.fact_rows, b.dim_product)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: rows, late rows and unparsed order dates."""
    return quality.late_arrival_profile(StarBuilder(spark, tables_dir).orders_feed)


def lost_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per month that the fact table lacks, as it holds one line per order number."""
    b = StarBuilder(spark, tables_dir)
    return corrections.lost_order_lines(b.orders_feed, b.aliases, b.dim_region, b.dim_date)


def reattach_duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order line with the customer for whom it counts, once e-mail duplicates are removed."""
    b = StarBuilder(spark, tables_dir)
    wh = Warehouse(spark, new_work_dir(spark, "reattached"))
    wh.replace("rattachements", corrections.reattach_duplicates(b.fact_rows, b.customers_feed, b.customer_ids))
    attached = wh.read("rattachements")
    log.info("%d customer ids are still orphaned", attached.where("client_rattache IS NULL").select("id_client").distinct().count())
    return attached
