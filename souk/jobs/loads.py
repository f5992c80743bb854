"""Warehouse loads: schema creation, full load, append, replace, views, layout.

Each job writes into a fresh folder under the session's shared checkpoint folder and
returns a small report read back from what it wrote.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from souk.plans import cleaning, corrections, exports, publication, star, warehouse
from souk.plans.build import StarBuilder
from souk.session import new_work_dir
from souk.sinks import Warehouse


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, purpose))


def create_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the five typed tables in a new warehouse and report them; creating them
    again changes nothing."""
    wh = _warehouse(spark, "star-schema")
    first = warehouse.create_star_schema(wh)
    again = warehouse.create_star_schema(wh)
    if again.where("created").count():
        raise RuntimeError("creating the star schema twice created tables twice")
    return first


def warehouse_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read, clean and model the four feeds; write five tables and three KPI views."""
    return warehouse.full_load(spark, tables_dir, _warehouse(spark, "warehouse"))


def load_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append one batch of every star table to newly created, empty tables."""
    wh = _warehouse(spark, "append")
    warehouse.create_star_schema(wh)
    return warehouse.load_append(wh, StarBuilder(spark, tables_dir).star_tables(), keyed=True)


def load_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the content of every star table with one batch."""
    wh = _warehouse(spark, "replace")
    warehouse.create_star_schema(wh)
    return warehouse.load_replace(wh, StarBuilder(spark, tables_dir).star_tables())


def _star_only(spark: SparkSession, tables_dir: str, purpose: str) -> Warehouse:
    wh = _warehouse(spark, purpose)
    warehouse.load_replace(wh, StarBuilder(spark, tables_dir).star_tables())
    return wh


def materialize_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the three KPI views over freshly written star tables."""
    return warehouse.materialize_views(_star_only(spark, tables_dir, "views"))


def refresh_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute and replace the three KPI views."""
    wh = _star_only(spark, tables_dir, "refresh")
    warehouse.materialize_views(wh)
    return warehouse.refresh_views(wh)


def fact_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact table by order year and date; rows per year folder."""
    path = new_work_dir(spark, "fact-layout")
    warehouse.write_fact_layout(StarBuilder(spark, tables_dir).fact, path)
    return warehouse.fact_layout_summary(spark, path)


def refresh_order_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact table, then bring it up to the latest status of every order line."""
    b = StarBuilder(spark, tables_dir)
    wh = _warehouse(spark, "statuses")
    wh.replace("fact_commandes", b.fact)
    return corrections.refresh_statuses(wh, b.orders_feed)


def pseudonymized_export(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Write orders and customers for analysts, without names, addresses or real ids.

    Without a secret a new one is drawn, and the export can't be linked with any other.
    """
    b = StarBuilder(spark, tables_dir)
    written = exports.export_pseudonymized(_warehouse(spark, "export"), b.fact, b.dim_customer, secret or secrets.token_hex(32))
    return written.drop("id_fait")


def publish_checked_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the landed order files whose lines all meet the fact table's constraints."""
    b = StarBuilder(spark, tables_dir)
    first = cleaning.dedup_orders_first(cleaning.parse_orders(b.orders_feed))
    named = cleaning.finish_orders(first, b.aliases, carry=("source_file",))
    report = publication.publish_batches(_warehouse(spark, "publication"), star.fact_staging(named, b.dim_region, carry=("source_file",)))
    return report.drop("contraintes")
