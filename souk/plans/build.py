"""Lazy assembly of the whole model from a folder of landed feed tables.

Each attribute is a DataFrame plan, built on first use; nothing runs until an action.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from souk.operators.cities import city_alias_table
from souk.plans import cleaning, star
from souk.rules import DEFAULT_AS_OF
from souk.sources.feeds import read_table, scan_cities, scan_customers_feed, scan_orders_feed


class StarBuilder:
    """Feeds, cleaned tables and star schema of one landing folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF):
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    # feeds
    @cached_property
    def orders_feed(self) -> DataFrame:
        return scan_orders_feed(self.raw("raw_orders"))

    @cached_property
    def customers_feed(self) -> DataFrame:
        return scan_customers_feed(self.raw("raw_customers"))

    @cached_property
    def cities(self) -> DataFrame:
        return scan_cities(self.raw("ref_cities"))

    @cached_property
    def catalog_docs(self) -> DataFrame:
        return self.raw("catalog_feeds")

    @cached_property
    def customer_updates(self) -> DataFrame:
        return self.raw("customer_updates")

    # cleaned tables
    @cached_property
    def aliases(self) -> DataFrame:
        return city_alias_table(self.cities)

    @cached_property
    def clean_orders(self) -> DataFrame:
        return cleaning.clean_orders(self.orders_feed, self.aliases)

    @cached_property
    def clean_customers(self) -> DataFrame:
        named = scan_customers_feed(self.raw("raw_customers"), keep_nulls=("nom", "prenom"))  # a missing name is not a blank one
        return cleaning.clean_customers(named, self.aliases, self.cities, self.as_of)

    @cached_property
    def clean_products(self) -> DataFrame:
        return cleaning.clean_products(self.catalog_docs)

    # star schema
    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark)

    @property
    def calendar_rows(self) -> int:
        return star.calendar_days()

    @cached_property
    def dim_region(self) -> DataFrame:
        return star.dim_region(self.cities)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.clean_customers, self.as_of)

    @cached_property
    def customer_ids(self) -> DataFrame:
        """The id_client values of the customer dimension (without building its keys)."""
        return self.clean_customers.select("id_client")

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.clean_products)

    @cached_property
    def fact_build(self) -> star.FactBuild:
        numbered = cleaning.clean_orders(self.orders_feed, self.aliases, number="id_fait")
        return star.fact_orders(numbered, self.dim_region)

    @property
    def fact(self) -> DataFrame:
        """The fact table with its surrogate key id_fait."""
        return self.fact_build.fact

    @property
    def fact_rows(self) -> DataFrame:
        """Fact rows without the surrogate key, for analytics."""
        return self.fact_build.rows

    def star_tables(self) -> dict[str, DataFrame]:
        """The five warehouse tables under their warehouse names, dimensions first."""
        return {
            "dim_temps": self.dim_date,
            "dim_region": self.dim_region,
            "dim_client": self.dim_customer,
            "dim_produit": self.dim_product,
            "fact_commandes": self.fact,
        }
