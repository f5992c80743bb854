"""Streams of dimension changes: customer change batches into the type-2 history and
catalogue documents into the type-1 product dimension."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souk.plans import history
from souk.session import checkpoint_root
from souk.sinks import Warehouse
from souk.sources.feeds import catalog_quarantine
from souk.streaming import ANY_AGE

log = logging.getLogger(__name__)

CUSTOMER_UPDATE_SCHEMA = ("id_client string, ville string, segment string, effective_date date, batch_id bigint, "
                          "exported_at timestamp_ntz")
CATALOG_SCHEMA = ("feed_id bigint, source_file string, received_at timestamp_ntz, produits array<struct<"
                  "id_produit: string, nom: string, categorie: string, sous_categorie: string, marque: string, "
                  "fournisseur: string, prix_catalogue: string, origine_pays: string, date_creation: string, "
                  "actif: string>>")


class CustomerChangeStream:
    """Apply customer change files, in landing order, to the type-2 history.

    The prepared changes are kept as a log partitioned by micro-batch. After each
    batch, the history of the customers that batch touched is recomputed from their
    initial version and all their logged changes, so a change that arrives after
    later-dated ones takes its date's place exactly; other customers keep their rows.
    Each batch publishes a new history snapshot.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, dim_customer: DataFrame, aliases: DataFrame,
                 cities: DataFrame, warehouse: Warehouse, max_files_per_trigger: int = 6):
        self.spark = spark
        self.landing_dir = landing_dir
        self.dim_customer = dim_customer
        self.aliases = aliases
        self.cities = cities
        self.wh = warehouse
        self.max_files = max_files_per_trigger

    @property
    def log_path(self) -> str:
        return f"{self.wh.root}/customer_change_log"

    def initial(self) -> DataFrame:
        return self.wh.read("dim_client_initial")

    def ensure_started(self) -> None:
        """Publish version 1 of every customer once, before the first batch."""
        if not self.wh.exists("dim_client_initial"):
            self.wh.replace("dim_client_initial",
                            history.with_geography(history.initial_customer_history(self.dim_customer), self.cities))
        if not self.wh.exists("dim_client_history"):
            self.wh.replace("dim_client_history", self.initial())

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        changes = history.prepare_customer_changes(batch, self.aliases)
        changes.write.mode("overwrite").parquet(f"{self.log_path}/batch_id={batch_id}")
        logged = self.spark.read.parquet(self.log_path).where(F.col("batch_id") <= batch_id).drop("batch_id")
        touched = self.spark.read.parquet(f"{self.log_path}/batch_id={batch_id}").select("id_client").distinct()
        current = self.wh.read("dim_client_history")
        base = self.initial().join(touched, "id_client", "left_semi")
        redone = history.apply_customer_changes(base, logged.join(touched, "id_client", "left_semi"), self.cities)
        kept = current.join(touched, "id_client", "left_anti")
        self.wh.replace("dim_client_history", kept.unionByName(redone.select(*kept.columns)),
                        run_id=f"batch-{batch_id}")

    def start(self, checkpoint: str | None = None) -> StreamingQuery:
        checkpoint_root(self.spark)
        self.ensure_started()
        source = (self.spark.readStream.schema(CUSTOMER_UPDATE_SCHEMA)
                  .option("maxFilesPerTrigger", self.max_files).option("maxFileAge", ANY_AGE).parquet(self.landing_dir))
        return (source.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", checkpoint or f"{self.wh.root}/_checkpoint_customers")
                .trigger(availableNow=True).start())

    def history(self) -> DataFrame:
        return self.wh.read("dim_client_history").select(*history.CUSTOMER_HISTORY_COLUMNS)


class CatalogUpsertStream:
    """Upsert catalogue documents, in landing order, into the type-1 product dimension;
    documents without the root key go to a quarantine (one partition per batch)."""

    def __init__(self, spark: SparkSession, landing_dir: str, warehouse: Warehouse, max_files_per_trigger: int = 5):
        self.spark = spark
        self.landing_dir = landing_dir
        self.wh = warehouse
        self.max_files = max_files_per_trigger

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        catalog_quarantine(batch).write.mode("overwrite").parquet(
            f"{self.wh.root}/quarantine_catalogue/batch_id={batch_id}")
        existing = self.wh.read("dim_produit_scd1") if self.wh.exists("dim_produit_scd1") else None
        self.wh.replace("dim_produit_scd1", history.upsert_products(existing, batch), run_id=f"batch-{batch_id}")

    def start(self, checkpoint: str | None = None) -> StreamingQuery:
        checkpoint_root(self.spark)
        source = (self.spark.readStream.schema(CATALOG_SCHEMA)
                  .option("maxFilesPerTrigger", self.max_files).option("maxFileAge", ANY_AGE).parquet(self.landing_dir))
        return (source.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", checkpoint or f"{self.wh.root}/_checkpoint_catalog")
                .trigger(availableNow=True).start())

    def dimension(self) -> DataFrame:
        return self.wh.read("dim_produit_scd1").select(*history.PRODUCT_DIMENSION_COLUMNS)
