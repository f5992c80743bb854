"""Readers of the four landed feeds, with their required columns.

Each raw table keeps its text exactly as it arrived, except that a missing field
(null) reads as the empty string, like a blank CSV field. The landing position
(source_file, line_no) is kept so that feed order stays a sortable key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_TEXT_COLUMNS = [
    "id_commande", "id_client", "id_produit", "date_commande", "date_livraison", "quantite",
    "prix_unitaire", "statut", "ville_livraison", "mode_paiement", "id_livreur",
]
ORDER_POSITION_COLUMNS = ["source_file", "line_no", "ingested_at"]

CUSTOMER_TEXT_COLUMNS = [
    "id_client", "nom", "prenom", "email", "sexe", "date_naissance", "ville", "date_inscription",
]
CUSTOMER_OPTIONAL_COLUMNS = ["canal_acquisition"]
CUSTOMER_POSITION_COLUMNS = ["source_file", "line_no", "exported_at"]

CITY_COLUMNS = [
    "code_ville", "nom_ville_standard", "province", "region_admin", "zone_geo", "population", "code_postal",
]

PRODUCT_FIELDS = [
    "id_produit", "nom", "categorie", "sous_categorie", "marque", "fournisseur", "prix_catalogue",
    "origine_pays", "date_creation", "actif",
]


class MissingColumnsError(ValueError):
    """A feed lacks columns that its readers require."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a landing folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, required: list[str], feed: str) -> None:
    """Fail before reading any data when a required column is absent (checked by name)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{feed}: missing required columns {missing}")


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)


def scan_orders_feed(raw: DataFrame) -> DataFrame:
    """The order-lines feed: eleven text columns (null -> ""), then the landing position."""
    require_columns(raw, ORDER_TEXT_COLUMNS + ORDER_POSITION_COLUMNS, "orders feed")
    return raw.select(*[_text(c) for c in ORDER_TEXT_COLUMNS], *ORDER_POSITION_COLUMNS)


def scan_customers_feed(raw: DataFrame, keep_nulls: tuple[str, ...] = ()) -> DataFrame:
    """The customer feed: text columns (null -> "", but for those in keep_nulls), optional
    channel, landing position."""
    require_columns(raw, CUSTOMER_TEXT_COLUMNS + CUSTOMER_POSITION_COLUMNS, "customers feed")
    channel = (_text("canal_acquisition") if "canal_acquisition" in raw.columns
               else F.lit(None).cast("string").alias("canal_acquisition"))
    texts = [F.col(c).cast("string").alias(c) if c in keep_nulls else _text(c) for c in CUSTOMER_TEXT_COLUMNS]
    return raw.select(*texts, channel, *CUSTOMER_POSITION_COLUMNS)


def scan_cities(raw: DataFrame) -> DataFrame:
    """The trusted city reference, unchanged; line_no gives file order."""
    require_columns(raw, CITY_COLUMNS + ["line_no"], "city reference")
    return raw.select(*CITY_COLUMNS, "line_no")


def catalog_entries(docs: DataFrame) -> DataFrame:
    """One row per product entry of each catalogue document, with its 0-based position.

    Documents without the root key (null list) or with an empty list yield nothing.
    """
    require_columns(docs, ["feed_id", "source_file", "received_at", "produits"], "catalogue feed")
    exploded = docs.select("feed_id", "source_file", "received_at",
                           F.posexplode("produits").alias("position", "p"))
    return exploded.select("feed_id", "source_file", "received_at", F.col("position").cast("int"),
                           *[F.col(f"p.{f}").cast("string").alias(f) for f in PRODUCT_FIELDS])


def catalog_quarantine(docs: DataFrame) -> DataFrame:
    """Documents that lack the root key, kept aside for review."""
    return docs.where(F.col("produits").isNull()).select("feed_id", "source_file", "received_at")
