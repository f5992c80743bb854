"""Cleaning of the order, customer and catalogue feeds.

Rule order matters: orders are deduplicated on their raw number
before any validation, so a bad first copy wins over a good later one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.codes import email_is_valid, normalize_gender, normalize_status, parse_active_flag, price_band
from souk.functions.dates import parse_iso_date, parse_order_date
from souk.functions.numbers import finite_number
from souk.functions.text import blank_if_null, lower_strip, py_strip, py_title
from souk.operators.cities import enrich_geography, harmonize_city
from souk.operators.dedup import keep_first, keep_first_of_many
from souk.rules import DEFAULT_SEGMENT, RETURNED_STATUS, UNKNOWN_COURIER, UNKNOWN_NAME
from souk.sources.feeds import catalog_entries

CLEAN_ORDER_COLUMNS = [
    "id_commande", "id_client", "id_produit", "date_commande", "date_livraison", "quantite",
    "prix_unitaire", "statut", "ville_livraison", "mode_paiement", "id_livreur", "montant_ligne", "a_retour",
]

CLEAN_CUSTOMER_COLUMNS = [
    "id_client", "nom", "prenom", "nom_complet", "email", "email_valide", "sexe", "date_naissance", "age",
    "ville", "region_admin", "zone_geo", "segment", "date_inscription", "canal_acquisition",
]

CLEAN_PRODUCT_COLUMNS = [
    "feed_id", "position", "received_at", "id_produit", "nom", "categorie", "sous_categorie", "marque",
    "fournisseur", "origine_pays", "prix_catalogue", "prix_manquant", "tranche_prix", "actif", "date_creation",
]

PRODUCT_LABEL_COLUMNS = ["categorie", "sous_categorie", "marque", "fournisseur", "origine_pays"]

def feed_order() -> list[Column]:
    """Ascending landing position (source_file, line_no): the feed order."""
    return [F.col("source_file").asc(), F.col("line_no").asc()]


# ----------------------------------------------------------------------------- orders

def dedup_orders_first(orders: DataFrame, number: str | None = None) -> DataFrame:
    """One row per raw id_commande (exact text): the first in feed order. `number` adds a
    unique positive integer for each."""
    return keep_first_of_many(orders, "id_commande", ["source_file", "line_no"], number)


def line_amount(quantity: Column, price: Column) -> Column:
    """Line amount rounded to cents, half to even, in double precision."""
    return F.rint(quantity * price * F.lit(100.0)) / F.lit(100.0)


def order_rule_flags(orders: DataFrame) -> DataFrame:
    """Parsed values and per-rule inputs of order rows (nothing dropped)."""
    return (orders
            .withColumn("date_commande_p", parse_order_date("date_commande"))
            .withColumn("date_livraison_p", parse_order_date("date_livraison"))
            .withColumn("quantite_p", finite_number("quantite"))
            .withColumn("prix_unitaire_p", finite_number("prix_unitaire"))
            .withColumn("statut_p", normalize_status("statut")))


def parse_orders(orders: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Order rows with typed values in place of the texts that cleaning parses. Columns named
    in `carry` are kept.

    Parsing happens before the dedup window: each text is parsed once (a filter above
    the window cannot be pushed below it, so the validity checks reuse the parsed
    columns) and the shuffle carries compact dates and doubles instead of raw text.
    """
    return order_rule_flags(orders).select(
        "id_commande", "id_client", "id_produit", "ville_livraison", "mode_paiement", "id_livreur",
        "source_file", "line_no", "date_commande_p", "date_livraison_p", "quantite_p", "prix_unitaire_p", "statut_p",
        *carry)


def clean_orders(orders: DataFrame, aliases: DataFrame, number: str | None = None) -> DataFrame:
    """Dedup, parse dates, harmonize cities, fill couriers, drop bad quantities and
    prices, map statuses, derive the line amount and the return flag. `number` adds a
    unique positive integer for each row."""
    return finish_orders(dedup_orders_first(parse_orders(orders), number), aliases, carry=(number,) if number else ())


def finish_orders(parsed: DataFrame, aliases: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Drop undated rows and bad quantities or prices, harmonize the city, fill the
    courier, derive the amount and the return flag. Columns named in `carry` are kept."""
    kept = parsed.where(F.col("date_commande_p").isNotNull()
                        & (F.col("quantite_p") > 0) & (F.col("prix_unitaire_p") > 0))
    harmonized = harmonize_city(kept, "ville_livraison", aliases)
    return harmonized.select(
        "id_commande", "id_client", "id_produit",
        F.col("date_commande_p").alias("date_commande"),
        F.col("date_livraison_p").alias("date_livraison"),
        F.col("quantite_p").alias("quantite"),
        F.col("prix_unitaire_p").alias("prix_unitaire"),
        F.col("statut_p").alias("statut"),
        "ville_livraison", "mode_paiement",
        F.when(F.col("id_livreur") == "", F.lit(UNKNOWN_COURIER)).otherwise(F.col("id_livreur")).alias("id_livreur"),
        line_amount(F.col("quantite_p"), F.col("prix_unitaire_p")).alias("montant_ligne"),
        (F.col("statut_p") == RETURNED_STATUS).cast("smallint").alias("a_retour"),
        *carry,
    )


# -------------------------------------------------------------------------- customers

def customer_email_key(c: Column | str = "email") -> Column:
    return lower_strip(blank_if_null(F.col(c) if isinstance(c, str) else c))


def dedup_customers_latest(customers: DataFrame) -> DataFrame:
    """One row per lower(strip(email)): latest signup, undated rows last, ties by feed order."""
    keyed = (customers.withColumn("email_key", customer_email_key())
             .withColumn("__signup", parse_iso_date("date_inscription")))
    kept = keep_first(keyed, ["email_key"], [F.col("__signup").desc_nulls_last(), *feed_order()])
    return kept.drop("__signup")


def age_years(birth: Column, as_of: dt.date) -> Column:
    """(as_of - birth) in days / 365.25."""
    return F.datediff(F.lit(as_of), birth) / F.lit(365.25)


def clean_customers(customers: DataFrame, aliases: DataFrame, cities: DataFrame,
                    as_of: dt.date) -> DataFrame:
    """One row per e-mail, gender, plausible birth date and age, e-mail flag,
    harmonized city with region and zone, title-cased names, default segment."""
    return finish_customers(dedup_customers_latest(customers), aliases, cities, as_of)


def finish_customers(deduped: DataFrame, aliases: DataFrame, cities: DataFrame, as_of: dt.date) -> DataFrame:
    """Every cleaning rule after the dedup, on raw rows already reduced to one per e-mail."""
    birth = parse_iso_date("date_naissance")
    years = age_years(birth, as_of)
    plausible = (years >= 0) & (years <= 120)
    staged = deduped.select(
        "id_client", "nom", "prenom", "email", "sexe", "ville", "canal_acquisition", "date_inscription",
        F.when(plausible, birth).alias("__birth"),
        F.when(plausible, F.round(years)).cast("int").alias("age"),
    )
    harmonized = harmonize_city(staged, "ville", aliases)
    enriched = enrich_geography(harmonized, "ville", cities)

    def name(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.lit(UNKNOWN_NAME)).otherwise(py_title(py_strip(F.col(c))))

    return enriched.select(
        "id_client",
        name("nom").alias("nom"),
        name("prenom").alias("prenom"),
        F.concat(name("prenom"), F.lit(" "), name("nom")).alias("nom_complet"),
        "email",
        email_is_valid("email").alias("email_valide"),
        normalize_gender("sexe").alias("sexe"),
        F.col("__birth").alias("date_naissance"),
        "age", "ville", "region_admin", "zone_geo",
        F.lit(DEFAULT_SEGMENT).alias("segment"),
        parse_iso_date("date_inscription").alias("date_inscription"),
        "canal_acquisition",
    )


# ---------------------------------------------------------------------------- products

def clean_product_entries(entries: DataFrame) -> DataFrame:
    """Clean flattened catalogue entries: title-cased labels, active flag, imputed price
    with its flag, price band, creation date. One row per entry, no dedup."""
    price = finite_number("prix_catalogue")
    filled = F.coalesce(price, F.lit(0.0))
    return entries.select(
        "feed_id", "position", "received_at", "id_produit", "nom",
        *[py_title(py_strip(F.col(c))).alias(c) for c in PRODUCT_LABEL_COLUMNS],
        filled.alias("prix_catalogue"),
        price.isNull().cast("smallint").alias("prix_manquant"),
        price_band(filled).alias("tranche_prix"),
        parse_active_flag("actif").alias("actif"),
        parse_iso_date("date_creation").alias("date_creation"),
    ).select(*CLEAN_PRODUCT_COLUMNS)


def clean_products(docs: DataFrame) -> DataFrame:
    """Flatten every catalogue document and clean each product entry."""
    return clean_product_entries(catalog_entries(docs))


def order_rank() -> Column:
    """What dedup_orders_first sorts by, as one value: the smallest wins."""
    return F.struct("source_file", "line_no")


def customer_rank() -> Column:
    """What dedup_customers_latest sorts by, as one value: the smallest wins."""
    signup = parse_iso_date("date_inscription")
    return F.struct(signup.isNull().alias("undated"), (-F.unix_date(signup)).alias("signup"), "source_file", "line_no")


def catalog_rank() -> Column:
    """What latest_catalog_entry sorts by, as one value: the smallest wins."""
    received = F.unix_micros(F.col("received_at").cast("timestamp"))
    return F.struct((-received).alias("received"), (-F.col("feed_id")).alias("feed_id"), (-F.col("position")).alias("position"))


def latest_catalog_entry(clean_entries: DataFrame) -> DataFrame:
    """One row per non-null id_produit: the entry of the latest document
    (received_at, then feed_id, then later position)."""
    return keep_first(clean_entries.where(F.col("id_produit").isNotNull()), ["id_produit"],
                      [F.col("received_at").desc(), F.col("feed_id").desc(), F.col("position").desc()])
