"""Star schema: calendar, city, customer and product dimensions around the order-line fact."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.dates import calendar_key
from souk.functions.numbers import finite_number
from souk.operators.cities import region_keys
from souk.operators.keys import assign_unique_keys, ordinal_key
from souk.operators.projection import project_available
from souk.plans.cleaning import latest_catalog_entry
from souk.rules import CALENDAR_END, CALENDAR_START, DECIMAL_10_2_LIMIT, RAMADAN_PERIODS

DIM_DATE_COLUMNS = [
    "id_temps", "date_complete", "jour", "mois", "nom_mois", "trimestre", "annee", "semaine",
    "jour_semaine", "nom_jour", "est_weekend", "est_ramadan",
]
DIM_REGION_COLUMNS = [
    "id_region", "code_ville", "nom_ville_standard", "province", "region_admin", "zone_geo",
    "population", "code_postal",
]
DIM_CUSTOMER_COLUMNS = [
    "sk_client", "id_client", "nom_complet", "nom", "prenom", "email", "email_valide", "sexe", "age",
    "ville", "region_admin", "zone_geo", "segment", "date_inscription", "canal_acquisition",
    "date_debut_validite", "date_fin_validite", "est_courant", "version",
]
DIM_PRODUCT_COLUMNS = [
    "sk_produit", "id_produit", "nom_produit", "categorie", "sous_categorie", "marque", "fournisseur",
    "origine_pays", "prix_catalogue", "tranche_prix", "prix_manquant", "actif", "date_creation",
]
FACT_COLUMNS = [
    "id_fait", "id_commande", "id_client", "id_produit", "id_temps", "id_region", "quantite",
    "prix_unitaire", "montant_ligne", "statut_commande", "mode_paiement", "ville_livraison",
    "id_livreur", "date_livraison", "a_retour",
]


def calendar_days(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> int:
    return (end - start).days + 1


def in_periods(d, periods: list[tuple[dt.date, dt.date]]):
    cond = F.lit(False)
    for lo, hi in periods:
        cond = cond | d.between(F.lit(lo), F.lit(hi))
    return cond


def flag_periods(df: DataFrame, date_col: str, periods: DataFrame, out: str) -> DataFrame:
    """Add `out` = 1 when date_col falls inside any inclusive [start, end] period of a
    periods table (columns start, end), else 0.

    Each period is expanded into its days and overlapping periods collapse to one day
    row, so the flag is an equi-join on the date rather than a range join; the join
    adds no rows.
    """
    days = (periods.select(F.explode(F.sequence(F.col("start"), F.col("end"))).alias("__pd"))
            .distinct().withColumn("__pf", F.lit(1)))
    joined = df.join(days, F.col(date_col) == F.col("__pd"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__pf"), F.lit(0)).cast("smallint")).drop("__pd", "__pf")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
             ramadan: list[tuple[dt.date, dt.date]] = RAMADAN_PERIODS) -> DataFrame:
    """One row per day from start to end inclusive, with calendar attributes.

    Weeks are ISO weeks paired with the calendar year; weekdays run Monday 1 to
    Sunday 7; month and day names are English.
    """
    d = F.col("date_complete")
    days = spark.range(calendar_days(start, end)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_complete"))
    return days.select(
        calendar_key(d).alias("id_temps"),
        d,
        F.dayofmonth(d).cast("smallint").alias("jour"),
        F.month(d).cast("smallint").alias("mois"),
        F.date_format(d, "MMMM").alias("nom_mois"),
        F.quarter(d).cast("smallint").alias("trimestre"),
        F.year(d).cast("smallint").alias("annee"),
        F.weekofyear(d).cast("smallint").alias("semaine"),
        (F.weekday(d) + 1).cast("smallint").alias("jour_semaine"),
        F.date_format(d, "EEEE").alias("nom_jour"),
        (F.weekday(d) >= 5).cast("smallint").alias("est_weekend"),
        in_periods(d, ramadan).cast("smallint").alias("est_ramadan"),
    )


def dim_region(cities: DataFrame) -> DataFrame:
    """City dimension numbered 1..N in file order, with integer population and postcode."""
    typed = cities.select(
        "line_no", "code_ville", "nom_ville_standard", "province", "region_admin", "zone_geo",
        F.coalesce(finite_number("population"), F.lit(0.0)).try_cast("int").alias("population"),
        F.coalesce(finite_number("code_postal"), F.lit(0.0)).try_cast("int").alias("code_postal"),
    )
    return ordinal_key(typed, "id_region", ["line_no"]).select(*DIM_REGION_COLUMNS)


CUSTOMER_ATTRIBUTES = ["id_client", "nom_complet", "nom", "prenom", "email", "email_valide", "sexe", "age", "ville",
                       "region_admin", "zone_geo", "segment", "date_inscription", "canal_acquisition"]


def dim_customer_rows(clean_customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Initial type-2 rows (no key yet): attributes, valid from as_of, current, version 1.

    The acquisition channel is optional in the feed; when absent it is null."""
    attrs = project_available(clean_customers, CUSTOMER_ATTRIBUTES, fill_missing={"canal_acquisition": "string"})
    return attrs.select(
        *CUSTOMER_ATTRIBUTES,
        F.lit(as_of).alias("date_debut_validite"),
        F.lit(None).cast("date").alias("date_fin_validite"),
        F.lit(True).alias("est_courant"),
        F.lit(1).cast("smallint").alias("version"),
    )


def dim_customer(clean_customers: DataFrame, as_of: dt.date, start_key: int = 0) -> DataFrame:
    """Initial type-2 customer dimension with surrogate keys."""
    return assign_unique_keys(dim_customer_rows(clean_customers, as_of), "sk_client", start_key).select(
        *DIM_CUSTOMER_COLUMNS)


def dim_product_rows(clean_entries: DataFrame) -> DataFrame:
    """Latest catalogue values per product (no key yet); price still a double."""
    return product_attributes(latest_catalog_entry(clean_entries))


def product_attributes(latest: DataFrame) -> DataFrame:
    """The dimension's columns (no key yet) of clean entries, one per product."""
    return project_available(
        latest, ["id_produit", "nom", "categorie", "sous_categorie", "marque", "fournisseur", "origine_pays",
                 "prix_catalogue", "tranche_prix", "prix_manquant", "actif", "date_creation", "feed_id"],
        renames={"nom": "nom_produit"})


def to_money(c) -> "F.Column":
    """A double amount as decimal(10,2); null when it does not fit."""
    return c.try_cast("decimal(10,2)")


def dim_product_unkeyed(latest: DataFrame) -> DataFrame:
    """Rows of the product dimension without their surrogate key."""
    return product_attributes(latest).withColumn("prix_catalogue", to_money(F.col("prix_catalogue"))).drop("feed_id")


def dim_product(clean_entries: DataFrame, start_key: int = 0) -> DataFrame:
    """Product dimension: one row per product with its latest catalogue values."""
    return assign_unique_keys(dim_product_unkeyed(latest_catalog_entry(clean_entries)), "sk_produit", start_key, order_cols=["id_produit"]).select(
        *DIM_PRODUCT_COLUMNS)


@dataclass
class FactBuild:
    """The fact table, its rows before surrogate keys, the quarantine and the staged rows.

    `rows` carries every fact column but id_fait; analytics that never read the key
    use it and skip the key assignment.
    """

    staged: DataFrame
    rows: DataFrame
    fact: DataFrame
    quarantine: DataFrame


def fact_staging(clean_orders: DataFrame, dim_region_df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean order rows with their date and city keys, amounts still in double precision."""
    keyed = region_keys(clean_orders, "ville_livraison", dim_region_df)
    return keyed.select(
        "id_commande", "id_client", "id_produit",
        calendar_key("date_commande").alias("id_temps"),
        "id_region",
        F.bround("quantite", 0).try_cast("int").alias("quantite"),
        "prix_unitaire", "montant_ligne",
        F.col("statut").alias("statut_commande"),
        "mode_paiement", "ville_livraison", "id_livreur", "date_livraison", "a_retour", *carry,
    )


def fits_decimal(staged: DataFrame):
    return (F.abs(F.col("prix_unitaire")) < DECIMAL_10_2_LIMIT) & (F.abs(F.col("montant_ligne")) < DECIMAL_10_2_LIMIT)


def refused_rows(staged: DataFrame) -> DataFrame:
    """Staged rows that don't fit decimal(10,2), for the quarantine."""
    return staged.where(~fits_decimal(staged)).drop("id_fait")


def typed_fact_rows(staged: DataFrame, columns: list[str] = FACT_COLUMNS[1:]) -> DataFrame:
    """Staged rows that fit decimal(10,2), with money as decimal(10,2) (by default without a key)."""
    return (staged.where(fits_decimal(staged))
            .withColumn("prix_unitaire", to_money(F.col("prix_unitaire")))
            .withColumn("montant_ligne", to_money(F.col("montant_ligne")))
            .select(*columns))


def fact_from_staged(staged: DataFrame, start_key: int = 0) -> DataFrame:
    """The fact table, with surrogate keys, from staged rows. Rows that were numbered when they
    were cleaned keep their numbers, which saves a shuffle of the whole table."""
    if "id_fait" in staged.columns:
        return typed_fact_rows(staged, FACT_COLUMNS).withColumn("id_fait", F.col("id_fait") + start_key)
    typed = typed_fact_rows(staged)
    return assign_unique_keys(typed, "id_fait", start_key,
                              order_cols=["id_commande", "id_produit", "id_client"]).select(*FACT_COLUMNS)


def fact_orders(clean_orders: DataFrame, dim_region_df: DataFrame, start_key: int = 0) -> FactBuild:
    """Order-line fact: date key, city key (-1 when unknown), warehouse types.

    Rows whose price or amount does not fit decimal(10,2) go to the quarantine.
    """
    staged = fact_staging(clean_orders, dim_region_df, carry=("id_fait",) if "id_fait" in clean_orders.columns else ())
    return FactBuild(staged=staged, rows=typed_fact_rows(staged), fact=fact_from_staged(staged, start_key),
                     quarantine=refused_rows(staged))


def orphan_customer_ids(fact: DataFrame, dim_customer_df: DataFrame) -> DataFrame:
    """Distinct fact id_client values with no row in the customer dimension, with their line counts."""
    known = dim_customer_df.select("id_client").distinct()
    return fact.groupBy("id_client").agg(F.count(F.lit(1)).alias("nb_lignes")).join(known, "id_client", "left_anti")
