"""KPI views over the star schema.

The calendar is broadcast: its row count follows from its date range. City and
product dimensions are left to the planner, which broadcasts them while their size
estimate stays under spark.sql.autoBroadcastJoinThreshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.numbers import mean_double, money_sum, rate_pct
from souk.operators.joins import broadcast_bounded

CITY_KEYS = ["region_admin", "nom_ville_standard", "zone_geo"]
SALES_BY_REGION_KEYS = ["region_admin", "nom_ville_standard", "zone_geo", "annee", "mois", "nom_mois",
                        "trimestre", "est_ramadan"]
CATEGORY_KEYS = ["categorie", "sous_categorie", "marque", "tranche_prix", "annee", "mois", "est_ramadan"]
MONTHLY_KEYS = ["annee", "mois", "nom_mois", "trimestre", "est_ramadan"]


def with_calendar(fact: DataFrame, dim_date: DataFrame, calendar_rows: int, cols: list[str]) -> DataFrame:
    """Inner join of fact rows to the calendar attributes they need."""
    cal = broadcast_bounded(dim_date.select("id_temps", *cols), calendar_rows)
    return fact.join(cal, "id_temps", "inner")


def with_cities(df: DataFrame, dim_region: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join to the city attributes on id_region."""
    return df.join(dim_region.select("id_region", *cols), "id_region", "inner")


def with_products(df: DataFrame, dim_product: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join to the product attributes on id_produit."""
    return df.join(dim_product.select("id_produit", *cols), "id_produit", "inner")


def with_group_number(reference: DataFrame, cols: list[str], number: str) -> DataFrame:
    """Number the combinations of the columns in a bounded reference table (one task numbers them).

    Distinct counts shuffle about one row per order. They group by these numbers, and the few
    resulting rows get the texts back.
    """
    return reference.withColumn(number, F.dense_rank().over(Window.orderBy(*cols)))


def _orders() -> "F.Column":
    """Distinct orders. The filter, which drops nothing that counts, has Spark add up the sums of
    the same aggregation apart from the order numbers."""
    return F.expr("count(DISTINCT id_commande) FILTER (WHERE id_commande IS NOT NULL)").alias("nb_commandes")


def _returns(n_rows_col: str = "__n") -> list:
    return [F.sum("a_retour").cast("bigint").alias("nb_retours"), F.count(F.lit(1)).alias(n_rows_col)]


def sales_by_region(fact: DataFrame, dim_date: DataFrame, dim_region: DataFrame, calendar_rows: int) -> DataFrame:
    """Sales per city, month and Ramadan flag."""
    periods = with_group_number(dim_date, MONTHLY_KEYS, "__period")
    cities = with_group_number(dim_region, CITY_KEYS, "__city")
    joined = with_cities(with_calendar(fact, periods, calendar_rows, ["__period"]), cities, ["__city"])
    agg = joined.groupBy("__period", "__city").agg(
        _orders(),
        money_sum("montant_ligne").alias("chiffre_affaires"),
        mean_double("montant_ligne").alias("panier_moyen"),
        F.sum("quantite").cast("bigint").alias("total_articles"),
        *_returns())
    named = (agg.join(broadcast_bounded(periods.select("__period", *MONTHLY_KEYS).distinct(), calendar_rows), "__period")
             .join(cities.select("__city", *CITY_KEYS).distinct(), "__city"))
    return named.select(*SALES_BY_REGION_KEYS, "nb_commandes", "chiffre_affaires", "panier_moyen",
                      "total_articles", "nb_retours", rate_pct(F.col("nb_retours"), F.col("__n")).alias("taux_retour_pct"))


def product_months(fact: DataFrame, dim_date: DataFrame, calendar_rows: int) -> DataFrame:
    """Sales per product, month and Ramadan flag: sums that add up to any grouping of products."""
    dated = with_calendar(fact, dim_date, calendar_rows, ["annee", "mois", "est_ramadan"])
    return dated.groupBy("id_produit", "annee", "mois", "est_ramadan").agg(
        F.sum("quantite").cast("bigint").alias("quantite"), money_sum("montant_ligne").alias("montant_ligne"),
        F.sum("a_retour").cast("bigint").alias("a_retour"), F.count(F.lit(1)).alias("lignes"))


def category_performance(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                         calendar_rows: int) -> DataFrame:
    """Sales per category, subcategory, brand, price band, month and Ramadan flag."""
    return category_sales(product_months(fact, dim_date, calendar_rows), dim_product)


def category_sales(months: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The category view from the sales per product and month."""
    joined = with_products(months, dim_product, ["categorie", "sous_categorie", "marque", "tranche_prix"])
    agg = joined.groupBy(*CATEGORY_KEYS).agg(
        F.sum("quantite").cast("bigint").alias("total_quantite"),
        F.sum("montant_ligne").cast("decimal(20,2)").alias("chiffre_affaires"),
        F.sum("a_retour").cast("bigint").alias("nb_retours"), F.sum("lignes").alias("__n"))
    return agg.select(*CATEGORY_KEYS, "total_quantite", "chiffre_affaires", "nb_retours",
                      rate_pct(F.col("nb_retours"), F.col("__n")).alias("taux_retour_pct"))


def monthly_kpis(fact: DataFrame, dim_date: DataFrame, calendar_rows: int) -> DataFrame:
    """Overall sales per month and Ramadan flag; unknown cities and customers count."""
    periods = with_group_number(dim_date, MONTHLY_KEYS, "__period")
    agg = with_calendar(fact, periods, calendar_rows, ["__period"]).groupBy("__period").agg(
        F.count_distinct("id_commande").alias("nb_commandes"),
        F.count_distinct("id_client").alias("nb_clients_actifs"),
        money_sum("montant_ligne").alias("chiffre_affaires"),
        mean_double("montant_ligne").alias("panier_moyen"),
        *_returns())
    named = agg.join(broadcast_bounded(periods.select("__period", *MONTHLY_KEYS).distinct(), calendar_rows), "__period")
    return named.select(*MONTHLY_KEYS, "nb_commandes", "nb_clients_actifs", "chiffre_affaires", "panier_moyen",
                      "nb_retours", rate_pct(F.col("nb_retours"), F.col("__n")).alias("taux_retour_pct"))
