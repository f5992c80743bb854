"""Analytics over the star schema: time series, customers, products, couriers.

All functions take star tables as DataFrames. The calendar is broadcast (its size
follows from its date range); other dimensions are joined as the planner decides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.dates import key_to_date
from souk.functions.numbers import half_up_pct, money_sum, rate_pct, round_half_up
from souk.functions.text import blank_if_null, lower_strip
from souk.operators.joins import broadcast_bounded
from souk.operators.ranking import global_ordinal
from souk.rules import UNKNOWN_REGION
from souk.session import checkpoint_root


def _cal(dim_date: DataFrame, calendar_rows: int, *cols: str) -> DataFrame:
    return broadcast_bounded(dim_date.select("id_temps", *cols), calendar_rows)


def order_lines_enriched(fact: DataFrame, dim_date: DataFrame, dim_region: DataFrame, dim_product: DataFrame,
                         calendar_rows: int) -> DataFrame:
    """Each fact line with calendar, city and product attributes (inner joins)."""
    j = (fact.join(_cal(dim_date, calendar_rows, "date_complete", "annee", "mois", "est_ramadan"), "id_temps")
         .join(dim_region.select("id_region", "nom_ville_standard", "region_admin", "zone_geo"), "id_region")
         .join(dim_product.select("id_produit", "categorie", "sous_categorie", "marque", "tranche_prix"), "id_produit"))
    return j.select("id_commande", "id_client", "id_produit", "date_complete", "annee", "mois", "est_ramadan",
                    "nom_ville_standard", "region_admin", "zone_geo", "categorie", "sous_categorie", "marque",
                    "tranche_prix", "quantite", "montant_ligne", "statut_commande", "a_retour")


def daily_revenue(fact: DataFrame, dim_date: DataFrame, calendar_rows: int) -> DataFrame:
    """Daily series from the first to the last calendar day with sales; empty days are 0."""
    per_day = (fact.join(_cal(dim_date, calendar_rows), "id_temps")
               .groupBy("id_temps").agg(F.count(F.lit(1)).alias("nb_lignes"),
                                        F.count_distinct("id_commande").alias("nb_commandes"),
                                        money_sum("montant_ligne").alias("chiffre_affaires")))
    lo, hi = per_day.select(F.min("id_temps")).scalar(), per_day.select(F.max("id_temps")).scalar()
    days = dim_date.where(F.col("id_temps").between(lo, hi)).select("id_temps", "date_complete", "est_weekend",
                                                                     "est_ramadan")
    return (days.join(per_day, "id_temps", "left")
            .select("id_temps", "date_complete", "est_weekend", "est_ramadan",
                    F.coalesce("nb_lignes", F.lit(0)).cast("bigint").alias("nb_lignes"),
                    F.coalesce("nb_commandes", F.lit(0)).cast("bigint").alias("nb_commandes"),
                    F.coalesce("chiffre_affaires", F.lit(0)).cast("decimal(20,2)").alias("chiffre_affaires")))


def monthly_revenue(fact: DataFrame, dim_date: DataFrame, calendar_rows: int) -> DataFrame:
    """Revenue per calendar month with at least one fact row."""
    return (fact.join(_cal(dim_date, calendar_rows, "annee", "mois"), "id_temps")
            .groupBy("annee", "mois").agg(money_sum("montant_ligne").alias("chiffre_affaires")))


def revenue_ytd(fact: DataFrame, dim_date: DataFrame, calendar_rows: int) -> DataFrame:
    """Monthly revenue with its running total from January within each year."""
    m = monthly_revenue(fact, dim_date, calendar_rows)
    w = Window.partitionBy("annee").orderBy("mois").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select("annee", "mois", "chiffre_affaires",
                    F.sum("chiffre_affaires").over(w).cast("decimal(20,2)").alias("cumul_annee"))


def yoy_monthly_growth(fact: DataFrame, dim_date: DataFrame, calendar_rows: int) -> DataFrame:
    """Monthly revenue against the same month of the previous year, growth in percent."""
    m = monthly_revenue(fact, dim_date, calendar_rows)
    prev = m.select((F.col("annee") + 1).cast("smallint").alias("annee"), "mois",
                    F.col("chiffre_affaires").alias("chiffre_affaires_n_1"))
    j = m.join(prev, ["annee", "mois"], "left")
    growth = F.when(F.col("chiffre_affaires_n_1") != 0,
                    round_half_up(F.lit(100) * (F.col("chiffre_affaires") - F.col("chiffre_affaires_n_1"))
                                  / F.col("chiffre_affaires_n_1"), 2, 12))
    return j.select("annee", "mois", "chiffre_affaires", "chiffre_affaires_n_1", growth.alias("croissance_pct"))


def courier_performance(fact: DataFrame, dim_date: DataFrame, calendar_rows: int) -> DataFrame:
    """Per courier: lines, delivered, returned, cancelled, revenue, mean delivery days."""
    j = fact.join(_cal(dim_date, calendar_rows, "date_complete"), "id_temps", "left")
    delay = F.datediff("date_livraison", "date_complete")
    ok_delay = F.when(delay >= 0, delay)
    return j.groupBy("id_livreur").agg(
        F.count(F.lit(1)).alias("nb_lignes"),
        F.count_if(F.col("statut_commande") == "livree").alias("livrees"),
        F.count_if(F.col("statut_commande") == "retournee").alias("retournees"),
        F.count_if(F.col("statut_commande") == "annulee").alias("annulees"),
        money_sum("montant_ligne").alias("chiffre_affaires"),
        F.avg(ok_delay).cast("double").alias("delai_moyen_jours"))


def delivery_lead_times(fact: DataFrame, dim_date: DataFrame, dim_region: DataFrame, calendar_rows: int) -> DataFrame:
    """Delivery days per region and order year: count, min, exact p50 and p90, max.

    Rows are first counted per (group, day count) with map-side combining; the exact
    percentile (smallest d with at least q of the rows at or below it) is then read
    from cumulative counts over these few rows per group.
    """
    j = (fact.join(_cal(dim_date, calendar_rows, "date_complete", "annee"), "id_temps")
         .join(dim_region.select("id_region", "region_admin"), "id_region", "left")
         .withColumn("region_admin", F.coalesce("region_admin", F.lit(UNKNOWN_REGION)))
         .withColumn("d", F.datediff("date_livraison", "date_complete"))
         .where(F.col("d") >= 0))
    keys = ["region_admin", "annee"]
    counts = j.groupBy(*keys, "d").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*keys)
    cum = counts.select(*keys, "d", "c",
                        F.sum("c").over(w.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow))
                        .alias("cum"), F.sum("c").over(w).alias("n"))

    def first_reaching(num: int, den: int):
        # cum / n >= num / den, in integers
        return F.min(F.when(F.col("cum") * den >= F.col("n") * num, F.col("d")))

    return cum.groupBy(*keys).agg(
        F.max("n").cast("bigint").alias("n"),
        F.min("d").cast("int").alias("min_jours"),
        first_reaching(1, 2).cast("int").alias("p50_jours"),
        first_reaching(9, 10).cast("int").alias("p90_jours"),
        F.max("d").cast("int").alias("max_jours"))


def payment_mix_by_month(fact: DataFrame, dim_date: DataFrame, calendar_rows: int) -> DataFrame:
    """Monthly revenue per payment mode with its share of the month."""
    per = (fact.join(_cal(dim_date, calendar_rows, "annee", "mois"), "id_temps")
           .groupBy("annee", "mois", "mode_paiement")
           .agg(F.count(F.lit(1)).alias("nb_lignes"), money_sum("montant_ligne").alias("chiffre_affaires")))
    month_total = F.sum("chiffre_affaires").over(Window.partitionBy("annee", "mois"))
    share = F.when(month_total != 0, round_half_up(F.lit(100) * F.col("chiffre_affaires") / month_total, 2, 5))
    return per.select("annee", "mois", "mode_paiement", "nb_lignes", "chiffre_affaires", share.alias("part_pct"))


def customer_order_summary(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame,
                           calendar_rows: int) -> DataFrame:
    """Per fact customer id: first and last order, orders, lines, revenue, returns, known."""
    per = (fact.join(_cal(dim_date, calendar_rows, "date_complete"), "id_temps")
           .groupBy("id_client").agg(
               F.min("date_complete").alias("first_order"), F.max("date_complete").alias("last_order"),
               F.count_distinct("id_commande").alias("nb_commandes"), F.count(F.lit(1)).alias("nb_lignes"),
               money_sum("montant_ligne").alias("chiffre_affaires"),
               F.sum("a_retour").cast("bigint").alias("nb_retours")))
    known = dim_customer.select("id_client").distinct().withColumn("connu", F.lit(True))
    return (per.join(known, "id_client", "left")
            .withColumn("connu", F.coalesce("connu", F.lit(False))))


def quintile(rank_col: str, n_col: str, groups: int = 5):
    """Group 1..groups of a 1-based rank among n rows; earlier groups take the extra rows."""
    r, n = F.col(rank_col), F.col(n_col)
    q = F.floor(n / groups)
    rem = n - q * groups
    big = rem * (q + 1)
    return F.when(r <= big, F.floor((r - 1) / (q + 1)) + 1).otherwise(rem + F.floor((r - big - 1) / q) + 1).cast("int")


def rfm_scores(summary: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 = best) and their code.

    Ranks are computed with a distributed sort (range partitioning plus per-partition
    offsets), never a single-task window.
    """
    base = summary.select("id_client", F.datediff(F.lit(as_of), "last_order").cast("int").alias("recence_jours"),
                          F.col("nb_commandes").alias("frequency"), F.col("chiffre_affaires").alias("monetary"))
    checkpoint_root(base.sparkSession)
    base = base.checkpoint()  # the count and all three rankings read it
    n = base.select(F.count(F.lit(1))).scalar()
    scored = base
    for score, order in (("r_score", [F.col("recence_jours").desc(), F.col("id_client").asc()]),
                         ("f_score", [F.col("frequency").asc(), F.col("id_client").asc()]),
                         ("m_score", [F.col("monetary").asc(), F.col("id_client").asc()])):
        ranked = global_ordinal(base.select("id_client", "recence_jours", "frequency", "monetary"), order, "__r")
        part = ranked.withColumn("__n", n).select("id_client", quintile("__r", "__n").alias(score))
        scored = scored.join(part, "id_client")
    return scored.select("id_client", "recence_jours", "r_score", "f_score", "m_score",
                         (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).alias("rfm"))


def top_products_by_region(fact: DataFrame, dim_region: DataFrame, top: int = 5) -> DataFrame:
    """The `top` products by revenue in each administrative region (ties by id)."""
    per = (fact.join(dim_region.select("id_region", "region_admin"), "id_region")
           .groupBy("region_admin", "id_produit")
           .agg(money_sum("montant_ligne").alias("chiffre_affaires"), F.count(F.lit(1)).alias("nb_lignes")))
    w = Window.partitionBy("region_admin").orderBy(F.col("chiffre_affaires").desc(), F.col("id_produit").asc())
    return (per.withColumn("rang", F.row_number().over(w)).where(F.col("rang") <= top)
            .select("region_admin", "rang", "id_produit", "chiffre_affaires", "nb_lignes"))


def ramadan_uplift(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, calendar_rows: int) -> DataFrame:
    """Per category and year: mean daily revenue in Ramadan against the other days."""
    days = dim_date.groupBy("annee").agg(F.count_if(F.col("est_ramadan") == 1).alias("jours_ramadan"),
                                         F.count_if(F.col("est_ramadan") == 0).alias("jours_hors"))
    rev = (fact.join(_cal(dim_date, calendar_rows, "annee", "est_ramadan"), "id_temps")
           .join(dim_product.select("id_produit", "categorie"), "id_produit")
           .groupBy("categorie", "annee").agg(
               F.sum(F.when(F.col("est_ramadan") == 1, F.col("montant_ligne"))).alias("ca_r"),
               F.sum(F.when(F.col("est_ramadan") == 0, F.col("montant_ligne"))).alias("ca_h"),
               F.count(F.lit(1)).alias("__rows")))
    j = rev.join(broadcast_bounded(days, calendar_rows), "annee").where(F.col("jours_ramadan") > 0)
    ca_r = F.coalesce(F.col("ca_r"), F.lit(0)).cast("double") / F.col("jours_ramadan")
    ca_h = F.when(F.col("jours_hors") > 0, F.coalesce(F.col("ca_h"), F.lit(0)).cast("double") / F.col("jours_hors"))
    return j.select("categorie", "annee", ca_r.alias("ca_jour_ramadan"), ca_h.alias("ca_jour_hors"),
                    F.when(ca_h != 0, F.lit(100.0) * (ca_r / ca_h - 1)).alias("uplift_pct"))


def _customer_months(fact: DataFrame, dim_date: DataFrame, calendar_rows: int) -> DataFrame:
    """Distinct (customer, order month) pairs with the month's revenue of that customer."""
    return (fact.join(_cal(dim_date, calendar_rows, "date_complete"), "id_temps")
            .withColumn("mois", F.trunc("date_complete", "month"))
            .groupBy("id_client", "mois").agg(F.sum("montant_ligne").alias("ca")))


def cohort_retention(fact: DataFrame, dim_date: DataFrame, calendar_rows: int) -> DataFrame:
    """Of the customers first ordering in a month, how many order again k months later."""
    cm = _customer_months(fact, dim_date, calendar_rows)
    first = cm.groupBy("id_client").agg(F.min("mois").alias("cohorte"))
    j = cm.join(first, "id_client").withColumn("k", F.months_between("mois", "cohorte").cast("int"))
    sizes = first.groupBy("cohorte").agg(F.count(F.lit(1)).alias("taille_cohorte"))
    act = j.groupBy("cohorte", "k").agg(F.count(F.lit(1)).alias("actifs"))
    return (act.join(sizes, "cohorte")
            .select("cohorte", "k", "actifs", "taille_cohorte",
                    half_up_pct(F.col("actifs"), F.col("taille_cohorte")).alias("retention_pct")))


def new_vs_returning_customers(fact: DataFrame, dim_date: DataFrame, calendar_rows: int) -> DataFrame:
    """Per month: first-time customers against customers who ordered in an earlier month."""
    cm = _customer_months(fact, dim_date, calendar_rows)
    first = cm.groupBy("id_client").agg(F.min("mois").alias("premier"))
    j = cm.join(first, "id_client")
    is_new = F.col("mois") == F.col("premier")
    return j.groupBy("mois").agg(
        F.count_if(is_new).alias("nouveaux"),
        F.count_if(~is_new).alias("fideles"),
        F.coalesce(F.sum(F.when(is_new, F.col("ca"))), F.lit(0)).cast("decimal(20,2)").alias("ca_nouveaux"),
        F.coalesce(F.sum(F.when(~is_new, F.col("ca"))), F.lit(0)).cast("decimal(20,2)").alias("ca_fideles"))


def weekday_profile(fact: DataFrame, dim_date: DataFrame, calendar_rows: int) -> DataFrame:
    """Sales per day of the week: lines, revenue, trading days, revenue per trading day."""
    agg = (fact.join(_cal(dim_date, calendar_rows, "jour_semaine", "nom_jour"), "id_temps")
           .groupBy("jour_semaine", "nom_jour").agg(
               F.count(F.lit(1)).alias("nb_lignes"), money_sum("montant_ligne").alias("chiffre_affaires"),
               F.count_distinct("id_temps").alias("nb_jours")))
    return agg.withColumn("ca_moyen_jour", F.col("chiffre_affaires").cast("double") / F.col("nb_jours"))


def category_share_by_zone(fact: DataFrame, dim_region: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Share of each category in each geographic zone's revenue."""
    per = (fact.join(dim_region.select("id_region", "zone_geo"), "id_region")
           .join(dim_product.select("id_produit", "categorie"), "id_produit")
           .groupBy("zone_geo", "categorie").agg(money_sum("montant_ligne").alias("chiffre_affaires")))
    total = F.sum("chiffre_affaires").over(Window.partitionBy("zone_geo"))
    share = F.when(total != 0, round_half_up(F.lit(100) * F.col("chiffre_affaires") / total, 2, 5))
    return per.select("zone_geo", "categorie", "chiffre_affaires", share.alias("part_pct"))


def returns_by_category_payment(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return rate per product category and payment mode."""
    agg = (fact.join(dim_product.select("id_produit", "categorie"), "id_produit")
           .groupBy("categorie", "mode_paiement").agg(F.count(F.lit(1)).alias("nb_lignes"),
                                                      F.sum("a_retour").cast("bigint").alias("nb_retours")))
    return agg.withColumn("taux_retour_pct", rate_pct(F.col("nb_retours"), F.col("nb_lignes")))


def order_status_mix(fact: DataFrame, dim_date: DataFrame, calendar_rows: int) -> DataFrame:
    """Monthly lines and revenue per normalized status."""
    return (fact.join(_cal(dim_date, calendar_rows, "annee", "mois"), "id_temps")
            .groupBy("annee", "mois", "statut_commande")
            .agg(F.count(F.lit(1)).alias("nb_lignes"), money_sum("montant_ligne").alias("chiffre_affaires")))


def inactive_product_sales(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                           calendar_rows: int) -> DataFrame:
    """Sales of products that the current catalogue marks inactive."""
    inactive = dim_product.where(F.col("actif") == F.lit(False)).select("id_produit", "nom_produit")
    j = (fact.join(inactive, "id_produit")
         .join(_cal(dim_date, calendar_rows, "date_complete"), "id_temps", "left"))
    return j.groupBy("id_produit", "nom_produit").agg(
        F.count(F.lit(1)).alias("nb_lignes"), money_sum("montant_ligne").alias("chiffre_affaires"),
        F.max("date_complete").alias("derniere_vente"))


def view_reconciliation(monthly: DataFrame, regional: DataFrame, fact: DataFrame, dim_date: DataFrame,
                        dim_region: DataFrame, calendar_rows: int) -> DataFrame:
    """Per month: overall revenue = regional revenue + revenue of lines with no known city."""
    total = monthly.groupBy("annee", "mois").agg(F.sum("chiffre_affaires").alias("revenue_total"))
    reg = regional.groupBy("annee", "mois").agg(F.sum("chiffre_affaires").alias("revenue_regions"))
    unknown = (fact.join(dim_region.select("id_region"), "id_region", "left_anti")
               .join(_cal(dim_date, calendar_rows, "annee", "mois"), "id_temps")
               .groupBy("annee", "mois").agg(F.sum("montant_ligne").alias("revenue_unknown_city")))
    j = total.join(reg, ["annee", "mois"], "left").join(unknown, ["annee", "mois"], "left")
    money = {c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,2)") for c in
             ("revenue_total", "revenue_regions", "revenue_unknown_city")}
    return j.select("annee", "mois", *[v.alias(k) for k, v in money.items()],
                    (money["revenue_total"] - money["revenue_regions"] - money["revenue_unknown_city"])
                    .cast("decimal(20,2)").alias("difference"))


def channel_customer_value(fact: DataFrame, customers: DataFrame, first: dt.date = dt.date(2022, 1, 1),
                           last: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """What customers spend in the year after signing up, by acquisition channel and signup year.

    A customer counts once, with the earliest signup; signups outside first..last are left out,
    as the orders don't cover their first year.
    """
    channel = lower_strip(blank_if_null("canal_acquisition"))
    signups = (customers.where("date_inscription IS NOT NULL").groupBy("id_client")
               .agg(F.min(F.struct(F.col("date_inscription").alias("signup"), channel.alias("canal"))).alias("s"))
               .select("id_client", "s.*").where(F.col("signup").between(first, last)))
    days = fact.groupBy("id_client", "id_temps").agg(F.sum("montant_ligne").alias("spent"))  # few rows even for a very busy customer
    since = F.datediff(key_to_date("id_temps"), "signup")
    spent = days.join(signups, "id_client").where(since.between(0, 364)).groupBy("id_client").agg(F.sum("spent").alias("spent"))
    by_channel = signups.join(spent, "id_client", "left").groupBy("canal", F.year("signup").cast("smallint").alias("annee_inscription")).agg(
        F.count(F.lit(1)).alias("nb_clients"), F.count("spent").alias("nb_acheteurs"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(20,2)").alias("chiffre_affaires"))
    return by_channel.withColumn("ca_par_client", round_half_up(F.col("chiffre_affaires") / F.col("nb_clients"), 2, 20))
