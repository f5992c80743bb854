"""Data-quality audits: blank profiles, rule counts, constraint checks, orphans,
duplicate conflicts, e-mail collisions, unmatched cities, price deviations, lateness."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from souk.functions.codes import email_is_valid
from souk.functions.dates import parse_iso_date, parse_order_date
from souk.functions.numbers import money_sum, round_half_up
from souk.operators.cities import harmonize_city
from souk.operators.dedup import frequent_keys
from souk.plans import cleaning
from souk.rules import COLUMN_LENGTH_LIMITS, DECIMAL_10_2_LIMIT, UNKNOWN_CITY, UNKNOWN_STATUS
from souk.sources.feeds import ORDER_TEXT_COLUMNS


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _unpivot_counts(counts: DataFrame, names: list[tuple[str, str]], label_cols: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into rows (labels..., value) with `stack`."""
    items = ", ".join(", ".join(f"'{lab}'" for lab in labels) + f", `{col}`" for col, labels in names)
    return counts.select(F.expr(f"stack({len(names)}, {items}) as ({', '.join(label_cols)}, value)"))


# ------------------------------------------------------------------------ blank profile

def blank_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and text column, the rows exactly equal to "" (nulls and white space are
    not blank). One aggregation pass per table; columns without blanks give no row."""
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not cols:
            continue
        counts = df.agg(*[F.count_if(F.col(c) == "").alias(f"c{i}") for i, c in enumerate(cols)])
        rows = _unpivot_counts(counts, [(f"c{i}", (c,)) for i, c in enumerate(cols)], ["column_name"])
        parts.append(rows.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("value").cast("bigint").alias("blank_rows")))
    return _union(parts).where(F.col("blank_rows") > 0)


# --------------------------------------------------------------------------- rule audit

def _rule(stage: str, rule: str, rows_in: Column, hit: Column, rows_out: Column) -> Column:
    return F.struct(F.lit(stage).alias("stage"), F.lit(rule).alias("rule"),
                    rows_in.cast("bigint").alias("rows_in"), hit.cast("bigint").alias("rows_hit"),
                    rows_out.cast("bigint").alias("rows_out"))


def _rules_frame(counts: DataFrame, rules: list[Column]) -> DataFrame:
    return counts.select(F.explode(F.array(*rules)).alias("r")).select("r.*")


def order_rule_counts(orders_feed: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Order cleaning rules in the order they run, then the fact rules.

    One aggregation over the deduplicated, parsed rows counts every order rule and the
    decimal overflow (which depends only on price and amount); the distinct orphan
    customer ids come from the fact rows' distinct ids against the customer ids.
    """
    raw_rows = orders_feed.select(F.count(F.lit(1))).scalar()
    flagged = cleaning.dedup_orders_first(cleaning.parse_orders(orders_feed))
    dated = F.col("date_commande_p").isNotNull()
    good_q = F.coalesce(F.col("quantite_p") > 0, F.lit(False))
    good_p = F.coalesce(F.col("prix_unitaire_p") > 0, F.lit(False))
    clean = dated & good_q & good_p
    amount = cleaning.line_amount(F.col("quantite_p"), F.col("prix_unitaire_p"))
    fits = (F.abs(F.col("prix_unitaire_p")) < DECIMAL_10_2_LIMIT) & (F.abs(amount) < DECIMAL_10_2_LIMIT)
    orphans = (flagged.where(clean & fits).select("id_client").distinct()
               .join(customer_ids.select("id_client").distinct(), "id_client", "left_anti")
               .select(F.count(F.lit(1))).scalar())
    counts = flagged.agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(~dated).alias("undated"),
        F.count_if(dated & (F.col("id_livreur") == "")).alias("courier"),
        F.count_if(dated & ~good_q).alias("badq"),
        F.count_if(dated & good_q & ~good_p).alias("badp"),
        F.count_if(clean & (F.col("statut_p") == UNKNOWN_STATUS)).alias("unmapped"),
        F.count_if(clean & ~fits).alias("overflow"),
    ).withColumn("raw", raw_rows).withColumn("orphans", orphans)
    c = F.col
    dated_n = c("kept") - c("undated")
    q_n = dated_n - c("badq")
    p_n = q_n - c("badp")
    fact_n = p_n - c("overflow")
    return _rules_frame(counts, [
        _rule("orders", "duplicate_id", c("raw"), c("raw") - c("kept"), c("kept")),
        _rule("orders", "undated", c("kept"), c("undated"), dated_n),
        _rule("orders", "courier_filled", dated_n, c("courier"), dated_n),
        _rule("orders", "bad_quantity", dated_n, c("badq"), q_n),
        _rule("orders", "bad_price", q_n, c("badp"), p_n),
        _rule("orders", "status_unmapped", p_n, c("unmapped"), p_n),
        _rule("fact", "amount_overflow", p_n, c("overflow"), fact_n),
        _rule("fact", "orphan_customer", fact_n, c("orphans"), fact_n),
    ])


def customer_rule_counts(customers_feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Customer cleaning rules: e-mail dedup, implausible birth dates, invalid e-mails."""
    raw_rows = customers_feed.select(F.count(F.lit(1))).scalar()
    deduped = cleaning.dedup_customers_latest(customers_feed)
    birth = parse_iso_date("date_naissance")
    years = cleaning.age_years(birth, as_of)
    counts = deduped.agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if(birth.isNotNull() & ~((years >= 0) & (years <= 120))).alias("nulled"),
        F.count_if(~email_is_valid("email")).alias("invalid"),
    ).withColumn("raw", raw_rows)
    c = F.col
    return _rules_frame(counts, [
        _rule("customers", "duplicate_email", c("raw"), c("raw") - c("kept"), c("kept")),
        _rule("customers", "birth_nulled", c("kept"), c("nulled"), c("kept")),
        _rule("customers", "email_invalid", c("kept"), c("invalid"), c("kept")),
    ])


def product_rule_counts(clean_products: DataFrame) -> DataFrame:
    """Product flag rules: inactive entries and missing prices."""
    counts = clean_products.agg(F.count(F.lit(1)).alias("n"),
                                F.count_if(F.col("actif") == F.lit(False)).alias("inactive"),
                                F.count_if(F.col("prix_manquant") == 1).alias("missing"))
    c = F.col
    return _rules_frame(counts, [
        _rule("products", "inactive", c("n"), c("inactive"), c("n")),
        _rule("products", "price_missing", c("n"), c("missing"), c("n")),
    ])


def rule_audit(orders_feed: DataFrame, customers_feed: DataFrame, clean_products: DataFrame,
               customer_ids: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows in, rows hit and rows out of every cleaning rule, measured where it runs."""
    return _union([order_rule_counts(orders_feed, customer_ids), customer_rule_counts(customers_feed, as_of),
                   product_rule_counts(clean_products)])


# ---------------------------------------------------------------- constraint violations

def _length_checks(df: DataFrame) -> list[tuple[str, str, Column]]:
    return [("length", c, F.length(F.col(c)) > limit) for c, limit in COLUMN_LENGTH_LIMITS.items()
            if c in df.columns]


def row_checks(table: str, df: DataFrame) -> list[tuple[str, str, Column]]:
    """Constraints that a single row can break: kind, column, and whether the row breaks it.

    Prices and amounts are still in double precision."""
    not_null = {"dim_temps": ["date_complete"], "dim_client": ["date_debut_validite"]}
    money = {"dim_produit": ["prix_catalogue"], "fact_commandes": ["prix_unitaire", "montant_ligne"]}
    return [*[("not_null", c, F.col(c).isNull()) for c in not_null.get(table, [])], *_length_checks(df),
            *[("decimal_range", c, F.abs(F.col(c)) >= DECIMAL_10_2_LIMIT) for c in money.get(table, [])]]


def _key_violations(table: str, df: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs more than once or is null."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = per_key.where((F.col("n") > 1) | F.col(key).isNull())
    return bad.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violating_rows")).select(
        F.lit(table).alias("table_name"), F.lit("primary_key").alias("constraint_name"),
        F.lit(key).alias("column_name"), "violating_rows")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that the typed warehouse tables would reject.

    `tables` holds dim_temps, dim_region, dim_client, dim_produit and fact_commandes,
    the product prices and fact amounts still in double precision (before quarantine).
    """
    keys = {"dim_temps": "id_temps", "dim_region": "id_region", "dim_produit": "id_produit"}
    parts = []
    for table, df in tables.items():
        checks = row_checks(table, df)
        if checks:
            counts = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
            rows = _unpivot_counts(counts, [(f"c{i}", (kind, col)) for i, (kind, col, _) in enumerate(checks)],
                                   ["constraint_name", "column_name"])
            parts.append(rows.select(F.lit(table).alias("table_name"), "constraint_name", "column_name",
                                     F.col("value").cast("bigint").alias("violating_rows")))
        if table in keys:
            parts.append(_key_violations(table, df, keys[table]))
    return _union(parts).where(F.col("violating_rows") > 0)


# ------------------------------------------------------------------------------ orphans

def orphan_product_lines(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact products absent from the product dimension: lines and revenue."""
    per = fact.groupBy("id_produit").agg(F.count(F.lit(1)).alias("nb_lignes"),
                                         money_sum("montant_ligne").alias("chiffre_affaires"))
    return per.join(dim_product.select("id_produit").distinct(), "id_produit", "left_anti")


# ------------------------------------------------------------------- duplicate conflicts

def duplicate_order_conflicts(raw_orders: DataFrame) -> DataFrame:
    """Raw order numbers on several rows: copies, files, distinct versions, first copy.

    Versions compare the eleven feed columns with null equal to null. Rows are shuffled once, by
    their number, and counted there. The most frequent numbers, which could fill one task, are
    counted before a shuffle instead.
    """
    top = F.broadcast(frequent_keys(raw_orders, "id_commande"))
    rare = _order_versions(raw_orders.join(top, "id_commande", "left_anti")).repartition("id_commande")
    frequent = _order_versions(raw_orders.join(top, "id_commande", "left_semi"))
    return _count_versions(rare).unionByName(_count_versions(frequent))


def _order_versions(raw_orders: DataFrame) -> DataFrame:
    """Each row's number and position, and a digest of its other texts in their place. Texts go into
    it with their lengths, so different rows can't look alike."""
    texts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in ORDER_TEXT_COLUMNS[1:]]
    return raw_orders.select("id_commande", F.unhex(F.md5(F.concat(*texts))).alias("v"), "source_file", "line_no")


def _count_versions(rows: DataFrame) -> DataFrame:
    per_version = rows.groupBy("id_commande", "v").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("source_file", "line_no")).alias("first"))
    per_file = rows.groupBy("id_commande", "source_file").agg(F.lit(1).alias("one"))
    files = per_file.groupBy("id_commande").agg(F.count(F.lit(1)).alias("files"))
    agg = per_version.groupBy("id_commande").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"), F.min("first").alias("first"))
    return (agg.where(F.col("copies") >= 2).join(files, "id_commande")
            .select("id_commande", F.col("copies").cast("bigint"), F.col("files").cast("bigint"),
                    F.col("versions").cast("bigint"), (F.col("versions") > 1).alias("conflicting"),
                    F.col("first.source_file").alias("first_file"), F.col("first.line_no").alias("first_line")))


# --------------------------------------------------------------------- e-mail collisions

def email_collisions(customers_feed: DataFrame) -> DataFrame:
    """Normalized e-mails shared by several customer ids, with the id the dedup keeps."""
    keyed = customers_feed.withColumn("email_key", cleaning.customer_email_key())
    per_id = keyed.groupBy("email_key", "id_client").agg(F.count(F.lit(1)).alias("n"))
    agg = per_id.groupBy("email_key").agg(F.count(F.lit(1)).alias("nb_ids"), F.sum("n").alias("nb_rows"))
    kept = cleaning.dedup_customers_latest(customers_feed).select("email_key",
                                                                  F.col("id_client").alias("kept_id_client"))
    return (agg.where(F.col("nb_ids") >= 2).join(kept, "email_key", "left")
            .select("email_key", F.col("nb_ids").cast("bigint"), F.col("nb_rows").cast("bigint"),
                    "kept_id_client"))


# ---------------------------------------------------------------- city spelling audits

def raw_city_values(orders_feed: DataFrame, customers_feed: DataFrame) -> DataFrame:
    """Per distinct raw city text (null as ""): order rows and customer rows using it."""
    o = orders_feed.groupBy(F.col("ville_livraison").alias("raw_ville")).agg(F.count(F.lit(1)).alias("order_rows"))
    c = customers_feed.groupBy(F.col("ville").alias("raw_ville")).agg(F.count(F.lit(1)).alias("customer_rows"))
    return (o.join(c, "raw_ville", "full")
            .select("raw_ville", F.coalesce("order_rows", F.lit(0)).alias("order_rows"),
                    F.coalesce("customer_rows", F.lit(0)).alias("customer_rows")))


def harmonized_city_values(orders_feed: DataFrame, customers_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every distinct raw city spelling with its standard name and whether an alias matched."""
    values = raw_city_values(orders_feed, customers_feed)
    return harmonize_city(values, "raw_ville", aliases, out="ville", matched_col="matched")


def unmatched_city_values(orders_feed: DataFrame, customers_feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Fallback city results that no alias matched, with row counts and spellings."""
    h = harmonized_city_values(orders_feed, customers_feed, aliases)
    fallback = h.where(~F.col("matched") & ~F.col("ville").isin(UNKNOWN_CITY, ""))
    return fallback.groupBy("ville").agg(F.sum("order_rows").cast("bigint").alias("order_rows"),
                                         F.sum("customer_rows").cast("bigint").alias("customer_rows"),
                                         F.count(F.lit(1)).alias("spellings"))


# ------------------------------------------------------------------- price deviations

def price_deviation_audit(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Lines whose unit price is more than half of the catalogue price away from it."""
    j = fact.join(dim_product.select("id_produit", "prix_catalogue"), "id_produit")
    pu, pc = F.col("prix_unitaire"), F.col("prix_catalogue")
    far = (pc != 0) & (F.abs(pu - pc) > pc / 2)
    return j.where(far).select("id_commande", "id_produit", "prix_unitaire", "prix_catalogue",
                               round_half_up(F.lit(100) * (pu - pc) / pc, 2, 12).alias("ecart_pct"))


# ------------------------------------------------------------------------- lateness

def late_arrival_profile(orders_feed: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per landing day: rows, rows landing over 30 days after their order date, unparsed dates."""
    landing = F.to_date("ingested_at")
    order_date = parse_order_date("date_commande")
    lag = F.datediff(landing, order_date)
    return (orders_feed.select(landing.alias("landing_date"), lag.alias("lag"), order_date.isNull().alias("unparsed"))
            .groupBy("landing_date").agg(
                F.count(F.lit(1)).alias("nb_lignes"),
                F.count_if(F.col("lag") > late_after_days).alias("late_lines"),
                F.count_if("unparsed").alias("unparsed_lines"),
                F.max("lag").cast("int").alias("max_days_late")))
