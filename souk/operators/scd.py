"""Slowly changing dimensions.

Type 2 (customers): a change of tracked attributes closes the version in force and
opens the next one; late changes take their date's place. Type 1 (products): newer
catalogue values overwrite older ones, products absent from a batch stay, and
surrogate keys never change.

Both are expressed as unions and windows partitioned by the business key. Before the
per-customer window, changes are reduced to one per customer and day, so a customer
holds at most one event per calendar day in the window however many changes it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.dedup import keep_first
from souk.operators.keys import assign_unique_keys

HISTORY_COLUMNS = ["id_client", "version", "ville", "segment", "date_debut_validite", "date_fin_validite",
                   "est_courant"]


def initial_history(current: DataFrame, start: dt.date, tracked: list[str]) -> DataFrame:
    """Version 1 of each business key, valid from `start` (one row per key)."""
    one = keep_first(current, ["id_client"], [F.col(c).asc_nulls_last() for c in tracked])
    return one.select("id_client", F.lit(1).alias("version"), *tracked,
                      F.lit(start).alias("date_debut_validite"), F.lit(None).cast("date").alias("date_fin_validite"),
                      F.lit(True).alias("est_courant"))


def last_change_per_day(changes: DataFrame, tracked: list[str]) -> DataFrame:
    """Exact repeats count once; of several changes of a customer on one date only the
    last by export time counts (remaining ties broken by the values, for determinism)."""
    return keep_first(changes.dropDuplicates(), ["id_client", "effective_date"],
                      [F.col("exported_at").desc(), *[F.col(c).desc_nulls_last() for c in tracked]])


def apply_type2(history: DataFrame, changes: DataFrame, tracked: list[str]) -> DataFrame:
    """Apply changes (id_client, effective_date, tracked values, null = unchanged) to a
    type-2 history (id_client, version, tracked..., date_debut_validite, ...).

    Changes for keys absent from the history are ignored. Re-applying the same changes
    gives the same history.

    Of a stored version only the values that differ from the version before count as
    given, so a late change also reaches the later versions that had left its attribute
    alone. A history doesn't tell a value that was given again from one left alone; where
    that matters, apply all changes to the initial history.
    """
    known = history.select("id_client").distinct()
    per_day = last_change_per_day(changes.join(known, "id_client", "left_semi"), tracked) \
        .select("id_client", F.col("effective_date").alias("d"), *tracked, F.lit(1).alias("src"))
    in_time = Window.partitionBy("id_client").orderBy("date_debut_validite")
    given = [F.when(~F.lag(c).over(in_time).eqNullSafe(F.col(c)), F.col(c)).alias(c) for c in tracked]
    versions = history.select("id_client", F.col("date_debut_validite").alias("d"), *given, F.lit(0).alias("src"))
    events = versions.unionByName(per_day)
    upto = Window.partitionBy("id_client").orderBy("d", "src").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = events.select("id_client", "d", "src",
                          *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in tracked])
    # the state in force from each date is the one after that date's last event
    dated = keep_first(state, ["id_client", "d"], [F.col("src").desc()])
    by_date = Window.partitionBy("id_client").orderBy("d")
    same = reduce_and([F.lag(c).over(by_date).eqNullSafe(F.col(c)) for c in tracked])
    starts = dated.withColumn("__new", F.coalesce(~same, F.lit(True))).where("__new")
    numbered = starts.withColumn("version", F.row_number().over(by_date)) \
        .withColumn("date_fin_validite", F.lead("d").over(by_date))
    return numbered.select("id_client", F.col("version").cast("int"), *tracked,
                           F.col("d").alias("date_debut_validite"), "date_fin_validite",
                           F.col("date_fin_validite").isNull().alias("est_courant"))


def reduce_and(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def as_of(history: DataFrame, day: dt.date | Column) -> DataFrame:
    """The version of each key valid on `day` (start <= day < end, open end)."""
    d = F.lit(day) if isinstance(day, dt.date) else day
    return history.where((F.col("date_debut_validite") <= d)
                         & (F.col("date_fin_validite").isNull() | (d < F.col("date_fin_validite"))))


def attach_version(facts: DataFrame, history: DataFrame, key: str, date_col: str,
                   cols: list[str]) -> DataFrame:
    """Left-join each fact row to the history version of its key valid on date_col.

    An equi-join on the key with a range condition; adaptive skew handling splits a hot
    key's fact rows across tasks. No fact row is added or lost (versions never overlap).
    """
    h = history.select(F.col(key).alias("__hk"), F.col("date_debut_validite").alias("__hs"),
                       F.col("date_fin_validite").alias("__he"), *cols)
    cond = ((F.col(key) == F.col("__hk")) & (F.col("__hs") <= F.col(date_col))
            & (F.col("__he").isNull() | (F.col(date_col) < F.col("__he"))))
    return facts.join(h, cond, "left").drop("__hk", "__hs", "__he")


# ------------------------------------------------------------------------------ type 1

ORDER_KEY = ["__received_at", "__feed_id", "__position"]


def apply_type1(existing: DataFrame | None, entries: DataFrame, attributes: list[str],
                key: str = "id_produit", sk: str = "sk_produit") -> DataFrame:
    """Upsert entries (key, attributes, received_at, feed_id, position) into a type-1
    dimension (sk, key, attributes, last_feed_id, last_received_at, last_position).

    Per key the latest entry wins (received_at, then feed_id, then position), whether it
    is already stored or new; keys absent from the entries keep their row; a stored key
    keeps its surrogate key and new keys get unique keys above the current maximum.
    """
    new = entries.where(F.col(key).isNotNull()).select(
        key, *attributes, F.col("received_at").alias("__received_at"), F.col("feed_id").alias("__feed_id"),
        F.col("position").alias("__position"))
    if existing is not None:
        old = existing.select(key, *attributes, F.col("last_received_at").alias("__received_at"),
                              F.col("last_feed_id").alias("__feed_id"), F.col("last_position").alias("__position"))
        candidates = old.unionByName(new)
    else:
        candidates = new
    latest = keep_first(candidates, [key], [F.col(c).desc() for c in ORDER_KEY])
    if existing is not None:
        keys = existing.select(key, sk)
        start = existing.select(F.coalesce(F.max(sk), F.lit(0)).cast("long")).scalar()
    else:
        keys = None
        start = F.lit(0).cast("long")
    if keys is not None:
        kept = latest.join(keys, key, "inner")
        fresh = latest.join(keys, key, "left_anti")
        fresh = assign_unique_keys(fresh, sk, start, order_cols=[key])
        out = kept.unionByName(fresh)
    else:
        out = assign_unique_keys(latest, sk, start, order_cols=[key])
    return out.select(sk, key, *attributes, F.col("__feed_id").alias("last_feed_id"),
                      F.col("__received_at").alias("last_received_at"),
                      F.col("__position").alias("last_position"))
