"""Exact numbers of active customers over any run of months, from stored bitmaps.

Every customer has a number, and a bitmap for each month and region marks the numbers of
those who ordered. Merged bitmaps count each customer once, over months, regions and
batches alike. New order lines only add bitmaps; earlier lines are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.keys import assign_dense_keys
from souk.plans.marts import with_calendar
from souk.sinks import Warehouse

NUMBERS = "_numeros_clients"   # id_client and its number
ACTIVE = "_clients_actifs"     # bitmaps by month, region and block of 32,768 numbers
EVERYWHERE = "Toutes"


def add_activity(wh: Warehouse, fact: DataFrame, dim_date: DataFrame, dim_region: DataFrame, calendar_rows: int) -> None:
    """Store who ordered when and where. Adding the same lines again changes no count, so a
    run that stopped can be repeated."""
    dated = with_calendar(fact.where("id_client IS NOT NULL"), dim_date, calendar_rows, ["annee", "mois"])
    month = (F.col("annee") * 12 + F.col("mois") - 1).cast("int").alias("month")
    placed = dated.join(dim_region.select("id_region", "region_admin"), "id_region", "left")
    wh.replace("_activity", placed.select(month, "region_admin", "id_client").distinct())
    seen = wh.read("_activity")
    ids, top = seen.select("id_client").distinct(), 0
    if wh.exists(NUMBERS):
        known = wh.read(NUMBERS)
        ids, top = ids.join(known, "id_client", "left_anti"), known.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    wh.append(NUMBERS, assign_dense_keys(ids, "number", top))
    numbered = seen.join(wh.read(NUMBERS), "id_client")
    wh.append(ACTIVE, numbered.groupBy("month", "region_admin", F.bitmap_bucket_number("number").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("active")))


def rolling_active_customers(wh: Warehouse, dim_region: DataFrame, spans: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Distinct customers in the last 1, 3 and 12 months (actifs_1m and so on), for every month
    from the first to the last stored one, by region and for all of them (Toutes).

    Lines of unknown cities count under Toutes only.
    """
    stored = wh.read(ACTIVE)
    first, last, blocks = stored.agg(F.min("month"), F.max("month"), F.max("block")).first()

    def each(low: int | None, high: int | None, kind: str) -> F.Column:
        return F.explode(F.sequence(F.lit(low).cast(kind), F.lit(high).cast(kind)))

    everywhere = dim_region.sparkSession.range(1).select(F.lit(EVERYWHERE).alias("region_admin"))
    regions = dim_region.select("region_admin").distinct().unionByName(everywhere)
    asked = (regions.withColumn("block", each(1, blocks, "long")).withColumn("month", each(first, last, "int"))
             .withColumns({"active": F.lit(None).cast("binary"), "asked": F.lit(True)}))
    marks = stored.withColumn("region_admin", F.explode(F.array("region_admin", F.lit(EVERYWHERE)))).withColumn("asked", F.lit(False))
    by_month = Window.partitionBy("region_admin", "block").orderBy("month")
    merged = asked.unionByName(marks).select("region_admin", "month", "asked", *[
        F.bitmap_count(F.bitmap_or_agg("active").over(by_month.rangeBetween(1 - n, 0))).alias(f"actifs_{n}m") for n in spans])
    counts = merged.where("asked").groupBy("month", "region_admin").agg(*[F.sum(f"actifs_{n}m").alias(f"actifs_{n}m") for n in spans])
    return counts.select(F.floor(F.col("month") / 12).cast("smallint").alias("annee"), (F.col("month") % 12 + 1).cast("smallint").alias("mois"),
                         "region_admin", *[f"actifs_{n}m" for n in spans])
