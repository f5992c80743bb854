"""City harmonization: alias lookup built from the trusted city reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.text import blank_if_null, lower_strip, py_strip, py_title
from souk.rules import CITY_VARIANTS, UNKNOWN_CITY, UNKNOWN_REGION, UNKNOWN_REGION_KEY, UNKNOWN_ZONE


def city_alias_table(cities: DataFrame, variants: dict[str, list[str]] = CITY_VARIANTS) -> DataFrame:
    """Lower-case spellings (names, codes, known variants) -> standard city name.

    A variant attaches to every city whose lower-case name contains its base. When an
    alias has several candidates a variant beats a name or code, then the city later
    in file order wins.
    """
    lname = F.lower("nom_ville_standard")
    empty = F.array().cast("array<string>")
    variant_list = F.flatten(F.array(*[
        F.when(lname.contains(base), F.array(*[F.lit(v) for v in vs])).otherwise(empty)
        for base, vs in variants.items()
    ]))
    names = cities.select(lname.alias("alias"), "nom_ville_standard", "line_no", F.lit(0).alias("prio"))
    codes = cities.select(F.lower("code_ville").alias("alias"), "nom_ville_standard", "line_no",
                          F.lit(0).alias("prio"))
    varis = cities.select(F.explode(variant_list).alias("alias"), "nom_ville_standard", "line_no",
                          F.lit(1).alias("prio"))
    return (names.unionByName(codes).unionByName(varis)
            .groupBy("alias")
            .agg(F.max_by("nom_ville_standard", F.struct("prio", "line_no")).alias("nom_ville_standard")))


def harmonize_city(df: DataFrame, column: str, aliases: DataFrame, out: str | None = None,
                   matched_col: str | None = None) -> DataFrame:
    """Replace a raw city text by its standard name.

    "" gives Inconnue; otherwise the alias of lower(strip(text)); otherwise the
    stripped, title-cased text. The alias table is small and the planner broadcasts
    it when its size estimate is under spark.sql.autoBroadcastJoinThreshold; a larger
    table falls back to a shuffled join.
    """
    out = out or column
    key, std = "__city_key", "__city_std"
    lookup = (aliases.select(F.col("alias").alias(key), F.col("nom_ville_standard").alias(std)))
    raw = blank_if_null(F.col(column))
    joined = df.withColumn(key, lower_strip(raw)).join(lookup, key, "left")
    result = (F.when(raw == "", F.lit(UNKNOWN_CITY))
              .when(F.col(std).isNotNull(), F.col(std))
              .otherwise(py_title(py_strip(raw))))
    cols = [c for c in df.columns]
    projected = [result.alias(out) if c == out else F.col(c) for c in cols]
    if out not in cols:
        projected.append(result.alias(out))
    if matched_col:
        projected.append(((raw != "") & F.col(std).isNotNull()).alias(matched_col))
    return joined.select(*projected)


def city_geography(cities: DataFrame) -> DataFrame:
    """One row per standard city name with its region and zone (first in file order)."""
    return (cities.groupBy("nom_ville_standard")
            .agg(F.min_by(F.struct("region_admin", "zone_geo"), "line_no").alias("g"))
            .select("nom_ville_standard", "g.region_admin", "g.zone_geo"))


def enrich_geography(df: DataFrame, city_col: str, cities: DataFrame) -> DataFrame:
    """Add region_admin and zone_geo of the city whose standard name equals city_col
    exactly; unknown cities get Autre Maroc and Inconnue. Never adds rows."""
    geo = city_geography(cities).withColumnRenamed("nom_ville_standard", "__geo_city")
    joined = df.join(geo, F.col(city_col) == F.col("__geo_city"), "left")
    return (joined.withColumn("region_admin", F.coalesce("region_admin", F.lit(UNKNOWN_REGION)))
            .withColumn("zone_geo", F.coalesce("zone_geo", F.lit(UNKNOWN_ZONE)))
            .drop("__geo_city"))


def region_keys(df: DataFrame, city_col: str, dim_region: DataFrame, out: str = "id_region") -> DataFrame:
    """Add the dim_region key of the city named exactly city_col, -1 when unknown."""
    keys = (dim_region.groupBy("nom_ville_standard").agg(F.min("id_region").alias("__rk"))
            .withColumnRenamed("nom_ville_standard", "__rk_city"))
    joined = df.join(keys, F.col(city_col) == F.col("__rk_city"), "left")
    return (joined.withColumn(out, F.coalesce(F.col("__rk"), F.lit(UNKNOWN_REGION_KEY)).cast("int"))
            .drop("__rk", "__rk_city"))
