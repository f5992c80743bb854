"""Readers of the feeds as they arrive in files: headered CSV and wrapped JSON.

They produce the same columns as the landed tables, so every job runs on either.
CSV columns are bound by header name, all read as text; a blank field stays "",
quoted fields may contain doubled quotes. The landing position is the file name and
an ordinal that follows the file order: a split's starting byte, then the row's
position within the split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.sources.feeds import CITY_COLUMNS, CUSTOMER_TEXT_COLUMNS, ORDER_TEXT_COLUMNS, PRODUCT_FIELDS, require_columns

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's index within its split in the low bits


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under path, grouped by their first line."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                                         F.monotonically_increasing_id().alias("at"))
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    return [sorted(r.files) for r in first.groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect()]


def read_csv_feed(spark: SparkSession, path: str, required: list[str], time_column: str, multi_line: bool = False) -> DataFrame:
    """Headered CSV, every column text, blanks kept as "", with its landing position.

    Files may have their columns in different orders. With multi_line, quoted values may
    contain line breaks; each file is then read by one task.
    """
    parts = [_read_alike(spark, files, required, time_column, multi_line) for files in _files_by_header(spark, path) or [[path]]]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _read_alike(spark: SparkSession, path: list[str], required: list[str], time_column: str, multi_line: bool) -> DataFrame:
    raw = (spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
           .option("mode", "PERMISSIVE").option("multiLine", multi_line).csv(path))
    require_columns(raw, required, path)
    text_cols = [c for c in raw.columns]
    within_split = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text_cols],
                       F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("source_file"),
                       (F.col("_metadata.file_block_start") * F.lit(1 << 20) + within_split + 2).alias("line_no"),
                       F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias(time_column)))


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Order-line CSV files, shaped as the raw_orders table."""
    return read_csv_feed(spark, path, ORDER_TEXT_COLUMNS, "ingested_at")


def read_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Customer CSV files, shaped as the raw_customers table."""
    return read_csv_feed(spark, path, CUSTOMER_TEXT_COLUMNS, "exported_at")


def read_cities_csv(spark: SparkSession, path: str) -> DataFrame:
    """The city reference CSV, shaped as the ref_cities table."""
    return read_csv_feed(spark, path, CITY_COLUMNS, "loaded_at").drop("source_file", "loaded_at")


def read_catalog_json(spark: SparkSession, path: str, root_key: str = "produits") -> DataFrame:
    """Catalogue documents (one JSON object per file holding a list under root_key),
    shaped as the catalog_feeds table: a document without the key has a null list.

    Member values are read as text so that one malformed value is coerced on its own.
    A wrapped document is read by one task, so large catalogues should arrive as many
    files.
    """
    member = ", ".join(f"{f}: string" for f in PRODUCT_FIELDS)
    docs = spark.read.schema(f"{root_key} array<struct<{member}>>").option("multiLine", True).json(path)
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    return docs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("feed_id"), name.alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col(root_key).alias("produits"))
