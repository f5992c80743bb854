"""The package's jobs over a folder of tables: (spark, tables_dir) -> DataFrame.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR
names on the Spark driver; tasks get their content from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import (decontamination, divergence, language, mixing, near_duplicates, quality, sharding, token_counts, token_files,
                      top_products)
from souk.session import new_work_dir

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL, BYTE_MODEL_END = "byte_bpe_50k.json", 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents out to 24 shards of equal row counts."""
    return sharding.shard_documents(table(spark, tables_dir, "documents"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every document and flag those over a 4,096-token context."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file(PIECE_MODEL))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix of all sources by weight takes."""
    return mixing.mix_amounts(table(spark, tables_dir, "documents"))


def write_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files, and check them by what a
    reader gets back: place, length and checksum of each document's ids."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_file(BYTE_MODEL), BYTE_MODEL_END)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out of training."""
    return language.identify_languages(table(spark, tables_dir, "documents"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents and mark the one of each group to keep."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the documents that contain benchmark items."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the documents is held out of training."""
    return quality.score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each source's differences in word use from the other sources of its language."""
    return divergence.source_divergence(table(spark, tables_dir, "documents"))


def find_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings closest to every twentieth one, by inner products of whole numbers."""
    held = table(spark, tables_dir, "embeddings").where(top_products.finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    vectors = held.select("vec_id", whole.alias("vector"))
    found = top_products.top_products(vectors.where("vec_id % 20 = 0"), vectors, 20)
    return found.withColumn("score", F.col("score").cast("long"))
