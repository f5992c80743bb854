"""From raw documents to training shards: drop poor documents, keep one of each group of
near-duplicates, drop documents that contain benchmark items, mix the sources to their
target weights, and deal the mix out to shards.

Each stage takes (spark, docs, sf_dir), where sf_dir holds the labels and benchmark tables,
and its result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import decontamination, mixing, near_duplicates, quality, sharding
from souk.llm.jobs import table
from souk.llm.staging import staged
from souk.llm.words import computed_once

SHARDS = 24
ID = "__id"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rule model, fitted to all labels, scores below its limit.

    Documents without doc_id have no label; they are scored like the others."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    stats = quality.statistics(F.col("text"))
    model = quality.fit_rules(docs.select("doc_id", stats.alias("stats")).join(labels, "doc_id").select("label", "stats"))
    return docs.where(computed_once(stats, model.score) >= quality.ACCEPTED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Documents without doc_id take part and come after all others. Rows that repeat both id
    and text are one document. Texts without words are nobody's copy and stay.
    """
    hashed = F.xxhash64("text")
    own = F.coalesce("doc_id", F.shiftrightunsigned(hashed, 2) + F.lit(1 << 62))  # above any id in use
    named = docs.withColumn(ID, own)
    dropped = near_duplicates.near_duplicates(docs.select(own.alias("doc_id"), "text")).where("not kept").select(F.col("doc_id").alias(ID))
    left = named.join(dropped, ID, "left_anti")
    repeated = docs.groupBy(own.alias(ID), hashed.alias("hash")).count().where("count > 1").select(ID)
    if not repeated.isEmpty():
        once = left.join(repeated, ID, "left_semi").dropDuplicates([ID, "text"])
        left = left.join(repeated, ID, "left_anti").unionByName(once)
    return left.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, with or without doc_id."""
    row = F.struct("doc_id", F.xxhash64("text").alias("text"))
    leaks = decontamination.find_leaks(docs.select(row.alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    found = leaks.select(F.col("doc_id.doc_id").alias("__leak_id"), F.col("doc_id.text").alias("__leak_text")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("__leak_id")) & (F.xxhash64("text") == F.col("__leak_text"))
    return docs.join(found, same, "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that each source has its weight's part of the words; a document
    drawn twice has two rows."""
    return mixing.mix_documents(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard and the slot in it to every row."""
    return sharding.shard_rows(docs, F.xxhash64("text"), SHARDS, ["doc_id", "text"])


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mix", mix_to_weights),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of sf_dir."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
