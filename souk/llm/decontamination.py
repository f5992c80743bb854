"""Benchmark items that occur inside documents, by size-partitioned MinHash containment.

An item is short and a document may be long, so their Jaccard similarity says little.
What counts is containment: the share of the item's shingles that the document has. The
shingles with the smallest hashes are a uniform sample of an item (a bottom-k MinHash
sketch). A document that holds enough of an item can lack only so many of its shingles. So a
sketch with that many and a few more has at least those few in the document, whatever the
document's length, and no leak is missed. Items are partitioned by their number of shingles,
and those of each partition need their own number of hits. Candidates are then verified with
the whole shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.staging import staged
from souk.llm.words import SHINGLE_WORDS, computed_once, shingles, word_count, words
from souk.operators.joins import broadcast_bounded

# (most shingles of an item, hits that make a candidate); small items are held whole.
PARTITIONS = [(16, 16), (64, 4), (1 << 31, 8)]


def _hits(n: Column, least: Column) -> Column:
    """Hits needed of an item with n shingles, `least` of which make a leak."""
    hits = F.lit(PARTITIONS[-1][1])
    for most, needed in reversed(PARTITIONS[:-1]):
        hits = F.when(n <= most, needed).otherwise(hits)
    return F.least(hits, least)


def _runs(text: Column, short: list[int]) -> Column:
    """The shingles of a text, and its runs of as many words as short items have."""
    def every(w: Column, n: int) -> Column:
        ends = F.size(w) - n
        return F.when(ends >= 0, F.transform(F.sequence(F.lit(1), ends + 1), lambda i: F.xxhash64(F.slice(w, i, n)))).otherwise(F.array().cast("array<long>"))
    if not short:
        return shingles(text)
    return F.concat(shingles(text), computed_once(words(F.lower(text)), lambda w: F.concat(*[every(w, n) for n in short])))


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = 0.75) -> DataFrame:
    """One row per document and benchmark item with at least `containment` of the item's
    distinct five-word shingles in the document: doc_id, item_id, shared_shingles,
    item_shingles, containment.

    docs: doc_id, text; items: item_id, text; other columns are ignored. Null and empty
    texts match nothing. An item under five words is one shingle, and a document with the
    same words in a row has it. Rows that repeat a doc_id or item_id are compared each on
    its own, and the best pair is returned. Null ids are returned as null.
    """
    sets = (staged(items.select("item_id", F.array_distinct(shingles(F.col("text"))).alias("item"), word_count(F.col("text")).alias("words")), "items")
            .where(F.size("item") > 0).withColumn("item_no", F.xxhash64("item_id", "item")))
    short = sorted(r.words for r in sets.where(F.col("words") < SHINGLE_WORDS).select("words").distinct().collect())  # four lengths at most
    n = F.size("item")
    least = F.greatest(F.ceil(n * containment).cast("int"), F.lit(1))
    needed = _hits(n, least)
    sketch = staged(sets.select("item_no", needed.alias("needed"), F.explode(F.slice(F.array_sort("item"), F.lit(1), n - least + needed)).alias("shingle"))
                    .distinct(), "sketch")
    hits = (docs.select("doc_id", F.explode_outer(_runs(F.col("text"), short)).alias("shingle"))
            .join(broadcast_bounded(sketch, sketch.count()), "shingle")
            .groupBy("doc_id", "item_no", "needed")
            .agg(F.collect_set("shingle").alias("seen")))
    pairs = staged(hits.where(F.size("seen") >= F.col("needed")).select("doc_id", "item_no"), "candidates")
    held = pairs.groupBy(F.col("doc_id").alias("held_id")).agg(F.collect_set("item_no").alias("item_nos"))
    texts = docs.select("doc_id", "text").join(
        broadcast_bounded(held, pairs.count()), F.col("doc_id").eqNullSafe(F.col("held_id")))
    checked = (texts.select("doc_id", _runs(F.col("text"), short).alias("shingles"), "item_nos")
               .select("doc_id", "shingles", F.explode("item_nos").alias("item_no"))
               .join(sets, "item_no")
               .withColumn("shared", F.size(F.array_intersect("item", "shingles")).cast("long")))
    share = F.col("shared") / F.size("item")
    return (checked.where(share >= containment)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct(share.alias("containment"), "shared", F.size("item").cast("long").alias("n"))).alias("best"))
            .select("doc_id", "item_id", F.col("best.shared").alias("shared_shingles"),
                    F.col("best.n").alias("item_shingles"), F.col("best.containment").alias("containment")))
