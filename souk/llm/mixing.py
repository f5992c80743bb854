"""Mixing sources to target weights with an exact splitting tree.

Each source is cut into blocks of documents by hash, so any run of its blocks is a random
sample. A source's target decides its block quota: whole passes over the source, then a
run of further blocks, then single documents of one last block that fill the rest of the
target almost exactly. Documents too large for that are chosen singly before the others
of the last pass, which then fill what is left.

The quotas are dealt out to equal output shards by a tree: a node holds a vector of
blocks per source and a range of shards, and draws from a multivariate hypergeometric
distribution how many blocks of each source go to its left half. That is the distribution
of a full shuffle of all blocks, from a few numbers per source. Shards then draw disjoint
runs of each source's permuted blocks and order their documents by hash.

Per source, a few rows of bounded length reach the Spark driver; sources are the entries of a weight list,
so their number doesn't follow the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.staging import staged
from souk.llm.words import computed_once, word_count
from souk.operators.joins import broadcast_bounded

BLOCK_DOCUMENTS = 128
MOST_BLOCKS = 1 << 20
LARGE_PART = 500    # a document over 1/500 of the last pass is large


@dataclass(frozen=True)
class MixSettings:
    weights: tuple[float, ...] = (3, 1, 2)  # by source in code point order, null last, repeating
    share: float = 1.5                      # size of the mix against the size of all sources
    most_repeats: float = 2                 # a source's target is at most so many times its size
    shards: int = 16
    seed: int = 17


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What the draw depends on: a document's id and text."""
    return F.xxhash64(doc_id, text)


def targets(sizes: list[int], settings: MixSettings) -> list[float]:
    """Target size of each source: its weight's part of the mix, held at most_repeats times
    its size; what is above goes to the others by weight until none is above."""
    weights = [float(settings.weights[i % len(settings.weights)]) for i in range(len(sizes))]
    most = [settings.most_repeats * s for s in sizes]
    out, free, rest = [0.0] * len(sizes), set(range(len(sizes))), settings.share * sum(sizes)
    while free:
        unit = rest / sum(weights[i] for i in free)
        over = {i for i in free if unit * weights[i] > most[i]}
        for i in over or free:
            out[i] = most[i] if over else unit * weights[i]
        if not over:
            break
        rest -= sum(most[i] for i in over)
        free -= over
    return out


def splitting_tree(quotas: list[int], shards: int, seed: int) -> list[list[int]]:
    """Blocks of each source for each shard: shard totals differ by one at most, and every
    block is dealt once."""
    draw = np.random.Generator(np.random.PCG64(seed))
    out: list[list[int]] = []

    def split(held: list[int], shards: int) -> None:
        if shards == 1:
            out.append(held)
            return
        half = shards // 2
        total = sum(held)
        wanted = total // shards * half + min(total % shards, half)
        left, rest = [], total
        for n in held:  # each source in turn, given what the earlier ones took
            got = int(draw.hypergeometric(n, rest - n, wanted)) if wanted and rest else 0
            left.append(got)
            rest -= n
            wanted -= got
        split(left, half)
        split([a - b for a, b in zip(held, left)], shards - half)

    split(list(quotas), shards)
    return out


def choose_large(large: list[tuple[int, int]], share: float, rest: int, small: int, chance: float) -> list[int]:
    """Keys of the large documents that the last pass takes, about `share` words of them and
    never more than rest. large: (key, size) in random order; chance, 0 to 1, decides on the
    document at the edge. Where the small documents can't fill what is left, more are taken,
    largest first, and as many of the first choice are given up as make that fit best."""
    first, left, passed = [], rest, 0
    for key, size in large:
        if passed + chance * size < share and size <= left:
            first.append((key, size))
            left -= size
        passed += size
    by_size = sorted(large, key=lambda d: -d[1])
    best, least = [], rest + 1
    for n in range(len(first), -1, -1):
        taken = dict(first[:n])
        left = rest - sum(taken.values())
        for key, size in by_size:
            if left > small and size <= left and key not in taken:
                taken[key] = size
                left -= size
        if max(0, left - small) < least:
            best, least = list(taken), max(0, left - small)
        if least <= rest // LARGE_PART:
            break
    return best


def _block(blocks: str = "blocks") -> Column:
    return F.pmod(F.col("__key"), F.col(blocks))


def plan_mix(sized: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The draw as one row per source. sized: __key, source, size."""
    spark = sized.sparkSession
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    goals = targets([r["size"] for r in found], settings)
    rows = []
    for no, (r, goal) in enumerate(zip(found, goals)):
        passes = int(goal // r["size"]) if r["size"] else 0
        blocks = min(MOST_BLOCKS, 1 << max(0, (r["rows"] // BLOCK_DOCUMENTS).bit_length() - 1))
        rest = round(goal - passes * r["size"])
        rows.append((no, r.source, r["size"], float(goal), passes, rest, rest // LARGE_PART, blocks))
    base = broadcast_bounded(spark.createDataFrame(
        rows, "no int, source string, source_size long, target double, passes int, rest long, most long, blocks long"), len(rows))
    placed = (sized.join(base.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).where("rest > 0 and size <= rest")
              .select("no", "__key", "size", (F.col("size") > F.col("most")).alias("large"), _block().alias("block")))

    # Twice LARGE_PART large documents have more than twice the words to fill, so no more are needed.
    sums = {(r.no, r.large): r["size"] for r in placed.groupBy("no", "large").agg(F.sum("size").alias("size")).collect()}
    first = F.row_number().over(Window.partitionBy("no").orderBy("__key"))
    singles = (placed.where("large").groupBy("no", "__key").agg(F.sum("size").alias("size"))
               .withColumn("n", first).where(F.col("n") <= 2 * LARGE_PART)
               .groupBy("no").agg(F.array_sort(F.collect_list(F.struct("__key", "size"))).alias("large")).collect())
    chance, large, left = np.random.Generator(np.random.PCG64(settings.seed)).random(len(rows)), {}, {r[0]: r[5] for r in rows}
    for no, docs in singles:
        small = sums.get((no, False), 0)
        share = left[no] * sums[no, True] / (sums[no, True] + small)
        large[no] = choose_large([tuple(d) for d in docs], share, left[no], small, chance[no])
        left[no] -= sum(d["size"] for d in docs if d["__key"] in set(large[no]))

    small = placed.where("not large").join(
        broadcast_bounded(spark.createDataFrame(list(left.items()), "no int, rest long"), len(rows)), "no")
    by_block = small.groupBy("no", "rest", "block").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("no").orderBy("block"))
    cut = (by_block.withColumn("upto", upto).where("upto > rest").groupBy("no")
           .agg(F.min(F.struct("block", (F.col("rest") - F.col("upto") + F.col("size")).alias("gap"))).alias("c"))
           .select("no", "c.*"))
    last = (small.drop("rest").join(broadcast_bounded(cut, len(rows)), ["no", "block"])
            .groupBy("no", "block", "gap", "__key").agg(F.sum("size").alias("size")))
    fill = F.aggregate(
        F.reverse(F.array_sort(F.collect_list(F.struct("size", "__key")))),
        F.struct(F.first("gap").alias("gap"), F.array().cast("array<long>").alias("keys")),
        lambda acc, d: F.when((d["size"] > 0) & (d["size"] <= acc["gap"]), F.struct(
            (acc["gap"] - d["size"]).alias("gap"), F.array_append(acc["keys"], d["__key"]).alias("keys"))).otherwise(acc),
        lambda acc: acc["keys"])
    fills = {r.no: r for r in last.groupBy("no", "block").agg(fill.alias("keys")).collect()}

    plan, quotas = [], []
    for no, source, size, goal, passes, rest, most, blocks in rows:
        end = fills[no].block if no in fills else blocks if sums.get((no, False)) else 0
        places = min(blocks, max(end + 1, round(blocks * rest / size))) if rest else 0
        quotas.append(passes * blocks + places)
        plan.append((source, size, goal, passes, blocks, max(places, 1), end, most,
                     list(fills[no]["keys"]) if no in fills else [], large.get(no, [])))
    ends = np.cumsum(splitting_tree(quotas, settings.shards, settings.seed), axis=0).T.tolist()
    return broadcast_bounded(spark.createDataFrame(
        [(*p, e) for p, e in zip(plan, ends)],
        "__of string, source_size long, target double, __passes int, __blocks long, __places long, __cut long, __most long, "
        "__fill array<long>, __large array<long>, __ends array<long>"), len(plan))


def draw(df: DataFrame, plan: DataFrame, size: Column, settings: MixSettings = MixSettings()) -> DataFrame:
    """Add source_size, target and draws to rows with __key and source; size is a row's size.

    draws is an array of (shard, place), one entry for each time that the mix takes the
    document; place orders the documents of a shard.
    """
    block = _block("__blocks")
    more = (((block < F.col("__cut")) & (size <= F.col("__most")))
            | ((block == F.col("__cut")) & F.array_contains("__fill", F.col("__key")))
            | F.array_contains("__large", F.col("__key")))

    def one(turn: Column) -> Column:
        at = turn * F.col("__blocks") + F.when(turn < F.col("__passes"), block).otherwise(F.pmod(block, F.col("__places")))
        return F.struct(F.size(F.filter("__ends", lambda e: e <= at)).alias("shard"),
                        F.xxhash64("__key", turn, F.lit(settings.seed)).alias("place"))

    def turns(times: Column) -> Column:
        return F.when(times > 0, F.sequence(F.lit(0), times - 1)).otherwise(F.array().cast("array<int>"))
    return (df.join(plan, F.col("source").eqNullSafe(F.col("__of")))
            .withColumn("draws", F.transform(computed_once(F.col("__passes") + more.cast("int"), turns), one))
            .drop("__of", "__passes", "__blocks", "__places", "__cut", "__most", "__fill", "__large", "__ends"))


def mix_amounts(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """How much of each document the mix takes: doc_id, size, source_size, target, taken, and
    shards, the output shard of each time that it is taken.

    Sizes are in words. Documents that the mix leaves out have taken 0; null and empty
    texts have size 0. Rows that repeat both id and text are drawn alike.
    """
    sized = staged(docs.select("doc_id", "source", document_key().alias("__key"), word_count(F.col("text")).alias("size")), "mix")
    drawn = draw(sized, plan_mix(sized, settings), F.col("size"), settings)
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"),
                        F.transform("draws", lambda d: d["shard"]).alias("shards"))


def mix_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The mix itself: the columns of docs, a row for each time that a document is taken,
    every output shard in one partition and in its shuffled order. Columns of any name are kept."""
    size = word_count(F.col("text")).alias("size")
    keyed = docs.select(F.struct("*").alias("row"), document_key().alias("__key"), "source", size)
    sized = staged(docs.select(document_key().alias("__key"), "source", size), "mix")
    drawn = draw(keyed, plan_mix(sized, settings), F.col("size"), settings).select("row", F.explode("draws").alias("draw"))
    return drawn.repartition(settings.shards, F.col("draw.shard")).sortWithinPartitions("draw.shard", "draw.place").select("row.*")
