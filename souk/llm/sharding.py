"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring is divided into equal cells. Every shard owns many virtual nodes on it, and a
key belongs to the first virtual node clockwise from its cell. A shard takes at most its
capacity; keys beyond that continue clockwise to the next virtual node whose shard has
room. Capacities add up to the number of rows and differ by one at most, so shard sizes
do too, while most keys stay at home when a shard is added.

Only counts reach the Spark driver: one number per ring cell, plus one per extra slice
of an overfull cell. Rows of one key can be many (copies of one text, a third of all
rows), so a cell that holds far more than the average is sliced and no task numbers the
whole cell.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.staging import staged
from souk.operators.joins import broadcast_bounded

RING_CELLS = 1 << 15
VIRTUAL_NODES = 256
ROWS_PER_SLICE = 1_000_000

Piece = tuple[int, int, int, int, int, int]  # cell, slice, first rank, rank after the last, shard, first slot


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = RING_CELLS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order. A shard's nodes depend on its
    number alone, so a further shard leaves all others where they are."""
    def place(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), "big")
    points = sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))
    return [((p * cells) >> 64, s) for p, s in points]


def bounded_loads(counts: list[tuple[int, int, int]], shards: int, virtual_nodes: int = VIRTUAL_NODES,
                  cells: int = RING_CELLS) -> list[Piece]:
    """Deal counted rows out to shards. counts: (cell, slice, rows) in ring order.

    Every row first goes to the owner of its cell; rows for which the owner has no room
    then walk clockwise. Slots number each shard's rows from 0 without a gap.
    """
    total = sum(n for _, _, n in counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    nodes = ring_nodes(shards, virtual_nodes, cells)
    at = [c for c, _ in nodes]
    following = list(range(1, len(nodes) + 1))
    following[-1] = 0
    pieces: list[Piece] = []

    def take(cell: int, part: int, lo: int, n: int, shard: int) -> int:
        got = min(n, room[shard])
        if got:
            pieces.append((cell, part, lo, lo + got, shard, used[shard]))
            room[shard] -= got
            used[shard] += got
        return got

    waiting = []
    for cell, part, n in counts:
        home = bisect_left(at, cell) % len(nodes)
        got = take(cell, part, 0, n, nodes[home][1])
        if got < n:
            waiting.append((cell, part, got, n, home))
    for cell, part, lo, n, home in waiting:
        node, passed = home, []
        while lo < n:
            if room[nodes[node][1]]:
                lo += take(cell, part, lo, n - lo, nodes[node][1])
            else:  # full for good: later walks skip it
                passed.append(node)
                node = following[node]
        for p in passed:
            following[p] = node if node != p else following[p]
    return pieces


def shard_rows(df: DataFrame, key: Column, shards: int, order: list[str], cells: int = RING_CELLS,
               virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (the row's place in its shard, gapless from 0).

    Rows with equal `key` share a ring position and stay in one shard unless it is full.
    `order` names the columns that order rows within a position; rows equal in all of them
    may swap places. Null keys and nulls in `order` are values like any other, an empty
    table stays empty, and columns named shard or slot are replaced.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    cell, part, rank = "__cell", "__part", "__rank"
    df = df.withColumn(cell, F.shiftrightunsigned(F.xxhash64(key), 64 - (cells - 1).bit_length()).cast("int"))
    sizes = df.groupBy(cell).count().collect()
    if not sizes:
        return df.drop(cell).withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    usual = min(ROWS_PER_SLICE, max(1, 4 * sum(r["count"] for r in sizes) // len(sizes)))
    hot = {r[cell]: -(-r["count"] // usual) for r in sizes if r["count"] > usual}
    if hot:
        slices = broadcast_bounded(spark.createDataFrame(list(hot.items()), f"{cell} int, __slices int"), len(hot), cells)
        df = (df.join(slices, cell, "left")
              .withColumn(part, F.when(F.col("__slices").isNull(), 0).otherwise(
                  F.pmod(F.xxhash64(*order), F.col("__slices"))).cast("int")).drop("__slices"))
        counts = sorted(tuple(r) for r in df.groupBy(cell, part).agg(F.count(F.lit(1)).cast("long")).collect())
    else:
        df = df.withColumn(part, F.lit(0))
        counts = sorted((r[cell], 0, r["count"]) for r in sizes)
    pieces = bounded_loads(counts, shards, virtual_nodes, cells)
    plan = spark.createDataFrame(pieces, f"{cell} int, {part} int, __lo long, __hi long, shard int, __slot long")
    numbered = df.withColumn(rank, F.row_number().over(Window.partitionBy(cell, part).orderBy(*order)) - 1)
    return (numbered.join(broadcast_bounded(plan, len(pieces), 4 * cells), [cell, part])
            .where(F.col(rank).between(F.col("__lo"), F.col("__hi") - 1))
            .withColumn("slot", F.col("__slot") + F.col(rank) - F.col("__lo"))
            .drop(cell, part, rank, "__lo", "__hi", "__slot"))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Size, checksum, shard and slot of every document, dealt out by its text.

    size is the UTF-8 length plus 8 bytes for the record's frame; a null text has length
    0 and checksum 0. Shards hold row counts that differ by one at most (law "rows").
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("__key")), "shards")
    dealt = shard_rows(rows, F.col("__key"), shards, ["__key", "doc_id", "size", "text_crc32"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
