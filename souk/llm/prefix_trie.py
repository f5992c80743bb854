"""A trie of the prefixes that conversations share.

A node stands for a distinct sequence of first turns. All nodes come from one ROLLUP over
columns that hold the ids of a conversation's turns by position. Conversations longer than
the columns go on in further rows, keyed by the node that their earlier turns end in.

Sums over subtrees need no walk over the tree: every node is owned by its smallest member,
and a conversation owns an unbroken last part of its path. What a subtree holds is thus a
sum over the members of its top, which the same ROLLUP gives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.staging import staged

BLOCK = 8                                  # turns in a row of positional columns
TURNS = [f"t{i}" for i in range(BLOCK)]
ROOT = b""                                 # id of the node without turns
HOT_PARENTS = 1000                         # at most so many nodes can have a thousandth of all nodes below them


def gather_turns(turns: DataFrame) -> DataFrame:
    """conv_id and its turns, an array of (role, text), from rows conv_id, turn, role, text.

    Turns are ordered by turn, role and text, nulls first. Null roles and texts count as
    empty, repeated rows are repeated turns, and rows without a conv_id are left out. A
    conversation is one value and must fit in a task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def _key(value: Column) -> Column:
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def _node(above: Column, turn_ids: Column) -> Column:
    """Id of the node that turn_ids, an array of at most BLOCK ids, lead to from above."""
    below = F.aggregate(turn_ids, above, lambda joined, t: F.concat(joined, t))
    return F.when(F.size(turn_ids) > 0, _key(below)).otherwise(above)


def _paths(conversations: DataFrame) -> DataFrame:
    """Per conversation: ids and sizes of its turns, the node above each block of turns, and
    the node that it ends in."""
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    turn_id = lambda t: _key(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary"))
    read = staged(conversations.select("conv_id", F.transform(turns, turn_id).alias("ids"),
                                       F.transform(turns, lambda t: F.octet_length(t["text"]).cast("long")).alias("sizes")), "turn-ids")
    whole = F.floor((F.size("ids") - 1) / BLOCK).cast("int")  # full blocks before the last
    further = F.when(whole > 0, F.sequence(F.lit(0), whole - 1)).otherwise(F.array().cast("array<int>"))
    above = F.aggregate(further, F.array(F.lit(ROOT)), lambda nodes, b: F.array_append(nodes, _node(F.element_at(nodes, -1), F.slice("ids", b * BLOCK + 1, BLOCK))))
    last = _node(F.element_at("above", -1), F.slice("ids", (F.size("above") - 1) * BLOCK + 1, BLOCK))
    return read.withColumn("above", above).withColumn("end", last)


def _roll_up(paths: DataFrame, measures: str) -> DataFrame:
    """One row per node: parent, node, depth, n_convs, conv_id and the given measures.

    Measures are SQL aggregates over the members. They may use `depth`, `n_turns`, `leaf`
    and `saved`, an array by position in the block.
    """
    blocks = paths.select("*", F.size("ids").alias("n_turns"), F.posexplode("above").alias("block", "top")).select(
        "*", *[F.get("ids", F.col("block") * BLOCK + i).alias(t) for i, t in enumerate(TURNS)])
    columns = ", ".join(TURNS)
    depth = f"(block * {BLOCK} + {BLOCK} - bit_count(grouping_id()))"
    rolled = paths.sparkSession.sql(
        f"SELECT top, {columns}, {depth} AS depth, {BLOCK} - bit_count(grouping_id()) AS level, count(*) AS n_convs, min(conv_id) AS conv_id, "
        f"{measures} FROM {{blocks}} GROUP BY block, top, ROLLUP({columns})", blocks=blocks)
    path = F.slice(F.array(*TURNS), 1, F.col("level"))
    # A block's total repeats the node above it, and conversations that have ended have null turns.
    real = F.when(F.col("level") == 0, F.col("depth") == 0).otherwise(F.get(F.array(*TURNS), F.col("level") - 1).isNotNull())
    parent = F.when(F.col("level") > 0, _node(F.col("top"), F.slice(F.array(*TURNS), 1, F.greatest(F.col("level") - 1, F.lit(0)))))
    return rolled.where(real).select(parent.alias("parent"), _node(F.col("top"), path).alias("node"), *[c for c in rolled.columns if c not in ("top", "level", *TURNS)])


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add n_children and the parent's smallest member."""
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    # Most nodes may lie under a few parents. These are few by their share, so they are broadcast.
    hot = parents.where(F.col("n_children") * HOT_PARENTS >= nodes.count()).select(F.col("above").alias("hot"), F.col("parent_conv_id").alias("hot_conv_id"))
    found = nodes.join(F.broadcast(hot), F.col("parent") == F.col("hot"), "left")
    other = F.when(F.col("hot").isNull(), F.col("parent")).otherwise(F.col("node"))  # spreads rows that are served
    return (found.join(parents.drop("n_children"), other == F.col("above"), "left")
            .withColumn("parent_conv_id", F.when(F.col("parent").isNotNull(), F.coalesce("hot_conv_id", "parent_conv_id"))).drop("above", "hot", "hot_conv_id"))


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes, and for every conversation the node that it ends in (conv_id, node).

    Input columns conv_id, unique and not null, and turns, an array of (role, text) without
    nulls; null or empty turns make a conversation that ends in the root. Nodes: node and
    parent (binary ids), conv_id (the smallest member), depth, parent_conv_id, n_convs (the
    members: conversations that start with the node's turns), n_children, n_leaves (nodes
    without children in the subtree, the top included) and saved_bytes: text bytes that need
    not be processed again in the subtree if each node is processed once.
    """
    paths = staged(_paths(conversations), "paths")
    first = _roll_up(paths, "max(n_turns) AS deepest")
    owned = first.groupBy("conv_id").agg(F.min("depth").alias("owned"), F.bool_or(F.col("deepest") == F.col("depth")).alias("leaf"))
    known = paths.join(owned, "conv_id", "left")
    # Bytes of the turns from each place on that an earlier conversation already has.
    shared = F.when(F.col("owned").isNull(), F.size("ids")).otherwise(F.greatest(F.col("owned") - 1, F.lit(0)))
    saved = F.reverse(F.aggregate(F.reverse(F.slice("sizes", 1, shared)), F.array(F.lit(0).cast("long")),
                                  lambda sums, size: F.array_append(sums, F.element_at(sums, -1) + size)))
    nodes = _roll_up(known.withColumn("saved", saved), (
        "count_if(leaf) AS n_leaves, "
        f"sum(coalesce(get(saved, greatest(block * {BLOCK} + {BLOCK} - bit_count(grouping_id()) - 1, 0)), 0)) AS saved_bytes"))
    return _with_parents(nodes), paths.select("conv_id", F.col("end").alias("node"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, state = None, None

    def made(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])

    for batch in batches:
        done = []
        for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if key != node:
                if state:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield made(done)
    if state:
        yield made([(node, state.hexdigest())])


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 (hex) of the ids of the conversations that end in each node, ascending and
    joined by commas. Ids are joined by ranges first; a node's ranges are hashed one by one."""
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    ranges = ends.groupBy("node", F.shiftright("conv_id", 12).alias("range")).agg(ids)
    return ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(_digest, "node binary, ends_sha256 string")


def summarize_trie(conversations: DataFrame) -> DataFrame:
    """The trie's nodes with a digest of the conversations that end in each."""
    nodes, ends = prefix_trie(conversations)
    nothing = hashlib.sha256().hexdigest()
    numbers = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
    return nodes.join(digest_ends(ends), "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *[F.col(c).cast("long").alias(c) for c in numbers],
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
