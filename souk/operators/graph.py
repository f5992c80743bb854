"""Connected components of links between ids, by star contraction.

Each round lets every node hand its larger neighbours to its smallest one and then
folds the remaining smaller neighbours together (the large-star and small-star steps),
until every component is one star around its smallest id. Distances shrink by a
constant factor per round, so a chain of n ids takes about log n rounds, and the loop
ends when only stars are left; there is no limit on rounds. A round is a few
aggregations and joins whose size follows the number of links; the links are
checkpointed each round, so the lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import checkpoint_root


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links as (u, v) with u > v."""
    return links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _contract(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    lowest = large.groupBy("u").agg(F.min("v").alias("m"))
    return _downward(large.join(lowest, "u").select(
        F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
        .alias("e")).select("e.*"))


def _is_settled(links: DataFrame) -> bool:
    """Every id has one smaller neighbour at most, and none has both smaller and larger ones."""
    ends = links.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("below")),
                                          F.struct(F.col("v").alias("id"), F.lit(0).alias("below")))).alias("e")).select("e.*")
    mixed = ends.groupBy("id").agg(F.sum("below").alias("below"), F.min("below").alias("least"))
    return mixed.where("below > 1 or (below = 1 and least = 0)").isEmpty()


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id that a link joins to another; component is the
    smallest id reachable. Ids without a link to another id are left out."""
    checkpoint_root(links.sparkSession)
    current = _downward(links.select(F.col(a).alias("u"), F.col(b).alias("v"))).checkpoint(eager=True)
    while not _is_settled(current):
        current = _contract(current).checkpoint(eager=True)
    members = current.select(F.col("u").alias("id"), F.col("v").alias("component"))
    hubs = current.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return members.unionByName(hubs)


def connected_components(ids: DataFrame, memberships: DataFrame) -> DataFrame:
    """(id, component) for every id of `ids` (column id); the component is the smallest
    id of its connected group. `memberships` has columns id and key; ids sharing a key
    are linked, through the key's smallest id rather than pair by pair."""
    hubs = memberships.groupBy("key").agg(F.min("id").alias("hub"))
    links = memberships.join(hubs, "key").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    found = linked_components(links)
    return (ids.select("id").distinct().join(found, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
