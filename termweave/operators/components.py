"""Connected components of a graph given as links or as shared groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.session import discard, materialize


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    Alternates two steps until each component is a star around its smallest node.  The large-star step hangs every larger neighbour
    of a node below the node's smallest neighbour; the small-star step does the same for the smaller
    neighbours.  Both keep the components as they are and shorten paths, so a chain of n nodes
    settles in about log(n) rounds and no round limit is needed.  The smallest neighbour is a ``min``
    (combined before the shuffle) joined back to the links, so a node with very many links is
    never gathered in one task.

    Links with a null end or equal ends are ignored.  Returns (node, component) for every node
    that has a link; an empty input gives an empty result.
    """
    edges = materialize(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    while _tangled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")
        )
        tangled, edges = edges, materialize(small.distinct())
        discard(tangled)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _tangled(edges: DataFrame) -> bool:
    """Whether some node hangs below another and has a second link, so that the links aren't stars yet."""
    ends = edges.select("u", F.lit(1).alias("hangs")).unionByName(edges.select(F.col("v").alias("u"), F.lit(0).alias("hangs")))
    nodes = ends.groupBy("u").agg(F.sum("hangs").alias("hangs"), F.count(F.lit(1)).alias("links"))
    return nodes.where("hangs > 0 and links > 1").count() > 0


def connected_components(memberships: DataFrame, node: str, group: list[str]) -> DataFrame:
    """Label each node with the smallest node connected to it through shared groups.

    ``memberships`` holds (node, group...) rows: a node belongs to every group it appears with, and
    two nodes are linked when they share a group.  Each group links its nodes to its smallest one,
    so a group of k nodes costs k links instead of k² pairs.

    Returns (node, component) for every node whose groups hold at least two distinct nodes; nodes
    alone in all their groups are left out.
    """
    pairs = memberships.select(node, *group).where(F.col(node).isNotNull()).distinct()
    for g in group:
        pairs = pairs.where(F.col(g).isNotNull())
    first = pairs.groupBy(*group).agg(F.min(node).alias("_first"))
    found = link_components(pairs.join(first, group), node, "_first")
    return found.withColumnRenamed("node", node)
