"""Connected components as Spark joins.

Links are rewritten in alternating steps until every component is a star around its
smallest node.  The first step hands each node's larger neighbours to the smallest node
it touches, the second does the same for the node itself and its smaller neighbours.
The number of steps grows with the logarithm of a component's size, not with the length
of its longest chain.  Both steps are a ``min`` per node (combined before the shuffle)
joined back to the links, so a node with a huge number of links is split like any other
skewed join.  Each round is checkpointed in the session's shared folder, which keeps the
lineage one round long and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("root"))
    return (both.where(F.col("other") > F.col("node")).join(smallest, "node")
            .select(F.col("other").alias("hi"), F.least("root", "node").alias("lo")).distinct())


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("hi").agg(F.min("lo").alias("root"))
    moved = links.join(smallest, "hi").where(F.col("lo") != F.col("root")).select(F.col("lo").alias("hi"), "root")
    return moved.union(smallest).toDF("hi", "lo").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links`` that has a link to another node.

    ``links`` holds one row per undirected link; repeated links, links in both directions
    and links of a node to itself change nothing, and rows with a null end are ignored.
    ``component`` is the smallest node reachable.  No links give an empty table.
    """
    shared_dir(links.sparkSession)
    current = (links.where(F.col(a) != F.col(b))
               .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint())
    seen = _fingerprint(current)
    while seen[0]:
        current = _smaller_to_smallest(_larger_to_smallest(current)).checkpoint()
        before, seen = seen, _fingerprint(current)
        if before == seen:
            break
    roots = current.select("lo").distinct()
    return (current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(roots.select("lo", "lo")))


def connected_components(edges: DataFrame, node: str = "user_id", via: str = "device_id") -> DataFrame:
    """(node, component) for every node with an edge; ``component`` is the smallest node
    id reachable through shared ``via`` values.  ``edges`` must hold non-null pairs."""
    pairs = edges.select(node, via).distinct()
    # All nodes that share a value hang on the smallest of them: one link a pair.
    roots = pairs.groupBy(via).agg(F.min(node).alias("root"))
    found = link_components(pairs.join(roots, via), node, "root").withColumnRenamed("node", node)
    return (pairs.select(node).distinct().join(found, node, "left")
            .select(node, F.coalesce("component", node).alias("component")))
