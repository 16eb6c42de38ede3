"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps link every node to the smallest node it can see, until each
component is a star around its smallest node. The number of rounds grows with the logarithm of the graph's
size, not with its longest chain. Each round is written to shared storage, so a lost executor repeats a part of
one round only, and the minima are written before they are joined back, so that adaptive execution can split
a node with very many edges over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.sources.scratch import materialize


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    ``edges`` holds undirected links of any orderable type; repeated links, links of a node to itself and links
    with a NULL end are allowed. ``component`` is the smallest node reachable. Nodes absent from the result are
    their own component.
    """
    a, b = F.col(left), F.col(right)
    stars = materialize(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    )
    state = _fingerprint(stars)
    while state[0]:
        swapped = stars.select(F.col("component").alias("node"), F.col("node").alias("component"))
        stars = materialize(_small_star(_large_star(stars.unionByName(swapped))))
        previous, state = state, _fingerprint(stars)
        if state == previous:
            break
    return stars


def _large_star(both: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node in sight. ``both`` has each link twice."""
    lowest = materialize(
        both.groupBy("node").agg(F.min("component").alias("low")).select("node", F.least("node", "low").alias("low"))
    )
    return (
        both.where(F.col("component") > F.col("node"))
        .join(lowest, "node")
        .select(F.col("component").alias("node"), F.col("low").alias("component"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. ``links`` go from larger to smaller."""
    links = materialize(links)
    lowest = materialize(links.groupBy("node").agg(F.min("component").alias("low")))
    moved = (
        links.join(lowest, "node")
        .where(F.col("component") != F.col("low"))
        .select(F.col("component").alias("node"), F.col("low").alias("component"))
    )
    return moved.unionByName(lowest.select("node", F.col("low").alias("component"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free hash sum of a link table: equal for two rounds only when nothing moved."""
    return tuple(
        links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))
        ).first()
    )
