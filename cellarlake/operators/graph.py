"""Connected components of undirected graphs.

``connected_components`` contracts the graph by alternating two steps: every
node hands its larger neighbours to its smallest neighbour, then every node
links its smaller neighbours to the smallest of them.  Both keep the
components intact and shorten paths geometrically, so a chain of thousands of
nodes needs a handful of rounds.  Rounds repeat until the links stop
changing; there is no limit on them.  Each round is written to the checkpoint
folder, which keeps the plan short and lets a lost executor recompute only
the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlake.session import reliable_checkpoint


def _state(links: DataFrame) -> tuple:
    """Row count and order-free checksum of the links, to see whether a round changed them."""
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, component))")).first())


def _contract(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
    lowest = both.groupBy("node").agg(F.min("component").alias("_low"))
    large = (
        both.join(lowest, "node")
        .where(F.col("component") > F.col("node"))
        .select(F.col("component").alias("node"), F.least("node", "_low").alias("component"))
        .distinct()
    )
    lowest = large.groupBy("node").agg(F.min("component").alias("_low"))
    is_lowest = F.col("component") == F.col("_low")
    return (
        large.join(lowest, "node")
        .select(F.when(is_lowest, F.col("node")).otherwise(F.col("component")).alias("node"),
                F.col("_low").alias("component"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``src, dst``) with a neighbour.

    ``component`` is the smallest node of the component.  Edges with a NULL
    end and links of a node to itself are ignored, so a node without any
    other link is absent from the result.
    """
    links = reliable_checkpoint(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("component"))
        .distinct(),
        "graph_links",
    )
    state = _state(links)
    while state[0]:
        contracted = reliable_checkpoint(_contract(links), "graph_links")
        links, before, state = contracted, state, _state(contracted)
        if state == before:
            break
    roots = links.select(F.col("component").alias("node"), "component").distinct()
    return links.unionByName(roots)


def propagate_min_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """The smallest label in each node's connected component.

    ``edges`` has columns ``src, dst`` (undirected); ``labels`` has
    ``node, label`` for every node, where a NULL label never wins.
    Returns ``node, label``.
    """
    placed = labels.join(connected_components(edges), "node", "left").select(
        "node", "label", F.coalesce("component", "node").alias("component")
    )
    lowest = placed.groupBy("component").agg(F.min("label").alias("label"))
    return placed.select("node", "component").join(lowest, "component").select("node", "label")
