"""Connected components of an undirected graph held as DataFrames.

Nodes are any orderable column; a component is labelled by its smallest node.  Two steps
alternate until the edges no longer change: each node links its larger neighbours to the
smallest node it knows, then its smaller neighbours and itself.  Both keep the components
and bring every node closer to the smallest one, so that each component ends as a star, in
a number of rounds that grows with the logarithm of its longest chain.  Each round's edges
are written to the shared folder and read back, which keeps the lineage one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.session import materialize


def star_edges(memberships: DataFrame, group: list[str], node: str = "node") -> DataFrame:
    """Link every member of a group to the group's smallest member.

    This connects exactly the same nodes as linking all pairs within the group, with one
    edge per member instead of one per pair.
    """
    hubs = memberships.groupBy(*group).agg(F.min(node).alias("hub"))
    edges = memberships.join(hubs, group).select(F.col(node).alias("src"), F.col("hub").alias("dst"))
    return edges.where(F.col("src") != F.col("dst")).distinct()


def _link_larger(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest of itself and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low"))
    low = F.least("src", "low")
    return both.join(lowest, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), low.alias("dst"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them; ``src`` is the larger end."""
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(lowest, "src").where(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(lowest.select("src", F.col("low").alias("dst"))).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """(src, dst): every linked node but the smallest of its component, and that smallest node."""
    ends = edges.where(F.col("src") != F.col("dst"))
    stars = materialize(ends.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "edges")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())

    before = None
    while (now := state(stars)) != before:
        before, stars = now, materialize(_link_smaller(_link_larger(stars)), "edges")
    return stars


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label, size): the smallest node of each node's component and its size.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``.
    """
    stars = component_stars(edges).select(F.col("src").alias("node"), F.col("dst").alias("low"))
    labels = nodes.distinct().join(stars, "node", "left").select("node", F.coalesce("low", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", "label", "size")
