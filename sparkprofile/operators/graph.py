"""Connected components of large graphs with DataFrame joins.

Implements the alternating large-star / small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each round is a
few joins and aggregations over the edge list, until the edges stop changing;
the number of rounds grows with the logarithm of the graph size. Each round's
least neighbours are stored before they are joined back: both join inputs are
then plain shuffles, which Spark can split where one node is a hub. Lineage is cut after every round by
checkpointing into the shared checkpoint folder, so a lost executor only
repeats the current round and the plan never grows.

Edges are built without emitting all pairs of a group: co-occurrence inside a
group (for example names in one document) is expressed as a star from every
member to the group's least member, which has the same components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprofile.session import cut_lineage


def row_star_edges(df: DataFrame, names) -> DataFrame:
    """Edges (src, dst) linking every name of a row to the row's least name.

    ``names`` is an array column of one row's group members. Linear in the
    number of memberships and computed inside each row (no shuffle): a row of g
    names gives at most g - 1 edges, never the g^2 pairs.
    """
    members = F.array_distinct(F.filter(names, lambda n: n.isNotNull()))
    return (
        df.select(members.alias("_m"))
        .where(F.size("_m") > 1)
        .select(F.explode("_m").alias("src"), F.array_min("_m").alias("dst"))
        .where(F.col("src") != F.col("dst"))
    )


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) with u > v, distinct, no self loops."""
    return (
        edges.select(
            F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
        )
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's strictly larger neighbours to its least neighbour (or itself)."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = cut_lineage(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return (
        both.join(m, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the least of them."""
    # Canonical edges have u > v: v is a smaller neighbour of u.
    m = cut_lineage(edges.groupBy("u").agg(F.min("v").alias("m")))
    moved = edges.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    hub = m.select("u", F.col("m").alias("v"))
    return _canonical(
        moved.unionByName(hub).select(F.col("u").alias("src"), F.col("v").alias("dst"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the least node of each node's connected component.

    ``nodes`` has a ``node`` column (isolated nodes are their own component);
    ``edges`` has ``src`` and ``dst``. Node values must be orderable; the least
    node of a component labels it.
    """
    current = cut_lineage(_canonical(edges))
    changed = 1
    while changed:
        nxt = cut_lineage(_small_star(_large_star(current)))
        # Converged when the edge set no longer changes: one full outer join
        # finds any edge present on one side only.
        changed = (
            nxt.withColumn("_new", F.lit(True))
            .join(current.withColumn("_old", F.lit(True)), ["u", "v"], "full_outer")
            .where(F.col("_new").isNull() | F.col("_old").isNull())
            .limit(1)
            .count()
        )
        current = nxt
    # After convergence every edge points from a node to its component's least node.
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(labels, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
