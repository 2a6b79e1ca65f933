"""Connected components by contraction, as Spark joins and grouped minimums.

Every node has a fixed pseudo-random rank.  In each pass a node picks the
lowest-ranked node among itself and its neighbours, and all nodes that picked
the same one become a single node of the next, smaller graph.  Only nodes
that are the lowest in some neighbourhood survive, a constant fraction at
most, so the passes grow with the logarithm of the largest component,
whatever its shape and whatever the order of its ids: a chain, a star and a
clique all shrink geometrically.  A node with very many neighbours costs one
row per map task in the grouped minimum.

Each pass writes its picks and the contracted links to the shared checkpoint
folder, which cuts the lineage of the loop and lets a lost executor's work be
redone from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.session import materialize


def _ranked(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of the undirected links (``a``, ``b``).

    ``component`` is the smallest node of its component.  Repeated links,
    links in both directions and links from a node to itself are fine; a link
    with a NULL end is ignored.  Nodes that have no link to another node are
    not returned.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    current = materialize(ends.distinct(), "links")
    picks = []
    while current.limit(1).count():
        both = current.union(current.select("b", "a"))
        pick = (both.groupBy("a").agg(F.min(_ranked("b")).alias("near"))
                .select(F.col("a").alias("node"), F.least(_ranked("a"), "near")["node"].alias("pick")))
        pick = materialize(pick, "picks")
        picks.append(pick)
        at_a, at_b = (pick.select(F.col("node").alias(c), F.col("pick").alias(f"pick_{c}")) for c in "ab")
        current = materialize(current.join(at_a, "a").join(at_b, "b").where("pick_a <> pick_b")
                              .select(F.least("pick_a", "pick_b").alias("a"),
                                      F.greatest("pick_a", "pick_b").alias("b")).distinct(), "links")
    if not picks:
        return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    root = picks.pop()
    while picks:
        later = root.select(F.col("node").alias("pick"), F.col("pick").alias("last"))
        root = (picks.pop().join(later, "pick", "left")
                .select("node", F.coalesce("last", "pick").alias("pick")))
    root = materialize(root, "roots")
    return (root.join(root.groupBy("pick").agg(F.min("node").alias("component")), "pick")
            .select("node", "component"))


def connected_components(items: DataFrame, edges: DataFrame, item: str = "item",
                         key: str = "key") -> DataFrame:
    """(item, component) where items that share a key belong together.

    ``items`` has one row per item (column ``item``); ``edges`` has (item, key)
    rows, NULL keys ignored.  Each key links its items to the smallest of them,
    so a key costs as many links as it has items.  Items without keys are
    their own component.
    """
    e = materialize(edges.select(F.col(item).alias("a"), F.col(key).alias("k"))
                    .where(F.col("k").isNotNull()).distinct(), "edges")
    found = linked_components(e.join(e.groupBy("k").agg(F.min("a").alias("b")), "k"))
    return (items.select(F.col(item).alias("node")).distinct().join(found, "node", "left")
            .select(F.col("node").alias(item), F.coalesce("component", "node").alias("component")))
