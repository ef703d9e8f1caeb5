"""Connected components over an edge list, by repeated contraction.

In each round every node picks its smallest neighbour.  The picks form trees
of two nodes or more; each tree becomes one node, and the links between trees
stay.  So at least half of the nodes that still have links vanish in a round,
whatever the shape of the graph: a chain of a million nodes takes about
twenty rounds, a star takes one.  The loop ends when no link is left.  Each
round's tables are written to the shared work folder, so plans and their size
estimates do not grow and a lost executor replays one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import staged


def _roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node with links: the root of the tree that the picks form."""
    # A grouped minimum is combined map-side, so a hub's links are never gathered.
    picks = staged(links.groupBy("a").agg(F.min("b").alias("p")), "components")
    back = picks.select(F.col("a").alias("p"), F.col("p").alias("pp"))
    # Picks can only circle between two nodes; the smaller one is the root.
    tree = picks.join(back, "p").select(
        F.col("a").alias("node"),
        F.when((F.col("pp") == F.col("a")) & (F.col("a") < F.col("p")), F.col("a")).otherwise(F.col("p")).alias("root"))
    tree = staged(tree, "components")
    while True:  # each step halves the distance to the root
        above = tree.select(F.col("node").alias("root"), F.col("root").alias("next"))
        stepped = staged(tree.join(above, "root").select(
            "node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "components")
        tree = stepped.select("node", "root")
        if stepped.where("moved").isEmpty():
            return tree


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return ``node, component`` where component is the smallest node id of its component.

    ``edges`` holds undirected links; isolated nodes must appear as self-links.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = staged(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "components")
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    links = both.where("a != b")
    while not links.isEmpty():
        roots = _roots(links)
        labels = staged(labels.join(roots.select(F.col("node").alias("label"), "root"), "label", "left")
                        .select("node", F.coalesce("root", "label").alias("label")), "components")
        links = links.join(roots.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a") \
            .join(roots.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b") \
            .where("ra != rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct()
        links = staged(links, "components")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
