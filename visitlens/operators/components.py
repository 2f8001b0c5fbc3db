"""Connected components of an undirected graph given as an edge frame.

Nodes get long ids in binary name order (a range-partitioned sort, then
``monotonically_increasing_id``, which grows with the partition index), so the
smallest id of a component is its smallest name and the final naming needs
only joins on longs.  Every node's label starts as its own id and is lowered
round by round:

* propagate: a node takes the smallest label among itself and its neighbours;
* hook: the node that a label names takes the smallest label next to any node
  that carries it, so whole clusters merge and not only their rims;
* jump: a node takes its label's label, which halves the distance to the
  component's smallest node.

Together these settle a chain of any order in a number of rounds that grows with
the logarithm of its length.  Each round's result is checkpointed to the shared
folder, which keeps lineage short and lets a lost executor recompute only the
current round.  The loop ends when no label changes, an action that returns one
number.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.plans.workspace import shared_dir

log = logging.getLogger(__name__)


def smallest_labels(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Columns node, label: the smallest node each node is linked with, directly or through others.

    ``links`` has the long columns src and dst, in one direction or both, and
    ``nodes`` the long column node with every end of a link once.
    """
    shared_dir(links.sparkSession)
    graph = links.union(links.select("dst", "src")).where("src != dst").distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label"))
    rounds, changed = 0, 1
    while changed:
        rounds += 1
        near = labels.select(F.col("node").alias("src"), F.col("label").alias("near"))
        own = labels.select(F.col("node").alias("dst"), F.col("label").alias("own"))
        offers = graph.join(near, "src").join(own, "dst").where("near < own")
        offered = offers.select(F.explode(F.array("dst", "own")).alias("node"), F.col("near").alias("label"))
        spread = (
            labels.withColumn("before", F.col("label"))
            .unionByName(offered.withColumn("before", F.lit(None).cast("long")))
            .groupBy("node").agg(F.min("label").alias("label"), F.max("before").alias("before"))
        )
        target = spread.select(F.col("node").alias("label"), F.col("label").alias("jumped"))
        settled = spread.join(target, "label", "left").select(
            "node", F.least("label", F.coalesce("jumped", "label")).alias("label"), "before"
        ).checkpoint()
        changed = settled.where("label != before").limit(1).count()
        labels = settled.select("node", "label")
    log.info("connected components settled after %d rounds", rounds)
    return labels


def connected_components(
    edges: DataFrame, src: str, dst: str, nodes: DataFrame | None = None
) -> DataFrame:
    """Columns node, component (the smallest node of its component), component_size.

    ``edges`` holds node values in ``src`` and ``dst``; a row with a NULL end is ignored.
    ``nodes`` (one column) adds nodes that may have no edge.  Nodes compare in binary
    string order.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    endpoints = pairs.select(F.col("a").alias("name")).union(pairs.select(F.col("b").alias("name")))
    if nodes is not None:
        extra = nodes.select(F.col(nodes.columns[0]).alias("name"))
        endpoints = endpoints.union(extra.where(F.col("name").isNotNull()))
    names = (
        endpoints
        .distinct()
        .orderBy("name")
        .withColumn("id", F.monotonically_increasing_id())
        .checkpoint()
    )
    ids_a = names.select(F.col("name").alias("a"), F.col("id").alias("ia"))
    ids_b = names.select(F.col("name").alias("b"), F.col("id").alias("ib"))
    linked = pairs.distinct().join(ids_a, "a").join(ids_b, "b").where(F.col("ia") != F.col("ib"))
    labels = smallest_labels(
        linked.select(F.col("ia").alias("src"), F.col("ib").alias("dst")), names.select(F.col("id").alias("node"))
    )

    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    # One row per component on each side, so this join is small; the node-level frame then
    # needs a single join on the label.
    components = sizes.join(names.select(F.col("id").alias("label"), F.col("name").alias("component")), "label")
    node_names = names.select(F.col("id").alias("node"), F.col("name"))
    named = labels.join(node_names, "node").join(components, "label")
    return named.select(F.col("name").alias("node"), "component", "component_size")
