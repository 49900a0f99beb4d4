"""Connected components of a bipartite graph (entities linked through hubs).

Every entity starts labelled with itself, and labels only ever fall to a
smaller entity id of the same component. One round

1. gives each hub the smallest label among its entities, and each entity the
   smallest label among its hubs;
2. passes that label on to the entity which the old label names, so that
   whole trees of entities are hooked onto a smaller one, not single entities;
3. jumps pointers: an entity takes the label of its label.

The rounds end when no label changes. Hooking whole trees keeps their number
logarithmic whatever the order of the ids along a chain, so there is no limit
on rounds.

All steps are aggregations and joins: a hub shared by a third of all entities
is reduced with a partial aggregation, never gathered in one task. Each round
is written to the shared work folder and read back, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.sinks.tables import settled


def connected_components(nodes: DataFrame, links: DataFrame, node: str, hub: str) -> DataFrame:
    """(node, component) where component is the smallest node id reachable.

    ``nodes`` has one column ``node`` (every entity, linked or not) and
    ``links`` holds (node, hub) pairs; pairs with a null on either side link
    nothing.
    """
    links = settled(links.select(F.col(node).alias("_n"), F.col(hub).alias("_h"))
                         .where(F.col("_n").isNotNull() & F.col("_h").isNotNull())
                         .distinct(), "component-links")
    labels = settled(links.select("_n").distinct()
                          .select("_n", F.col("_n").alias("_l"), F.lit(True).alias("_moved")),
                     "component-labels")
    while labels.where("_moved").limit(1).count():
        hub_min = links.join(labels, "_n").groupBy("_h").agg(F.min("_l").alias("_m"))
        nearest = links.join(hub_min, "_h").groupBy("_n").agg(F.min("_m").alias("_m"))
        near = labels.select("_n", "_l").join(nearest, "_n")
        hooks = near.groupBy(F.col("_l").alias("_n")).agg(F.min("_m").alias("_k"))
        stepped = (near.join(hooks, "_n", "left")
                       .select("_n", F.col("_l").alias("_old"),
                               F.least("_m", F.coalesce("_k", "_m")).alias("_l")))
        parents = stepped.select(F.col("_n").alias("_p"), F.col("_l").alias("_pl"))
        jumped = stepped.join(parents, stepped["_l"] == parents["_p"])
        labels = settled(jumped.select("_n", F.col("_pl").alias("_l"),
                                       (F.col("_pl") < F.col("_old")).alias("_moved")),
                         "component-labels")
    found = labels.select(F.col("_n").alias(node), F.col("_l").alias("component"))
    return (nodes.select(node).distinct().join(found, node, "left")
                 .select(node, F.coalesce("component", node).alias("component")))
