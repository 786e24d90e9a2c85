"""Connected components of a graph given as an edge table.

Every node takes the smallest label among itself and its neighbours, then jumps to its
label's label, until nothing changes.  The jumps halve the distance to the smallest node, so
long chains need few passes.  Hot nodes cost one pre-aggregated row per task and pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pricestar.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)``; ``root`` is its component's least node.

    Edges count in both directions, may repeat and may join a node with itself; edges with a
    null end are ignored.  An empty table gives an empty result.
    """
    known = edges.where("a is not null and b is not null").select("a", "b")
    both = saved(known.union(known.select("b", "a")).distinct())
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                   .select("node", F.least("node", "near").alias("root")))
    while True:
        seen = labels.select(F.col("node").alias("b"), "root")
        nearest = both.join(seen, "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        pulled = labels.join(nearest, "node").select(
            "node", "root", F.least("root", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("root").alias("far"))
        moved = saved(pulled.join(jump, "next").select(
            "node", F.least("next", "far").alias("root"), (F.least("next", "far") != F.col("root")).alias("moved")))
        labels = moved.select("node", "root")
        if not moved.where("moved").limit(1).count():
            return labels
