"""Connected components of a graph of links, by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows with the
logarithm of the longest chain of links, and no step gathers a node's neighbours in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.llm.storage import discard, saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return (
        both.join(least, "node")
        .where("low > node")
        .select(F.col("low").alias("node"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(least.select("node", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that ``links`` (columns ``a`` and ``b`` of one orderable type) names.

    Returns ``node`` and ``component``, the smallest node that can be reached. Links may repeat and may join a
    node with itself; null ends are ignored. Nodes without a link to another node have no row.
    """
    edges = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
        "components",
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return edges.select("node", F.col("low").alias("component"))
        seen = state
        earlier, edges = edges, saved(_small_star(_large_star(edges)), "components")
        discard(earlier)
