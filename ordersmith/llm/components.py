"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and loops do not matter.
    Each pass replaces links by links to smaller neighbours, first seen from
    the smaller end and then from the larger, until every node points to
    the smallest node of its component.  The number of passes grows with the
    logarithm of the graph, and a node with many neighbours is only ever aggregated and joined.
    """
    edges = staged(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links"
    )
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        down = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        down = staged(down, "links")
        lowest = down.groupBy("u").agg(F.min("v").alias("low"))
        beside = down.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = staged(lowest.select("u", F.col("low").alias("v")).unionByName(beside).distinct(), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
