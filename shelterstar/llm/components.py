"""Connected components of an edge table, by alternating star steps on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelterstar.llm.common import stored


def _hang_on_smallest(edges: DataFrame, mins: DataFrame) -> DataFrame:
    return edges.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root): each node of edges (a, b) with the smallest node it is connected to.

    Both steps keep the components as they are: first every node hangs its larger neighbours
    on its smallest one, then its smaller neighbours and itself.  The edges become one star per
    component after a few steps, about the logarithm of its diameter.  Neighbours are never
    gathered: a node's smallest neighbour is an aggregate and reaches the edges by a join, which
    adaptive execution splits where one node has most edges.  Every step is written to the shared
    folder.  Edges with a null end are ignored; an empty table gives no rows.
    """
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    pairs = stored(pairs.where("u > v").distinct(), "components")
    before = None
    while True:
        both = pairs.union(pairs.select("v", "u"))
        mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = _hang_on_smallest(both.where("v > u"), mins).union(mins.select("u", "m")).where("u > v").distinct()
        down = large.groupBy("u").agg(F.min("v").alias("m"))
        small = _hang_on_smallest(large, down).union(down).where("u > v").distinct()
        pairs = stored(small, "components")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).union(pairs.select("v", "v").distinct())
