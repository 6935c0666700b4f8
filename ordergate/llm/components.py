"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of the links (a, b) to one node of its component: (node, root).

    Each round every node joins the neighbour (or itself) with the smallest hash, and links
    are redrawn between the joined nodes.  The hash changes every round, so a constant share
    of the nodes disappears whatever the shape of the graph.  Aggregations combine before
    the shuffle and both inputs of each join are stored tables, so hubs are split.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = {n: F.struct(F.xxhash64(n, F.lit(len(rounds))), F.col(n)) for n in "ab"}
        nearest = both.groupBy("a").agg(F.min_by("b", order["b"]).alias("b"))
        joined = stored(nearest.select(F.col("a").alias("node"), F.when(order["b"] < order["a"], F.col("b")).otherwise(F.col("a")).alias("root")), "joined")
        rounds.append(joined)
        ends = links.join(joined.select(F.col("node").alias("a"), F.col("root").alias("new_a")), "a")
        ends = ends.join(joined.select(F.col("node").alias("b"), F.col("root").alias("new_b")), "b")
        ends = ends.where("new_a != new_b").select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        links = stored(ends.distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    result = rounds[-1]
    for earlier in reversed(rounds[:-1]):
        later = result.select(F.col("node").alias("root"), F.col("root").alias("last"))
        result = earlier.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return result
