"""Connected components of an edge list, by rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelake.llm.blocks import saved


def _least(edges: DataFrame, node: str, other: str) -> DataFrame:
    """The smallest neighbour of each node, or the node itself if that is smaller."""
    return edges.groupBy(F.col(node).alias("n")).agg(F.min(other).alias("m")).select("n", F.least("n", "m").alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) reachable from each ``node`` of the edges ``(a, b)``.

    Every round links a node's larger neighbours to its smallest one, then its smaller
    neighbours likewise, until each component is a star; the number of rounds grows with
    the logarithm of a component's size.  Minima are aggregated before they are joined
    back, so a node with very many edges is never gathered in one place.  Each round's
    edges are written to the shared checkpoint folder.  Nulls and self-links are ignored.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        large = both.join(_least(both, "a", "b"), F.col("a") == F.col("n")).where("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = _least(large, "a", "b")
        small = large.join(least, F.col("a") == F.col("n")).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(small.union(least.where("n <> m").toDF("a", "b")).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select("b").distinct()
            return edges.toDF("node", "root").union(roots.select("b", "b"))
        state = now
