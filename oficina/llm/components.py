"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oficina.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component, for links ``a``-``b``.

    Returns ``id`` and ``component`` for every node but the smallest of each component. Each round
    hangs neighbours under the smallest one, first those above a node, then those below it, which
    ends in one star per component after a number of rounds that grows with the logarithm of the
    graph. Every round is written, so a lost executor costs at most one.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("n"), F.least("a", "m").alias("m"))
        above = (both.join(low, both.a == low.n).where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        low = above.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        hung = above.join(low, above.a == low.n)
        edges = materialize(
            hung.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
            .union(low.select("n", "m")).distinct(), "components")
        if edges.join(edges.select(F.col("a").alias("c")), F.col("b") == F.col("c")).isEmpty():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
