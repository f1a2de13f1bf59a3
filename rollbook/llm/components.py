"""Connected components of a graph given as links, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.scratch import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point each node's neighbours (the larger ones, or the smaller) at its smallest neighbour."""
    both = links if not larger else links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    moved = both.join(least, F.col("a") == F.col("node")).select(
        F.col("b" if not larger else "b").alias("a"), F.col("least").alias("b"), "node"
    )
    if larger:
        moved = moved.where(F.col("a") > F.col("node"))
    own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return moved.select("a", "b").union(own).where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: rows (node, component), ``component`` its least node.

    ``links`` has two columns of longs. Alternating star contraction (Kiveris et al., 2014): every
    pass hangs nodes under smaller neighbours until each component is one star, which takes a
    number of passes logarithmic in its size. A node with very many links is reduced by partial
    aggregates and its joins can be split, so it never gathers in one task. NULL links and loops
    are ignored; an empty input gives no rows.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    now = stored(now.where(F.col(a) != F.col(b)).distinct(), "links")
    mark = None
    while True:
        state = now.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        mark = state
        now = stored(_star(_star(now, larger=True), larger=False), "links")
