"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcflow.llm.staging import Staging


def components(links: DataFrame, staging: Staging) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of the links ``a`` to ``b``.

    Each round points every node to its smallest neighbour and goes on with the
    links between the nodes pointed to, so stars fold in one or two rounds and
    paths by half each. Every step is a join or aggregation that Spark can split.
    """
    edges = staging.keep(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    found = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = staging.keep(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up")).select("node", F.least("node", "up").alias("up")))
        above = nearest.select(F.col("node").alias("up"), F.col("up").alias("root"))
        step = staging.keep(nearest.join(above, "up").select("node", "root"))
        if found is None:
            found = step
        else:
            further = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            found = staging.keep(found.join(further, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        edges = staging.keep(
            edges.join(step.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if found is None else found
