"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.rows import saved


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """`node` and `root` for every node of `links` (columns `a` and `b`); equal roots mean connected.

    Each round points every node to its smallest neighbour and merges it into that one, so the
    links that are left shrink until none is. Nodes should be hashes: in random order a chain
    shrinks by a constant share per round whatever its length. Each round is written to the
    shared work folder, which keeps plans short and survives lost executors.
    """
    links = saved(spark, links.filter("a != b").distinct(), "links")
    roots = saved(spark, links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                  .withColumn("root", F.col("node")), "roots")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = saved(
            spark, both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("next")), "merges"
        )
        to = lambda side: step.select(F.col("node").alias(side), F.col("next").alias(f"{side}_next"))
        roots = saved(
            spark,
            roots.join(to("root"), "root", "left").select("node", F.coalesce("root_next", "root").alias("root")),
            "roots",
        )
        links = saved(
            spark,
            links.join(to("a"), "a").join(to("b"), "b")
            .select(F.col("a_next").alias("a"), F.col("b_next").alias("b")).filter("a != b").distinct(),
            "links",
        )
    return roots
