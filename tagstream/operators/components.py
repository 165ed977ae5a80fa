"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagstream.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node of each connected component.

    Alternating large-star and small-star steps: each node links its larger neighbours, then
    its smaller ones, to the smallest node it sees, until every component is a star. The
    number of rounds grows with the logarithm of the number of nodes. Minima are
    pre-aggregated and hubs are joined, so no task gathers a hub's neighbours. Each
    round is checkpointed to the shared folder.
    """
    shared_dir(edges.sparkSession)
    # Every edge is kept once, as (larger node, smaller node).
    links = (edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
             .where(F.col("a") != F.col("b")).distinct())
    links, before = links.checkpoint(), None
    while (now := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where(F.col("b") > F.col("a")).join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = small.unionByName(least.withColumnRenamed("m", "b")).distinct().checkpoint()
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
