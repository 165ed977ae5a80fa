"""Influence of accounts in the network of mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagstream.functions.text import mentions
from tagstream.operators.feed import status_facts
from tagstream.session import shared_dir

# Rounds between two checkpoints.
ROUNDS = 5


def mention_links(feed: DataFrame) -> DataFrame:
    """(author, handle, share): which part of an author's mentions goes to each handle.

    Handles are compared in lower case. Repeats in one status count once, and authors
    who mention themselves are ignored.
    """
    texts = status_facts(feed, text=F.col("text"), author=F.lower("user.screen_name")).where(F.col("author") != "")
    pairs = (texts.select("author", F.explode(F.array_distinct(mentions(F.col("text")))).alias("handle"))
             .where(F.col("author") != F.col("handle")).groupBy("author", "handle").agg(F.count(F.lit(1)).alias("n")))
    totals = pairs.groupBy("author").agg(F.sum("n").alias("total"))
    return pairs.join(totals, "author").select("author", "handle", (F.col("n") / F.col("total")).alias("share"))


def mention_influence(feed: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """(handle, influence, n_mentioned_by) of every account that mentions or is mentioned.

    An account passes `damping` of its influence on to those it mentions; the rest, and the
    influence of accounts that mention nobody, is spread evenly. Even spreading only scales the
    result, so the rounds leave it out and influences are divided by their sum at the end.
    Rounds stop once no account has changed by more than `tolerance` since the last checkpoint;
    the changes still to come add up to less than that.
    """
    shared_dir(feed.sparkSession)
    links = mention_links(feed).checkpoint()
    accounts = links.select(F.explode(F.array("handle", "author")).alias("handle")).distinct()
    base = accounts.withColumn("weight", F.lit(1.0)).checkpoint()
    weights, change = base, 1.0
    while change > tolerance:
        before = weights
        for _ in range(ROUNDS):
            passed = (links.join(weights.withColumnRenamed("handle", "author"), "author")
                      .select("handle", (damping * F.col("share") * F.col("weight")).alias("weight")))
            weights = base.unionByName(passed).groupBy("handle").agg(F.sum("weight").alias("weight"))
        weights = weights.checkpoint()
        moved = F.abs(F.col("weight") - F.col("old")) / F.col("weight")
        change = weights.join(before.withColumnRenamed("weight", "old"), "handle").agg(F.max(moved)).first()[0] or 0.0
    total = weights.agg(F.sum("weight")).first()[0]
    fans = links.groupBy("handle").agg(F.count(F.lit(1)).alias("n"))
    return weights.join(fans, "handle", "left").select(
        "handle", (F.col("weight") / F.lit(total)).alias("influence"), F.coalesce("n", F.lit(0)).alias("n_mentioned_by"))
