"""Hashtag relations: co-occurrence pairs, association rules, clusters, heavy hitters."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from tagstream.operators.components import connected_components
from tagstream.session import shared_dir


# The functions here run inside Python workers; ship them with the task so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def post_tag_sets(tags: DataFrame) -> DataFrame:
    """(tweet_key, tags): each post's distinct exact hashtags, sorted.

    A set is bounded by what one post can carry, so collecting it per post is safe.
    """
    return tags.groupBy("tweet_key").agg(F.array_sort(F.collect_set("hashtag")).alias("tags"))


def tag_pairs(sets: DataFrame) -> DataFrame:
    """(tag_a, tag_b) with tag_a < tag_b for every pair inside one post's tag set."""
    pairs = F.flatten(F.transform(
        "tags", lambda a, i: F.transform(F.slice("tags", i + 2, F.size("tags")),
                                         lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return sets.select(F.inline(pairs))


def hashtag_cooccurrence(tags: DataFrame) -> DataFrame:
    """(tag_a, tag_b, n_posts) for tags used together, tag_a < tag_b, counted once per post."""
    return tag_pairs(post_tag_sets(tags)).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_posts"))


def tag_association_rules(tags: DataFrame, min_support: int = 3, min_confidence: float = 0.2) -> DataFrame:
    """Rules A -> B with support(A, B) >= min_support and confidence >= min_confidence.

    The per-post tag sets feed three steps (post count, tag support, pair support),
    so they are materialised once in the shared folder.
    """
    shared_dir(tags.sparkSession)
    sets = post_tag_sets(tags).checkpoint()
    n_posts = sets.select(F.count(F.lit(1))).scalar()
    support = sets.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("s"))
    both = (tag_pairs(sets).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= min_support))
    ordered = both.select(F.col("tag_a").alias("antecedent"), F.col("tag_b").alias("consequent"), "support") \
        .unionByName(both.select(F.col("tag_b").alias("antecedent"), F.col("tag_a").alias("consequent"), "support"))
    s_a = support.select(F.col("tag").alias("antecedent"), F.col("s").alias("s_a"))
    s_b = support.select(F.col("tag").alias("consequent"), F.col("s").alias("s_b"))
    rules = (ordered.join(s_a, "antecedent").join(s_b, "consequent")
             .withColumn("confidence", F.col("support") / F.col("s_a"))
             .where(F.col("confidence") >= min_confidence))
    return rules.select("antecedent", "consequent", "support", "confidence",
                        (F.col("confidence") * n_posts / F.col("s_b")).alias("lift"))


def hashtag_clusters(tags: DataFrame, min_posts: int = 3) -> DataFrame:
    """Components of the graph whose edges are tag pairs sharing at least min_posts posts."""
    edges = (hashtag_cooccurrence(tags).where(F.col("n_posts") >= min_posts)
             .select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst")))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("hashtag"),
                                                 F.col("component").alias("cluster"), "cluster_size")


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary over Arrow batches: at most `counters` tags kept."""
    def reduce(counts: pd.Series) -> pd.Series:
        if len(counts) <= counters:
            return counts
        cut = counts.nlargest(counters + 1).iloc[-1]
        counts = counts - cut
        return counts[counts > 0]

    def summarize(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            counts = reduce(counts.add(pdf["hashtag"].dropna().value_counts(), fill_value=0).astype("int64"))
        yield pd.DataFrame({"hashtag": counts.index.astype(str), "c": counts.values.astype("int64")})
    return summarize


def approx_top_topics(tags: DataFrame, max_rows: int = 50, min_share: float = 0.01,
                      counters: int = 4000) -> DataFrame:
    """Heavy-hitter tags with estimated counts, in memory bounded by `counters` per task.

    Partition summaries are merged by summing and cutting at the (counters + 1)-th
    largest sum, which keeps the mergeable Misra-Gries bound: every estimate is at
    most N / (counters + 1) below the true count and never above it.
    """
    n_rows = tags.select(F.count(F.lit(1))).scalar()
    summaries = tags.select("hashtag").mapInPandas(_misra_gries(counters), "hashtag string, c long")
    shared_dir(tags.sparkSession)
    merged = summaries.groupBy("hashtag").agg(F.sum("c").alias("c")).checkpoint()
    top = merged.orderBy(F.col("c").desc()).limit(counters + 1)
    cut = top.select(F.when(F.count(F.lit(1)) > counters, F.min("c")).otherwise(F.lit(0))).scalar()
    floor = (F.lit(min_share) - F.lit(1.0 / (counters + 1))) * n_rows
    return (merged.select("hashtag", (F.col("c") - cut).alias("est_n"))
            .where((F.col("est_n") > 0) & (F.col("est_n") >= floor))
            .orderBy(F.col("est_n").desc(), F.col("hashtag").asc()).limit(max_rows))
