"""Check that the tables of a store agree with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def audit_tag_store(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """(tweet_key, batch_id, pos, issue, n_rows) for every place where the hashtag table is wrong.

    Each version of a post should have one tag row per usable hashtag, with the post's times.
    Issues, of which the first that applies is given: `no_post`, `unexpected`, `missing`,
    `different` and `repeated`. All versions are checked, old ones included.
    """
    version, place = ["tweet_key", "batch_id"], ["tweet_key", "batch_id", "pos"]
    content = F.struct("hashtag", "user_created_at", "received_at")
    found = tags.groupBy(*place).agg(F.count(F.lit(1)).alias("n_rows"), F.min(content).alias("least"),
                                     F.max(content).alias("most"))
    wanted = posts.select(*version, "hashtags", "user_created_at", "received_at", F.lit(True).alias("known"))
    tag = F.get("hashtags", F.col("pos"))
    right = F.struct(tag.alias("hashtag"), "user_created_at", "received_at")
    issue = (F.when(F.col("known").isNull(), "no_post")
             .when(tag.isNull() | tag.isin("", "null"), "unexpected")
             .when(~(F.col("least").eqNullSafe(right) & F.col("most").eqNullSafe(right)), "different")
             .when(F.col("n_rows") > 1, "repeated"))
    wrong = found.join(wanted, version, "left").select(*place, issue.alias("issue"), "n_rows").where("issue is not null")
    missing = (posts.select(*version, F.posexplode("hashtags").alias("pos", "hashtag"))
               .where(F.col("hashtag").isNotNull() & ~F.col("hashtag").isin("", "null"))
               .join(tags.select(*place), place, "left_anti")
               .select(*place, F.lit("missing").alias("issue"), F.lit(0).cast("long").alias("n_rows")))
    return wrong.unionByName(missing)
