"""Chart queries over the current post and hashtag tables.

Every ranking breaks ties on the key in code-point order (Spark compares strings
by their UTF-8 bytes, which is the same order), so results are deterministic.
Global top-k lists plan as a partial top-k per partition plus one small merge;
per-group rankings filter ``row_number`` so Catalyst limits each group before the
window shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tagstream.operators.feed import plain_words, ranked_within, top_k


def top_topics(tags: DataFrame, k: int = 10) -> DataFrame:
    """The k most used hashtags, compared exactly; a tag repeated in a post counts twice."""
    return top_k(tags, "hashtag", k)


def top_topics_case_folded(tags: DataFrame, k: int = 10) -> DataFrame:
    """As top_topics, grouping tags by their lower-case form."""
    return top_k(tags.select(F.lower("hashtag").alias("hashtag")), "hashtag", k)


def most_active_users(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k display names with the most posts, ties by name."""
    return top_k(posts.where(F.col("user_name").isNotNull()), "user_name", k)


def latest_tweets(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k posts with the greatest receive time, ties by key; a partial top-k, no global sort."""
    return posts.orderBy(F.col("received_at").desc(), F.col("tweet_key").asc()).limit(k)


def count_tweets_users(posts: DataFrame) -> DataFrame:
    """Posts and distinct non-NULL display names (exact count_distinct, planned as two hash aggregations)."""
    return posts.agg(F.count(F.lit(1)).alias("n_tweets"), F.count_distinct("user_name").alias("n_users"))


def tweets_by_received_date(posts: DataFrame, grain: str = "day") -> DataFrame:
    """Posts per received day (or another date_trunc grain, as a timestamp bucket)."""
    if grain == "day":
        bucket = F.to_date("received_at").alias("received_date")
    else:
        bucket = F.date_trunc(grain, "received_at").alias("bucket")
    return posts.groupBy(bucket).agg(F.count(F.lit(1)).alias("n_tweets"))


def user_activity_histogram(posts: DataFrame) -> DataFrame:
    """For each post count k, how many display names have exactly k posts."""
    per_user = (posts.where(F.col("user_name").isNotNull()).groupBy("user_name")
                .agg(F.count(F.lit(1)).alias("n_posts")))
    return per_user.groupBy("n_posts").agg(F.count(F.lit(1)).alias("n_users"))


def top_topics_per_day(tags: DataFrame, k: int = 5) -> DataFrame:
    """The k most used tags of each UTC day of reception, ranked 1..k."""
    return ranked_within(tags.withColumn("received_date", F.to_date("received_at")),
                         ["received_date"], "hashtag", k)


def trending_hashtags_sliding(tags: DataFrame, k: int = 3, width_hours: int = 6) -> DataFrame:
    """Top k per window [s, s + width) for every whole UTC hour s.

    Tags are first counted per hour (one partial aggregation over the raw rows);
    each hourly count then contributes to the ``width_hours`` windows that contain
    it, so the raw rows are never multiplied.
    """
    hourly = (tags.groupBy(F.date_trunc("hour", "received_at").alias("_hour"), "hashtag")
              .agg(F.count(F.lit(1)).alias("_n")))
    spread = hourly.select(
        F.explode(F.sequence(F.lit(0), F.lit(width_hours - 1))).alias("_back"), "_hour", "hashtag", "_n")
    windowed = (spread.withColumn("window_start", F.col("_hour") - F.make_interval(hours=F.col("_back")))
                .groupBy("window_start", "hashtag").agg(F.sum("_n").alias("n")))
    w = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("hashtag").asc())
    return (windowed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("window_start",
                    (F.col("window_start") + F.make_interval(hours=F.lit(width_hours))).alias("window_end"),
                    "rank", "hashtag", "n"))


def emerging_hashtags(tags: DataFrame, k: int = 5, min_today: int = 3) -> DataFrame:
    """Per day, the k tags with the largest (n_today + 1) / (n_previous + 1).

    The first day with data has no previous day and is skipped; a tag absent the
    day before counts 0 there.
    """
    daily = (tags.groupBy(F.to_date("received_at").alias("received_date"), "hashtag")
             .agg(F.count(F.lit(1)).alias("n_today")))
    first_day = daily.select(F.min("received_date")).scalar()
    previous = daily.select(F.date_add("received_date", 1).alias("received_date"), "hashtag",
                            F.col("n_today").alias("n_previous"))
    scored = (daily.where((F.col("n_today") >= min_today) & (F.col("received_date") > first_day))
              .join(previous, ["received_date", "hashtag"], "left")
              .withColumn("n_previous", F.coalesce("n_previous", F.lit(0)))
              .withColumn("growth", (F.col("n_today") + 1) / (F.col("n_previous") + 1)))
    w = Window.partitionBy("received_date").orderBy(F.col("growth").desc(), F.col("n_today").desc(),
                                                    F.col("hashtag").asc())
    return (scored.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
            .select("received_date", "hashtag", "n_today", "n_previous", "growth"))


def hashtag_first_seen(tags: DataFrame) -> DataFrame:
    """Per hashtag: earliest receive time, the smallest post key at that time, and the number of rows."""
    first = F.min(F.struct("received_at", "tweet_key"))
    return (tags.groupBy("hashtag").agg(first.alias("_first"), F.count(F.lit(1)).alias("n"))
            .select("hashtag", F.col("_first.received_at").alias("first_received_at"),
                    F.col("_first.tweet_key").alias("first_tweet_key"), "n"))


def top_tags_per_user(posts: DataFrame, tags: DataFrame, k: int = 3) -> DataFrame:
    """Each author name's k most used tags; posts join their tags on tweet_key."""
    named = posts.where(F.col("user_name").isNotNull()).select("tweet_key", "user_name")
    return ranked_within(named.join(tags.select("tweet_key", "hashtag"), "tweet_key"),
                         ["user_name"], "hashtag", k)


def hashtag_bursts(tags: DataFrame, gap_hours: int = 3, min_occurrences: int = 3) -> DataFrame:
    """Bursts of each hashtag: runs of active hours separated by more than `gap_hours` quiet hours.

    Occurrences are first counted per (tag, hour), so a tag's series is at most
    one row per hour of the data's span however many rows it has; the gaps are
    then found with lag() over that series. Bursts with fewer than
    `min_occurrences` occurrences are left out.
    """
    hourly = (tags.groupBy("hashtag", F.date_trunc("hour", "received_at").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("hashtag").orderBy("hour")
    gap = (F.unix_seconds("hour") - F.unix_seconds(F.lag("hour").over(w))) / 3600 - 1
    starts = hourly.withColumn("_new", F.when(F.coalesce(gap, F.lit(gap_hours + 1)) > gap_hours, 1).otherwise(0))
    numbered = starts.withColumn("_burst", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)))
    return (numbered.groupBy("hashtag", "_burst")
            .agg(F.min("hour").alias("burst_start"),
                 (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("burst_end"),
                 F.sum("n").alias("n"), F.count(F.lit(1)).alias("active_hours"), F.max("n").alias("peak_hour_n"))
            .where(F.col("n") >= min_occurrences)
            .select("hashtag", "burst_start", "burst_end", "n", "active_hours", "peak_hour_n"))


def hashtag_keywords(posts: DataFrame, tags: DataFrame, k: int = 5, min_posts: int = 2) -> DataFrame:
    """The k words that mark out each hashtag's posts from all others, ranked 1..k.

    The score is the share of the tag's posts that hold the word times the share of the
    word's posts that carry the tag. Pairs are formed within a post and counted before
    they are shuffled.
    """
    used = plain_words(posts, "tweet_key").distinct()
    tagged = tags.select("tweet_key", "hashtag").distinct()
    of_tag = tagged.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_tag"))
    of_word = used.groupBy("word").agg(F.count(F.lit(1)).alias("n_word")).where(F.col("n_word") >= min_posts)
    both = (tagged.join(used, "tweet_key").groupBy("hashtag", "word").agg(F.count(F.lit(1)).alias("n_posts"))
            .where(F.col("n_posts") >= min_posts).join(of_word, "word"))
    # Within a tag the order is that of n_posts^2 / n_word; whole and broken part are compared apart to stay exact.
    square = F.col("n_posts") * F.col("n_posts")
    whole, rest = F.expr("n_posts * n_posts div n_word"), (square % F.col("n_word")) / F.col("n_word")
    order = Window.partitionBy("hashtag").orderBy(whole.desc(), rest.desc(), F.col("n_posts").desc(), "word")
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(of_tag, "hashtag")
            .select("hashtag", "rank", "word", "n_posts", (square / (F.col("n_tag") * F.col("n_word"))).alias("score")))
