"""Decode post records from the topics into posts, hashtags and rejected records.

A key can be delivered several times (producer retries, copies on the retry
topic) and re-sent with a newer value. Records are ordered by their position on
the topics, (timestamp, offset, topic, partition); the post table keeps each
key's greatest valid record, the running counts its earliest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tagstream.functions.wire import decoded_columns, reject_reason, split_fields
from tagstream.schemas import POST_COLUMNS, SOURCE_COLUMNS, TAG_COLUMNS

POST_TOPICS = ("social.posts", "social.posts.retry")
RECORD_ID = ["topic", "partition", "offset"]


def unique_topics(topics: str | Sequence[str]) -> list[str]:
    """A topic list with repeats removed, order kept ('a,b,a' reads a and b once)."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    return list(dict.fromkeys(t.strip() for t in names if t.strip()))


def post_records(messages: DataFrame, topics: Sequence[str] = POST_TOPICS) -> DataFrame:
    """Records of the post topics (each listed topic once)."""
    return messages.where(F.col("topic").isin(unique_topics(topics)))


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); a record read twice is an exact copy."""
    return messages.dropDuplicates(RECORD_ID)


def with_checks(messages: DataFrame) -> DataFrame:
    """Adds the split fields (_fields) and the rejection reason (NULL when valid).

    The fields come out of a one-row ``inline`` generator rather than a plain
    projection: a filter on the reason could otherwise be pushed below the
    projection with the split inlined into each of its field references,
    splitting every record about ten times.
    """
    fielded = messages.select("*", F.inline(F.array(F.struct(split_fields(F.col("value")).alias("_fields")))))
    return fielded.withColumn("reason", reject_reason(F.col("key"), F.col("value"), F.col("_fields")))


def valid_posts(messages: DataFrame) -> DataFrame:
    """Every valid record as a typed post, with its topic position as source columns."""
    return decode_checked(with_checks(messages))


def decode_checked(checked: DataFrame) -> DataFrame:
    """Typed posts of the records that passed the checks of :func:`with_checks`."""
    return accepted_posts(with_decoded(checked.where("reason IS NULL")))


def with_decoded(checked: DataFrame) -> DataFrame:
    """Checked records with their typed post columns (_post), which only records that passed may use."""
    decoded = decoded_columns(F.col("_fields"))
    return checked.withColumn("_post", F.struct(*[decoded[c].alias(c) for c in POST_COLUMNS if c != "tweet_key"]))


def accepted_posts(decoded: DataFrame) -> DataFrame:
    """Typed posts of the records of :func:`with_decoded` that passed the checks."""
    return decoded.where("reason IS NULL").selectExpr(
        "key AS tweet_key", "_post.*", "timestamp AS source_ts", "offset AS source_offset",
        "topic AS source_topic", "partition AS source_partition")


def _source_order() -> Column:
    return F.struct(*SOURCE_COLUMNS)


def _one_per_key(posts: DataFrame, pick) -> DataFrame:
    payload = [c for c in posts.columns if c != "tweet_key"]
    return (posts.groupBy("tweet_key").agg(pick(F.struct(*payload), _source_order()).alias("_v"))
            .select("tweet_key", "_v.*"))


def latest_versions(posts: DataFrame) -> DataFrame:
    """Each key's greatest record by topic position (the current version)."""
    return _one_per_key(posts, F.max_by)


def earliest_versions(posts: DataFrame) -> DataFrame:
    """Each key's first record by topic position (redeliveries add nothing)."""
    return _one_per_key(posts, F.min_by)


def ingest_posts(messages: DataFrame, topics: Sequence[str] = POST_TOPICS) -> DataFrame:
    """The post table the ingest job converges to: the current version of every key."""
    return latest_versions(valid_posts(post_records(messages, topics))).select(*POST_COLUMNS)


def post_hashtags(posts: DataFrame) -> DataFrame:
    """One row per tag occurrence; the literal tag 'null' is skipped, positions kept."""
    return (posts.select("tweet_key", "user_created_at", "received_at",
                         F.posexplode("hashtags").alias("pos", "hashtag"))
            .where(F.col("hashtag") != "null")
            .select(*TAG_COLUMNS))


def ingest_hashtags(messages: DataFrame, topics: Sequence[str] = POST_TOPICS) -> DataFrame:
    """Tag rows of the current post versions the topics converge to."""
    return post_hashtags(ingest_posts(messages, topics))


def quarantine_records(messages: DataFrame, topics: Sequence[str] = POST_TOPICS) -> DataFrame:
    """Records that cannot be stored, once per (topic, partition, offset), with the reason."""
    return (with_checks(distinct_records(post_records(messages, topics)))
            .where(F.col("reason").isNotNull())
            .select(*RECORD_ID, "key", "value", "reason"))


def late_arrivals(messages: DataFrame, max_lag_seconds: int = 3600,
                  topics: Sequence[str] = POST_TOPICS) -> DataFrame:
    """Valid records whose receive time is more than max_lag_seconds before the broker time."""
    posts = valid_posts(distinct_records(post_records(messages, topics)))
    lag_us = F.unix_micros("source_ts") - F.unix_micros("received_at")
    return (posts.where(lag_us > F.lit(max_lag_seconds * 1_000_000))
            .select(F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition"),
                    F.col("source_offset").alias("offset"), F.col("tweet_key").alias("key"), "received_at",
                    F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds")))
