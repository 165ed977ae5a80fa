"""The producer side: landed statuses to wire records on the post topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagstream.functions.wire import encode_value
from tagstream.operators.feed import filter_language, route_notices

POST_TOPIC = "social.posts"


def record_key(mode: str = "uuid"):
    """A fresh key per record ('uuid', seeded per query so a retried task repeats it),
    or one derived from the status id and receive time ('status')."""
    if mode == "status":
        return F.md5(F.concat_ws("/", F.col("id").cast("string"), F.col("received_at").cast("string")))
    return F.expr("uuid()")


def encode_statuses(statuses: DataFrame, topic: str = POST_TOPIC, key_mode: str = "uuid") -> DataFrame:
    """(key, value, topic) per status row; a status delivered twice gives two records."""
    value = encode_value(
        hashtags=F.col("entities.hashtags.text"),
        text=F.col("text"),
        latitude=F.col("geo.latitude"),
        longitude=F.col("geo.longitude"),
        user_created_at=F.col("user.created_at"),
        user_name=F.col("user.name"),
        received_at=F.col("received_at"),
    )
    return statuses.select(record_key(key_mode).alias("key"), value.alias("value"), F.lit(topic).alias("topic"))


def produce_topic_records(feed: DataFrame, lang: str = "en", topic: str = POST_TOPIC) -> tuple[DataFrame, DataFrame]:
    """(records, notices): statuses of one language as records; notices set aside, not applied."""
    statuses, notices = route_notices(feed)
    return encode_statuses(filter_language(statuses, lang), topic), notices


def stamp_received(statuses: DataFrame, clock=None) -> DataFrame:
    """Set received_at from a clock column (or the current time), to the second."""
    clock = F.current_timestamp() if clock is None else clock
    return statuses.withColumn("received_at", F.date_trunc("second", clock))


def statuses_to_posts(statuses: DataFrame, key_mode: str = "status") -> DataFrame:
    """Typed post rows straight from statuses, without the wire format.

    Hashtags are the entity texts in order (an empty list without entities),
    coordinates come from geo, the account's creation time is cut to the second,
    and an empty display name is absent.
    """
    tags = F.coalesce(F.col("entities.hashtags.text"), F.array().cast("array<string>"))
    return statuses.select(
        record_key(key_mode).alias("tweet_key"),
        F.array_remove(tags, "").alias("hashtags"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.col("geo.latitude").alias("latitude"), F.col("geo.longitude").alias("longitude"),
        F.date_trunc("second", "user.created_at").alias("user_created_at"),
        F.when(F.col("user.name") != "", F.col("user.name")).alias("user_name"),
        "received_at")
