"""Declared schemas of the feed, the topic records and the two stored tables."""

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Landed status feed: a status, or a notice with all status columns NULL.
FEED_SCHEMA = _struct(
    ("id", LongType()),
    ("created_at", TimestampType()),
    ("received_at", TimestampType()),
    ("lang", StringType()),
    ("text", StringType()),
    ("entities", _struct(("hashtags", ArrayType(_struct(("text", StringType())))))),
    ("geo", _struct(("latitude", DoubleType()), ("longitude", DoubleType()))),
    ("user", _struct(("id", LongType()), ("name", StringType()), ("screen_name", StringType()),
                     ("created_at", TimestampType()))),
    ("delete_notice", _struct(("status_id", LongType()), ("user_id", LongType()))),
    ("limit_notice", _struct(("track", LongType()))),
    ("scrub_geo", _struct(("user_id", LongType()), ("up_to_status_id", LongType()))),
    ("stall_warning", _struct(("code", StringType()), ("message", StringType()),
                              ("percent_full", IntegerType()))),
)

# A record read from a message topic, with the columns a Kafka source yields.
MESSAGE_SCHEMA = _struct(
    ("key", StringType()),
    ("value", StringType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
)

# One decoded post.
POST_SCHEMA = _struct(
    ("tweet_key", StringType()),
    ("hashtags", ArrayType(StringType())),
    ("text", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("user_created_at", TimestampType()),
    ("user_name", StringType()),
    ("received_at", TimestampType()),
)
POST_COLUMNS = POST_SCHEMA.fieldNames()

# One hashtag occurrence of a post.
TAG_SCHEMA = _struct(
    ("tweet_key", StringType()),
    ("pos", IntegerType()),
    ("hashtag", StringType()),
    ("user_created_at", TimestampType()),
    ("received_at", TimestampType()),
)
TAG_COLUMNS = TAG_SCHEMA.fieldNames()

# Where a stored post version came from on its topic; NULL for rows adopted from
# an older store, which rank below every topic version.
SOURCE_FIELDS = (
    ("source_ts", TimestampType()),
    ("source_offset", LongType()),
    ("source_topic", StringType()),
    ("source_partition", IntegerType()),
)
SOURCE_COLUMNS = [name for name, _ in SOURCE_FIELDS]

STORED_POST_SCHEMA = StructType(POST_SCHEMA.fields + [StructField("batch_id", LongType(), True)])
STORED_TAG_SCHEMA = StructType(TAG_SCHEMA.fields + [StructField("batch_id", LongType(), True)])
STORE_POST_SCHEMA = StructType(STORED_POST_SCHEMA.fields[:-1]
                               + [StructField(n, t, True) for n, t in SOURCE_FIELDS]
                               + STORED_POST_SCHEMA.fields[-1:])

QUARANTINE_SCHEMA = _struct(
    ("topic", StringType()), ("partition", IntegerType()), ("offset", LongType()),
    ("key", StringType()), ("value", StringType()), ("reason", StringType()),
)

BATCH_COMMIT_SCHEMA = _struct(
    ("batch_id", LongType()), ("topic", StringType()), ("partition", IntegerType()),
    ("start_offset", LongType()), ("end_offset", LongType()), ("committed_at", TimestampType()),
)

TRACK_PHRASE_SCHEMA = _struct(
    ("phrase_id", LongType()), ("phrase", StringType()), ("added_at", TimestampType()),
    ("active", BooleanType()),
)
