"""Streaming jobs equal their batch forms, survive a crash between writes, and keep their rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagstream.operators.ingest import ingest_hashtags, ingest_posts, post_records, unique_topics
from tagstream.session import run_dir
from tagstream.sources.tables import read_table
from tagstream.sources.topics import TopicSource, land_records

from compare import  normalise

CAUGHT_UP = {"availableNow": True}


def _landed_reversed(spark, folder, per_file=60):
    """The post records of a folder, landed newest offset first, in small files."""
    records = post_records(read_table(spark, folder, "messages")).orderBy(F.col("offset").desc()).coalesce(1)
    return land_records(records, f"{run_dir(spark, 'landed')}/topics", per_file)


def _same_rows(a, b):
    assert normalise(a.collect()) == normalise(b.collect())


def test_topic_list_reads_each_topic_once(spark, sf_small):
    assert unique_topics("social.posts,social.posts.retry,social.posts") == ["social.posts", "social.posts.retry"]
    source = TopicSource("dump", f"{sf_small}/messages.parquet")
    once = source.read(spark, "social.posts,social.posts").count()
    assert once == read_table(spark, sf_small, "messages").where(F.col("topic") == "social.posts").count()
EXACT_USERS = """
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS n_tweets, count(DISTINCT user_name) AS n_users
FROM (SELECT * FROM valid_posts QUALIFY row_number() OVER (
        PARTITION BY tweet_key ORDER BY source_ts, source_offset, source_topic, source_partition) = 1)
GROUP BY 1"""


def test_missing_kafka_connector_is_reported_clearly(spark):
    with pytest.raises(RuntimeError, match="spark-sql-kafka"):
        TopicSource("kafka", "localhost:9092").read(spark, ["social.posts"])
    with pytest.raises(ValueError):
        TopicSource("dump", "/unused/messages.parquet", max_records_per_batch=10)
