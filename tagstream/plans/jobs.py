"""Jobs that write: the producer, the streaming ingest, store maintenance and merges.

Each takes (spark, folder), writes under a fresh run folder inside the shared
folder named by ``spark.checkpoint.dir``, and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagstream.functions.wire import DELIMITER, parse_time
from tagstream.operators import ingest as ingest_ops
from tagstream.operators.merge import merge_posts
from tagstream.operators.produce import POST_TOPIC, produce_topic_records as encode_feed
from tagstream.schemas import POST_COLUMNS, STORED_POST_SCHEMA, STORED_TAG_SCHEMA, TAG_COLUMNS
from tagstream.session import run_dir
from tagstream.sources.store import PostStore
from tagstream.sources.tables import read_statuses, read_table, table_path
from tagstream.sources.topics import TopicSource, land_shares, publish_records
from tagstream.streaming.ingest import start_ingest, start_ingest_group
from tagstream.streaming.produce import start_producer
from tagstream.streaming.progress import run_all_to_end, run_to_end

RATE_LIMIT = 1000  # records per micro-batch of the rate-limited ingest
CONSUMERS = 8  # queries that share the topics in the rate-limited ingest


def messages_source(folder: str) -> TopicSource:
    """The record dump of a folder as a topic source."""
    return TopicSource("dump", table_path(folder, "messages"))


def run_ingest(spark: SparkSession, source: TopicSource, root: str) -> PostStore:
    """Consume all available records into the store under root, then stop."""
    query = start_ingest(spark, source, f"{root}/store", f"{root}/checkpoint", trigger={"availableNow": True},
                         partitions=spark.sparkContext.defaultParallelism)
    run_to_end(query)
    return PostStore(spark, f"{root}/store")


def ingest_posts(spark, folder) -> DataFrame:
    """The post table after the streaming ingest job consumed the topics."""
    store = run_ingest(spark, messages_source(folder), run_dir(spark, "ingest"))
    return store.current_posts().select(*POST_COLUMNS)


def ingest_hashtags(spark, folder) -> DataFrame:
    """The hashtag table after the streaming ingest job consumed the topics."""
    store = run_ingest(spark, messages_source(folder), run_dir(spark, "ingest"))
    return store.current_tags()


def quarantine_records(spark, folder) -> DataFrame:
    """The ingest job's side output, one row per rejected record."""
    store = run_ingest(spark, messages_source(folder), run_dir(spark, "ingest"))
    return (store.quarantine().dropDuplicates(["topic", "partition", "offset"])
            .select("topic", "partition", "offset", "key", "value", "reason"))


def rate_limited_ingest(spark, folder) -> DataFrame:
    """Ingest with at most RATE_LIMIT records per micro-batch: the topics are landed in
    files of that many records and streamed one file per trigger, by several queries at a time."""
    root = run_dir(spark, "rate-limited")
    records = ingest_ops.post_records(read_table(spark, folder, "messages"))
    sources = land_shares(records, f"{root}/topics", RATE_LIMIT, CONSUMERS)
    run_all_to_end(start_ingest_group(spark, sources, f"{root}/store", f"{root}/checkpoint", trigger={"availableNow": True}))
    return PostStore(spark, f"{root}/store").current_posts().select(*POST_COLUMNS)


def produce_topic_records(spark, folder) -> DataFrame:
    """English statuses of the feed published as records to a topic folder, read back."""
    root = run_dir(spark, "produce")
    records, notices = encode_feed(read_table(spark, folder, "feed"))
    notices.write.mode("overwrite").parquet(f"{root}/notices")
    source = publish_records(records, f"{root}/topics")
    return source.read(spark, ["social.posts"]).select("key", "value", "topic")


def stream_feed_to_topic(spark, folder) -> DataFrame:
    """The feed sent to the post topic as a stream, read back with the time at which each status was taken."""
    root = run_dir(spark, "producer")
    feed = read_statuses(spark, table_path(folder, "feed"), streaming=True)
    run_to_end(start_producer(feed, root, f"{root}/checkpoint", trigger={"availableNow": True}))
    records = TopicSource("folder", f"{root}/topics").read(spark, [POST_TOPIC])
    # The receive time is the last field and always set.
    content = F.regexp_replace("value", f"{DELIMITER}[-0-9: ]{{19}}$", "")
    return records.select("key", content.alias("content"), parse_time(F.substring("value", -19, 19)).alias("received_at"),
                          "topic")


def feed_to_post_table(spark, folder) -> DataFrame:
    """Feed -> producer -> topic folder -> streaming ingest -> post table."""
    root = run_dir(spark, "end-to-end")
    records, _notices = encode_feed(read_table(spark, folder, "feed"))
    source = publish_records(records, f"{root}/topics")
    return run_ingest(spark, source, root).current_posts().select(*POST_COLUMNS)


def _adopted_store(spark, folder, name: str) -> PostStore:
    store = PostStore(spark, f"{run_dir(spark, name)}/store")
    store.adopt(read_table(spark, folder, "stored_posts"), read_table(spark, folder, "stored_tags"))
    return store


def create_tables_if_absent(spark, folder) -> DataFrame:
    """Creating the tables over an existing store keeps every row."""
    store = _adopted_store(spark, folder, "create")
    store.create_if_absent()
    return store.posts().select(*STORED_POST_SCHEMA.fieldNames())


def truncate_tags_table(spark, folder) -> DataFrame:
    """The hashtag table of a copied store after emptying it; posts stay."""
    store = _adopted_store(spark, folder, "truncate")
    store.truncate_tags()
    return store.tags().select(*STORED_TAG_SCHEMA.fieldNames())


def _merged_store(spark, folder) -> PostStore:
    """Upsert the topic posts into the store, then publish the merged contents compacted,
    so no row of a replaced version remains in the published store."""
    store = _adopted_store(spark, folder, "merge")
    incoming = ingest_ops.latest_versions(ingest_ops.valid_posts(
        ingest_ops.post_records(read_table(spark, folder, "messages"))))
    merge_posts(store, incoming)
    return store.compact_into(f"{store.root}-merged")


def merge_posts_into_store(spark, folder) -> DataFrame:
    """The post store after upserting the decoded topic posts into it."""
    return _merged_store(spark, folder).current_posts().select(*POST_COLUMNS)


def merge_tags_into_store(spark, folder) -> DataFrame:
    """The hashtag store after replacing the tags of every upserted post."""
    return _merged_store(spark, folder).current_tags().select(*TAG_COLUMNS)
