"""Jobs over the topic dump itself: replay, lag, pending records, gaps, repeats, load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tagstream.functions.intervals import gaps_between_positions, positions_outside_ranges
from tagstream.functions.text import words
from tagstream.operators.ingest import POST_TOPICS, RECORD_ID, distinct_records, post_records

TEXT_TOPIC = "demo.lines"


def replay_topic(messages: DataFrame, topic: str = "social.posts") -> DataFrame:
    """A topic's records from the beginning, each (partition, offset) once."""
    return (messages.where(F.col("topic") == topic).dropDuplicates(["partition", "offset"])
            .select("partition", "offset", "key", "value"))


def console_tap(messages: DataFrame, topic: str = "social.posts") -> DataFrame:
    """The producer's console echo: 'Data: ' and the record value, repeats included."""
    return (messages.where(F.col("topic") == topic)
            .select(F.concat(F.lit("Data: "), F.coalesce(F.col("value"), F.lit(""))).alias("line")))


def pending_records(messages: DataFrame, commits: DataFrame,
                    topics: Sequence[str] = POST_TOPICS) -> DataFrame:
    """Records of the consumed topics outside every committed [start, end) range."""
    records = distinct_records(post_records(messages, topics)).select(*RECORD_ID, "key", "value")
    return positions_outside_ranges(records, commits, ["topic", "partition"])


def consumer_lag(messages: DataFrame, commits: DataFrame, topics: Sequence[str] = POST_TOPICS) -> DataFrame:
    """Per topic partition: newest offset, end of the newest committed range, and
    records outside every committed range."""
    records = post_records(messages, topics).select(*RECORD_ID)
    newest = records.groupBy("topic", "partition").agg(F.max("offset").alias("max_offset"))
    committed = commits.groupBy("topic", "partition").agg(F.max("end_offset").alias("committed_end"))
    pending = (positions_outside_ranges(records.distinct(), commits, ["topic", "partition"])
               .groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n_pending")))
    return (newest.join(committed, ["topic", "partition"], "left")
            .join(pending, ["topic", "partition"], "left")
            .select("topic", "partition", "max_offset", "committed_end",
                    F.coalesce("n_pending", F.lit(0)).alias("n_pending")))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Runs of absent offsets between present ones, per topic partition, over all topics."""
    return gaps_between_positions(messages.select("topic", "partition", "offset"), ["topic", "partition"]) \
        .select("topic", "partition", "gap_start", "gap_end", "n_missing")


def duplicate_deliveries(messages: DataFrame, topics: Sequence[str] = POST_TOPICS) -> DataFrame:
    """Keys held by at least two distinct records, with their distinct values and topics."""
    records = distinct_records(post_records(messages, topics).where(F.col("key").isNotNull()))
    return (records.groupBy("key")
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("value").alias("n_values"),
                 F.count_distinct("topic").alias("n_topics"))
            .where(F.col("n_records") >= 2))


def busiest_minutes(messages: DataFrame, k: int = 10, topics: Sequence[str] = POST_TOPICS) -> DataFrame:
    """The k broker-time minutes with the most records of the post topics; a record read twice counts once."""
    records = distinct_records(post_records(messages, topics))
    return (records.groupBy(F.date_trunc("minute", "timestamp").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .orderBy(F.col("n_records").desc(), F.col("minute_start").asc()).limit(k))


def word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of each lower-cased word; white space of any length separates words."""
    return (lines.where(F.col(column).isNotNull()).select(F.explode(words(F.col(column))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def text_lines(messages: DataFrame, topic: str = TEXT_TOPIC) -> DataFrame:
    """Records of the plain-text topic."""
    return messages.where(F.col("topic") == topic)
