"""The continuous producer sends each status once, also over restarts and repeated batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagstream.operators.produce import produce_topic_records
from tagstream.plans import jobs
from tagstream.sources.tables import read_statuses, read_table
from tagstream.sources.topics import TopicSource
from tagstream.streaming.produce import send_batch, start_producer
from tagstream.streaming.progress import run_to_end


def contents(records):
    return sorted(r[0] for r in records.select(F.expr("left(value, length(value) - 21)")).collect())


def test_stream_sends_what_the_batch_producer_does(spark, sf_small, odd):
    for folder in (sf_small, odd):
        sent = jobs.stream_feed_to_topic(spark, folder).collect()
        records, _ = produce_topic_records(read_table(spark, folder, "feed"))
        assert sorted(r.content for r in sent) == contents(records)
        assert len({r.key for r in sent}) == len(sent) and all(r.received_at and r.topic == "social.posts" for r in sent)


def test_restart_and_repeated_batch(spark, sf_small, tmp_path):
    feed, root = read_table(spark, sf_small, "feed"), str(tmp_path / "out")

    def run():
        stream = read_statuses(spark, str(tmp_path / "feed"), streaming=True, max_files_per_batch=1)
        run_to_end(start_producer(stream, root, str(tmp_path / "checkpoint"), trigger={"availableNow": True}))

    first, second = feed.randomSplit([0.5, 0.5], seed=1)
    first.repartition(2).write.parquet(str(tmp_path / "feed"))
    run()
    second.coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
    run()
    # As after a stop between writing the batch and noting it in the checkpoint.
    send_batch(second, 2, root, "en", 6)
    sent = TopicSource("folder", f"{root}/topics").read(spark, ["social.posts"])
    assert contents(sent) == contents(produce_topic_records(feed)[0])
    assert sent.select("offset").distinct().count() == sent.count()
    notices = spark.read.parquet(f"{root}/notices")
    assert notices.count() == produce_topic_records(feed)[1].count()
