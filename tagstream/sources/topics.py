"""Message topics: where records come from and where produced records go.

Three kinds of topic source share one interface and yield Kafka's columns
(key, value, topic, partition, offset, timestamp), keys and values as strings:

* ``kafka``  - a broker, subscribed with ``startingOffsets=earliest``; the batch
  bound is ``maxOffsetsPerTrigger``. Needs the Kafka connector on the classpath.
* ``folder`` - a landed topic folder, ``<root>/topic=<name>/*.parquet``, as
  written by :func:`publish_records` or :func:`land_records`; the batch bound is
  ``maxFilesPerTrigger=1`` over files of at most N records each.
* ``dump``   - a Parquet table (one file or a folder of part files) of records read from the topics.

Parquet, not text, carries the records: post texts contain newlines.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from tagstream.operators.ingest import unique_topics
from tagstream.schemas import MESSAGE_SCHEMA
from tagstream.sources.tables import stream_pattern

FOLDER_SCHEMA = MESSAGE_SCHEMA  # topic comes back from the folder name


@dataclass(frozen=True)
class TopicSource:
    kind: str          # "kafka", "folder" or "dump"
    location: str      # bootstrap servers, folder root, or dump file
    max_records_per_batch: int | None = None

    def __post_init__(self):
        if self.kind not in ("kafka", "folder", "dump"):
            raise ValueError(f"unknown topic source kind {self.kind!r}")
        if self.kind == "dump" and self.max_records_per_batch:
            raise ValueError("a dump cannot be split into bounded micro-batches; "
                             "land it with land_records(..., max_records_per_file) first")

    def _kafka(self, reader, topics):
        reader = (reader.format("kafka").option("kafka.bootstrap.servers", self.location)
                  .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest"))
        if self.max_records_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.max_records_per_batch)
        with _kafka_connector():
            loaded = reader.load()
        return loaded.select(F.col("key").cast("string"), F.col("value").cast("string"),
                             "topic", "partition", "offset", "timestamp")

    def _files(self, reader, topics):
        if self.kind == "dump":
            df = reader.schema(MESSAGE_SCHEMA).parquet(stream_pattern(self.location))
        else:
            df = reader.schema(FOLDER_SCHEMA).parquet(self.location)
        return df.where(F.col("topic").isin(topics)).select(*MESSAGE_SCHEMA.fieldNames())

    def read(self, spark: SparkSession, topics) -> DataFrame:
        topics = unique_topics(topics)
        if self.kind == "kafka":
            return self._kafka(spark.read, topics)
        return self._files(spark.read, topics)

    def read_stream(self, spark: SparkSession, topics) -> DataFrame:
        """Each listed topic once, as one stream of records."""
        topics = unique_topics(topics)
        if self.kind == "kafka":
            return self._kafka(spark.readStream, topics)
        reader = spark.readStream
        if self.max_records_per_batch:
            reader = reader.option("maxFilesPerTrigger", 1)
        return self._files(reader, topics)


def land_records(records: DataFrame, folder: str, max_records_per_file: int | None = None) -> TopicSource:
    """Write records, as read from the topics, into a topic folder.

    Files hold at most ``max_records_per_file`` records, which bounds what one
    micro-batch reads when the folder is streamed one file per trigger.
    """
    writer = records.select(*MESSAGE_SCHEMA.fieldNames()).write.mode("append").partitionBy("topic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(folder)
    return TopicSource("folder", folder, max_records_per_file)


def land_shares(records: DataFrame, folder: str, max_records_per_file: int, most: int) -> list[TopicSource]:
    """Deal records by topic position into up to `most` topic folders, one for each consumer of a group.

    There are no more folders than files of `max_records_per_file` records, and none without records.
    """
    n = min(most, max(1, -(-records.count() // max_records_per_file)))
    dealt = records.select(*MESSAGE_SCHEMA.fieldNames(),
                           F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(n)).alias("share"))
    (dealt.repartition("share").write.mode("append").partitionBy("share", "topic")
     .option("maxRecordsPerFile", max_records_per_file).parquet(folder))
    return [TopicSource("folder", f"{folder}/share={r.share}", max_records_per_file)
            for r in dealt.select("share").distinct().sort("share").collect()]


def publish_records(records: DataFrame, folder: str, n_partitions: int = 6,
                    max_records_per_file: int | None = None) -> TopicSource:
    """Append produced (key, value, topic) records to a topic folder, as a broker would.

    The topic partition is a hash of the key; offsets continue after the folder's
    largest offset, unique and increasing within each writing task.
    """
    spark = records.sparkSession
    try:
        base = spark.read.schema(FOLDER_SCHEMA).parquet(folder).agg(F.max("offset")).first()[0]
    except AnalysisException:
        base = None
    start = 0 if base is None else base + 1
    stamped = records.select(
        "key", "value", "topic",
        F.pmod(F.hash("key"), F.lit(n_partitions)).alias("partition"),
        (F.monotonically_increasing_id() + F.lit(start)).alias("offset"),
        F.current_timestamp().alias("timestamp"))
    return land_records(stamped, folder, max_records_per_file)


def publish_kafka(records: DataFrame, servers: str) -> None:
    """Send (key, value, topic) records to a broker with acks=all."""
    with _kafka_connector():
        (records.select("key", "value", "topic").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("kafka.acks", "all").save())


@contextmanager
def _kafka_connector():
    """Turn a missing Kafka connector into an error that says what to add."""
    try:
        yield
    except AnalysisException as err:
        if "kafka" not in str(err).lower():
            raise
        raise RuntimeError("the Kafka source needs the spark-sql-kafka-0-10 package on the classpath "
                           "(spark.jars.packages); topic folders work without it") from err
