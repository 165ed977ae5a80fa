"""The continuous producer: statuses go to a topic folder as they land."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from tagstream.operators.produce import POST_TOPIC, produce_topic_records, stamp_received

# An offset holds the micro-batch, the writing task and the record's place in it.
TASK_BITS, PLACE_BITS = 12, 26


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a write to this folder has finished."""
    try:
        spark.read.format("binaryFile").load(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def send_batch(batch: DataFrame, batch_id: int, root: str, lang: str, n_partitions: int) -> None:
    """Write one micro-batch of the feed as records and notices, each in a folder of the batch's own.

    A batch that is repeated after a stop is left as it is where it was written
    completely, and replaced where it was not, so no status is lost or sent twice.
    """
    spark = batch.sparkSession
    records, notices = produce_topic_records(stamp_received(batch), lang)
    made = F.monotonically_increasing_id()
    offset = (F.lit(batch_id << (TASK_BITS + PLACE_BITS)) + F.shiftleft(F.shiftright(made, 33), PLACE_BITS)
              + made.bitwiseAND(F.lit((1 << 33) - 1)))
    stamped = records.coalesce(1 << TASK_BITS).select(
        "key", "value", F.pmod(F.hash("key"), F.lit(n_partitions)).alias("partition"), offset.alias("offset"),
        F.current_timestamp().alias("timestamp"))
    for rows, path in ((notices, f"{root}/notices/batch={batch_id}"),
                       (stamped, f"{root}/topics/topic={POST_TOPIC}/batch={batch_id}")):
        if not is_complete(spark, path):
            rows.write.mode("overwrite").parquet(path)


def start_producer(feed: DataFrame, root: str, checkpoint: str, lang: str = "en", n_partitions: int = 6,
                   trigger: dict | None = None):
    """Start sending the statuses of a feed stream; the trigger defaults to six seconds.

    Each status is stamped with the time at which the job takes it. Records go to
    `<root>/topics`, a topic folder that the ingest job can read; notices are set
    aside in `<root>/notices`, and none is applied.
    """
    return (feed.writeStream
            .foreachBatch(lambda batch, batch_id: send_batch(batch, batch_id, root, lang, n_partitions))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "6 seconds"})).start())
