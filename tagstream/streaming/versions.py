"""The earliest and the latest record of every message key, kept by built-in streaming aggregation.

A key may arrive several times, in any order across micro-batches. The live charts count each key
once through its *earliest* record (by topic position) and show its *latest* one. The state
store keeps both per key. Every record carries the time of the micro-batch that brought
it, so a key's row tells by itself what this batch changed:

* its earliest record came with this batch and the key is new: it counts from now on;
* its earliest record came with this batch but the key is older: the new record replaces
  another one, which is looked up among the records that were earliest before.

Such a replacement needs a record that was appended to a topic before another one of its key, yet read after
it, so it is rare and recent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagstream.schemas import SOURCE_COLUMNS
from tagstream.streaming.totals import n_files

COUNTED = ["hashtags", "user_name", "received_at"]
SHOWN = ["hashtags", "text", "user_name", "received_at"]
HOUR_US = 3_600_000_000


def hour_number(time: Column) -> Column:
    """Whole hours since 1970, which name folders alike in every time zone."""
    return F.floor(F.unix_seconds(time) / 3600).cast("int")


def track_versions(posts: DataFrame) -> DataFrame:
    """(tweet_key, first, last, hours, since, now) of every key that a micro-batch brings.

    `hours` are all hours of receive time at which the key has had a record, `since` is the time of
    the batch that brought the key first and `now` that of this batch. Run it in update mode.
    """
    arriving = posts.withColumn("arrived", F.current_timestamp())
    return arriving.groupBy("tweet_key").agg(
        F.min(F.struct(*SOURCE_COLUMNS, "arrived", *COUNTED)).alias("first"),
        F.max(F.struct(*SOURCE_COLUMNS, "arrived", *SHOWN)).alias("last"),
        F.collect_set(hour_number(F.col("received_at"))).alias("hours"),
        F.min("arrived").alias("since"), F.max("arrived").alias("now"))


class FirstRecords:
    """The records that have been the earliest of their key, in one folder per hour of arrival."""

    SCHEMA = "tweet_key string, arrived timestamp, hashtags array<string>, user_name string, received_at timestamp"

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def changes(self, versions: DataFrame, n_keys: int, replaced_since: int | None, now: int) -> DataFrame:
        """(sign, hashtags, user_name, received_at): 1 for records that count from this batch on, -1 for those
        that no longer do.

        `replaced_since` is the earliest `since` of the keys whose first record was replaced, if there are any;
        it and `now` are in microseconds since 1970.
        """
        came = versions.where("first.arrived = now")
        added = came.select("tweet_key", "first.arrived", *[f"first.{c}" for c in COUNTED])
        added.coalesce(n_files(n_keys)).write.mode("append").parquet(f"{self.root}/{now // HOUR_US}")
        signed = added.select(F.lit(1).alias("sign"), *COUNTED)
        if replaced_since is None:
            return signed
        before = self._between(versions.sparkSession, replaced_since, now).where(F.unix_micros("arrived") < now)
        old = (before.join(came.where("since < now").select("tweet_key"), "tweet_key", "left_semi")
               .groupBy("tweet_key").agg(F.max_by(F.struct(*COUNTED), "arrived").alias("old")))
        return signed.unionByName(old.select(F.lit(-1).alias("sign"), "old.*"))

    def _between(self, spark: SparkSession, start: int, end: int) -> DataFrame:
        # The pattern passes over hours in which nothing arrived.
        hours = ",".join(map(str, range(start // HOUR_US, end // HOUR_US + 1)))
        return spark.read.schema(self.SCHEMA).parquet(f"{self.root}/{{{hours}}}")


class LatestRecords:
    """The current posts by hour of receive time.

    A version is appended to the folder of its hour. Where a key has had records in other hours,
    those get a row without receive time, which says that the key has left. So each folder
    tells its current posts by itself, and none is ever rewritten.
    """

    SCHEMA = ("tweet_key string, source_ts timestamp, source_offset long, source_topic string, source_partition int, "
              "batch long, hashtags array<string>, text string, user_name string, received_at timestamp")

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @staticmethod
    def rows(versions: DataFrame) -> DataFrame:
        """(hour, tweet_key, position, payload) of the versions that came with this batch."""
        here = F.col("hour") == hour_number(F.col("last.received_at"))
        return (versions.where("last.arrived = now").select("tweet_key", "last", F.explode("hours").alias("hour"))
                .select("hour", "tweet_key", *[f"last.{c}" for c in SOURCE_COLUMNS],
                        *[F.when(here, F.col(f"last.{c}")).alias(c) for c in SHOWN]))

    def add(self, rows: DataFrame, n_keys: int, batch_id: int) -> None:
        """Append the rows of a batch. A replayed batch appends them again, which changes no result."""
        # One file per hour, and more only where a batch is very large.
        part = F.pmod(F.hash("tweet_key"), F.lit(n_files(n_keys)))
        (rows.withColumn("batch", F.lit(batch_id).cast("long")).repartition("hour", part).write.mode("append").partitionBy("hour").parquet(self.root))

    def current(self, spark: SparkSession, hours: list[int], batch_id: int, columns=SHOWN) -> DataFrame:
        """(tweet_key, *columns): the posts of some hours after a batch."""
        paths = [f"{self.root}/hour={hour}" for hour in hours]
        rows = spark.read.schema(self.SCHEMA).parquet(*paths).where(F.col("batch") <= batch_id)
        newest = F.struct(*SOURCE_COLUMNS, F.col("received_at").isNotNull())
        shown = F.struct(F.col("received_at").alias("_at"), *columns)
        return (rows.groupBy("tweet_key").agg(F.max_by(shown, newest).alias("post"))
                .where("post._at IS NOT NULL").select("tweet_key", *[f"post.{c}" for c in columns]))
