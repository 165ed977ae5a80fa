"""The live chart datasets, kept current by one streaming query over the post topics.

The query decodes valid post records and keeps each key's earliest and latest version
(:mod:`tagstream.streaming.versions`). In ``foreachBatch``, what changed is counted once for all charts
and added to their running totals (:mod:`tagstream.streaming.totals`); posts are appended to the
folder of their hour. Last, one table per micro-batch publishes all small charts
together, so a dashboard never mixes two batches. The large ones are read from the totals of the
same batch. No step rewrites what a batch did not change, apart from the merging of totals.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tagstream.operators.ingest import POST_TOPICS, valid_posts
from tagstream.sources.topics import TopicSource
from tagstream.streaming.progress import shuffle_partitions
from tagstream.streaming.totals import SCHEMA as TOTALS_SCHEMA, Totals, last_true, written
from tagstream.streaming.versions import FirstRecords, LatestRecords, hour_number, track_versions

# Running totals that each dataset is made of.
CHARTS = {
    "running_tag_counts": {"tag"},
    "live_top_topics": {"tag"},
    "live_tweets_by_date": {"day"},
    "live_hourly_tag_counts": {"hour_tag"},
    "live_tweets_users": {"posts", "author", "authors"},
    "live_latest_tweets": {"hour"},
    "live_users_approx": {"day", "day_register"},
    "live_top_topics_windowed": {"hour"},
}
# Datasets too large to be published whole with every batch.
LARGE = ("running_tag_counts", "live_hourly_tag_counts", "live_top_topics_windowed")
DASHBOARD = ("live_top_topics", "live_tweets_by_date", "live_tweets_users", "live_latest_tweets")
BOARD_SCHEMA = ("dataset string, at timestamp, name string, n long, n_users long, tweet_key string, text string")
WINDOW_SCHEMA = "start int, batch long, rank int, hashtag string, n long"
WINDOW_HOURS = 6
POSTED = "tweet_key string, text string, user_name string, received_at timestamp"
# Registers of the distinct counts: 2^14 give a standard error of 0.8 %.
REGISTER_BITS = 14


def register(name: Column) -> Column:
    """register:rank of a name for a distinct count: the first bits of its hash choose the register, the number
    of leading zeros in the others is its rank."""
    code, rest = F.xxhash64(name), 64 - REGISTER_BITS
    rank = rest + 1 - F.length(F.bin(F.shiftrightunsigned(code, REGISTER_BITS)))
    return F.concat_ws(":", code.bitwiseAND(2**REGISTER_BITS - 1), rank)


def estimated_names(registers: DataFrame) -> DataFrame:
    """(at, n_users): distinct names by the LogLog-Beta estimator, from totals of register:rank.

    As every rank keeps its count, a name that is taken back leaves its register as if it had never been there.
    """
    place, size = F.split("name", ":"), 2**REGISTER_BITS
    ranks = registers.groupBy("at", place[0].alias("register")).agg(F.max(place[1].cast("int")).alias("rank"))
    sums = ranks.groupBy("at").agg((size - F.count(F.lit(1))).alias("empty"), F.sum(F.pow(F.lit(2.0), -F.col("rank"))).alias("s"))
    # Coefficients of the estimator for 2^14 registers.
    beta = [0.070471823, 0.17393686, 0.16339839, -0.09237745, 0.03738027, -0.005384159, 0.00042419]
    log = F.log(F.col("empty") + 1.0)
    correction = reduce(lambda a, b: a + b, [F.lit(b) * F.pow(log, F.lit(i + 1)) for i, b in enumerate(beta)],
                        F.lit(-0.370393911) * F.col("empty"))
    alpha = 0.7213 / (1 + 1.079 / size)
    estimate = alpha * size * (size - F.col("empty")) / (correction + F.col("empty") + F.col("s"))
    return sums.select("at", F.round(estimate).cast("long").alias("n_users"))


def counts(signed: DataFrame, charts: set[str]) -> DataFrame:
    """(chart, at, name, n): what signed post records change in the charts."""
    def entry(chart: str, at: Column = F.lit(None), name: Column = F.lit(None)) -> Column:
        return F.struct(F.lit(chart).alias("chart"), at.cast("timestamp").alias("at"), name.cast("string").alias("name"))

    tags = F.filter("hashtags", lambda t: ~t.isin("", "null"))
    day, hour = F.date_trunc("day", "received_at"), F.date_trunc("hour", "received_at")
    author = F.col("user_name")
    entries = {
        "tag": F.transform(tags, lambda t: entry("tag", name=t)),
        "hour_tag": F.transform(tags, lambda t: entry("hour_tag", hour, t)),
        "day": F.array(entry("day", day)),
        "posts": F.array(entry("posts")),
        "author": F.when(author.isNotNull(), F.array(entry("author", name=author))),
        "day_register": F.when(author.isNotNull(), F.array(entry("day_register", day, register(author)))),
    }
    rows = F.concat(*[F.coalesce(e, F.array().cast("array<struct<chart:string,at:timestamp,name:string>>"))
                      for chart, e in entries.items() if chart in charts])
    return (signed.select("sign", F.inline(rows)).groupBy("chart", "at", "name")
            .agg(F.sum("sign").alias("n")).where("n != 0"))


class LiveCharts:
    """Runs the live pipeline and reads what it has published."""

    def __init__(self, spark: SparkSession, source: TopicSource, root: str, checkpoint: str,
                 datasets=tuple(CHARTS), topics=POST_TOPICS, k: int = 10):
        self.spark, self.source, self.root, self.checkpoint = spark, source, root.rstrip("/"), checkpoint
        self.datasets, self.topics, self.k = tuple(datasets), topics, k
        self.charts = set().union(*[CHARTS[d] for d in self.datasets])
        self.totals = Totals(f"{self.root}/totals")
        self.first, self.latest = FirstRecords(f"{self.root}/first"), LatestRecords(f"{self.root}/posts")
        self._known = -1

    # reading

    def newest_batch(self) -> int:
        """The last batch that has been published, -1 before the first."""
        self._known = last_true(lambda i: written(self.spark, self._board(i), BOARD_SCHEMA), self._known)
        return self._known

    def _board(self, batch_id: int) -> str:
        return f"{self.root}/published/batch={batch_id}"

    def board(self, batch_id: int | None = None) -> DataFrame:
        """All small charts as one batch has left them, one row per place of a chart."""
        batch_id = self.newest_batch() if batch_id is None else batch_id
        if batch_id < 0:
            return self.spark.createDataFrame([], BOARD_SCHEMA)
        return self.spark.read.schema(BOARD_SCHEMA).parquet(self._board(batch_id))

    def result(self, dataset: str, batch_id: int | None = None) -> DataFrame:
        """A dataset as the newest batch, or a given one, has left it."""
        batch_id = self.newest_batch() if batch_id is None else batch_id
        if dataset == "running_tag_counts":
            return self.totals.after(self.spark, batch_id + 1, "tag").select(
                F.col("name").alias("hashtag"), F.col("n").alias("total"))
        if dataset == "live_hourly_tag_counts":
            return self.totals.after(self.spark, batch_id + 1, "hour_tag").select(
                F.col("at").alias("window_start"), F.col("name").alias("hashtag"), "n")
        if dataset == "live_top_topics_windowed":
            return self._windows(batch_id)
        columns = {
            "live_top_topics": [F.col("name").alias("hashtag"), F.col("n").alias("total")],
            "live_tweets_by_date": [F.col("at").alias("window_start"), (F.col("at") + F.expr("INTERVAL 1 DAY"))
                                    .alias("window_end"), F.col("n").alias("n_tweets")],
            "live_tweets_users": [F.col("n").alias("n_tweets"), "n_users"],
            "live_latest_tweets": ["tweet_key", "text", F.col("name").alias("user_name"), F.col("at").alias("received_at")],
            "live_users_approx": [F.to_date("at").alias("received_date"), F.col("n").alias("n_tweets"),
                                  F.col("n_users").alias("est_users")],
        }
        return self.board(batch_id).where(F.col("dataset") == dataset).select(columns[dataset])

    def _windows(self, batch_id: int) -> DataFrame:
        """The newest list of each window; one that has lost all its tags is absent."""
        try:
            lists = self.spark.read.schema(WINDOW_SCHEMA + ", day int").parquet(f"{self.root}/windows")
        except AnalysisException:
            lists = self.spark.createDataFrame([], WINDOW_SCHEMA)
        place = F.struct("rank", "hashtag", "n")
        newest = lists.where(F.col("batch") <= batch_id).groupBy("start", "batch").agg(F.collect_set(place).alias("places"))
        newest = newest.groupBy("start").agg(F.max_by("places", "batch").alias("places"))
        start = F.timestamp_seconds(F.col("start").cast("long") * 3600)
        return newest.select(start.alias("window_start"), F.timestamp_seconds((F.col("start").cast("long") + WINDOW_HOURS) * 3600)
                             .alias("window_end"), F.inline("places")).where("rank IS NOT NULL")

    # the query

    def start(self, trigger: dict | None = None, query_name: str | None = None, partitions: int | None = None):
        """Start the pipeline. `partitions` sets the state store partitions on a new
        checkpoint and the shuffle partitions of each micro-batch."""
        versions = track_versions(valid_posts(self.source.read_stream(self.spark, self.topics)))
        writer = (versions.writeStream.outputMode("update").foreachBatch(self._publish)
                  .option("checkpointLocation", self.checkpoint)
                  .trigger(**(trigger or {"processingTime": "10 seconds"})))
        if query_name:
            writer = writer.queryName(query_name)
        with shuffle_partitions(self.spark, partitions):
            return writer.start()

    def _publish(self, versions: DataFrame, batch_id: int) -> None:
        versions = versions.persist(StorageLevel.MEMORY_AND_DISK)
        changed = None
        try:
            replaced = F.when((F.col("first.arrived") == F.col("now")) & (F.col("since") < F.col("now")), F.col("since"))
            n_keys, since, now = versions.agg(F.count(F.lit(1)), F.unix_micros(F.min(replaced)),
                                              F.unix_micros(F.max("now"))).first()
            changed = self._changes(versions, n_keys, since, now, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
            self.totals.add(changed, batch_id)
            if n_keys and "live_top_topics_windowed" in self.datasets:
                self._publish_windows(versions, batch_id)
            # Published last: a batch that can be seen is complete.
            (self._charts(versions.sparkSession, batch_id).coalesce(1)
             .write.mode("overwrite").parquet(self._board(batch_id)))
        finally:
            versions.unpersist()
            if changed is not None:
                changed.unpersist()

    def _changes(self, versions: DataFrame, n_keys: int, since: int | None, now: int | None, batch_id: int) -> DataFrame:
        """What a batch changes in the totals; appends its records to the first and latest ones."""
        spark = versions.sparkSession
        changes = spark.createDataFrame([], TOTALS_SCHEMA)
        if n_keys and self.charts != {"hour"}:
            changes = counts(self.first.changes(versions, n_keys, since, now), self.charts)
        if "authors" in self.charts:
            changes = changes.unionByName(self._author_change(changes, batch_id))
        if n_keys and "hour" in self.charts:
            rows = self.latest.rows(versions)
            self.latest.add(rows, n_keys, batch_id)
            at = F.timestamp_seconds(F.col("hour").cast("long") * 3600)
            changes = changes.unionByName(rows.where("received_at IS NOT NULL").groupBy(at.alias("at")).agg(
                F.count(F.lit(1)).alias("n")).select(F.lit("hour").alias("chart"), "at",
                                                     F.lit(None).cast("string").alias("name"), "n"))
        return changes

    def _author_change(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """By how much the number of names with posts changes: only names of this batch are looked at."""
        now = changes.where("chart = 'author'").select("name", F.col("n").alias("more"))
        before = self.totals.changed(changes.sparkSession, batch_id, "author", now.select("name"))
        old, more = F.coalesce("n", F.lit(0)), F.col("more")
        return (now.join(before.select("name", "n"), "name", "left")
                .agg(F.sum((old + more > 0).cast("long") - (old > 0).cast("long")).alias("n")).where("n != 0")
                .select(F.lit("authors").alias("chart"), F.lit(None).cast("timestamp").alias("at"),
                        F.lit(None).cast("string").alias("name"), "n"))

    def _publish_windows(self, versions: DataFrame, batch_id: int) -> None:
        """Append new lists of the windows whose posts have changed, counted from the posts of their hours."""
        spark = versions.sparkSession
        touched = versions.where("last.arrived = now").select(F.explode("hours").alias("hour")).distinct()
        before = F.sequence(F.col("hour") - (WINDOW_HOURS - 1), F.col("hour"))
        starts = touched.select(F.explode(before).alias("start")).distinct().persist()
        within = F.explode(F.sequence("start", F.col("start") + (WINDOW_HOURS - 1))).alias("hour")
        filled = self.totals.after(spark, batch_id + 1, "hour").select(hour_number(F.col("at")).alias("hour"))
        hours = [r.hour for r in starts.select(within).distinct().join(filled, "hour").collect()]
        posts = self.latest.current(spark, hours, batch_id, ["hashtags", "received_at"])
        tags = (posts.select(hour_number(F.col("received_at")).alias("hour"), F.explode("hashtags").alias("hashtag"))
                .where(~F.col("hashtag").isin("", "null")).groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("n")))
        counted = (tags.select(F.explode(before).alias("start"), "hashtag", "n").join(starts, "start")
                   .groupBy("start", "hashtag").agg(F.sum("n").alias("n")))
        order = Window.partitionBy("start").orderBy(F.desc("n"), "hashtag")
        ranked = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= self.k)
        # A window without tags gets a row without rank, which withdraws its former list.
        (starts.join(ranked, "start", "left")
         .select("start", F.lit(batch_id).cast("long").alias("batch"), "rank", "hashtag", "n",
                 F.floor(F.col("start") / 24).cast("int").alias("day"))
         .repartition("day").write.mode("append").partitionBy("day").parquet(f"{self.root}/windows"))
        starts.unpersist()

    # the small charts of a batch

    def _charts(self, spark: SparkSession, batch_id: int) -> DataFrame:
        made = [getattr(self, f"_{d}")(spark, batch_id).withColumn("dataset", F.lit(d))
                for d in self.datasets if d not in LARGE]
        empty = spark.createDataFrame([], BOARD_SCHEMA)
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), made, empty)

    def _live_top_topics(self, spark, batch_id):
        return self.totals.after(spark, batch_id + 1, "tag").orderBy(F.desc("n"), "name").limit(self.k)

    def _live_tweets_by_date(self, spark, batch_id):
        return self.totals.after(spark, batch_id + 1, "day")

    def _live_tweets_users(self, spark, batch_id):
        posts, authors = (self.totals.after(spark, batch_id + 1, c) for c in ("posts", "authors"))
        both = posts.select("n", F.lit(0).cast("long").alias("n_users")).unionByName(
            authors.select(F.lit(0).cast("long").alias("n"), F.col("n").alias("n_users")))
        return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "n_users")])

    def _live_users_approx(self, spark, batch_id):
        names = estimated_names(self.totals.after(spark, batch_id + 1, "day_register"))
        return (self.totals.after(spark, batch_id + 1, "day").join(names, "at", "left")
                .select("at", "n", F.coalesce("n_users", F.lit(0)).alias("n_users")))

    def _live_latest_tweets(self, spark, batch_id):
        """Reads hours from the newest back until they hold enough posts."""
        hours = self.totals.after(spark, batch_id + 1, "hour").select(hour_number(F.col("at")).alias("hour"))
        read, step, newest = [], 1, spark.createDataFrame([], POSTED)
        while newest.count() < self.k:
            older = hours.where(F.col("hour") < read[-1]) if read else hours
            more = [r.hour for r in older.orderBy(F.desc("hour")).limit(step).collect()]
            if not more:
                break
            read, step = read + more, 2 * step
            newest = (self.latest.current(spark, read, batch_id).orderBy(F.desc("received_at"), "tweet_key")
                      .limit(self.k).select("tweet_key", "text", "user_name", "received_at"))
        return newest.withColumnsRenamed({"user_name": "name", "received_at": "at"})
