"""The post store: two path-based Parquet tables partitioned by ``batch_id``.

``<root>/posts`` holds one row per post version and ``<root>/tags`` one row per
tag occurrence of a version. Writers only ever add or replace whole ``batch_id``
partitions (dynamic partition overwrite), which makes a replayed batch
idempotent. Readers resolve the current version of each post key:

* rows written from a topic carry where they came from (``source_ts``,
  ``source_offset``, ``source_topic``, ``source_partition``); the greatest such
  position is the current version, whatever batch wrote it;
* rows without a source position (adopted from an older store) rank below every
  topic version and among themselves by ``batch_id``.

Each batch holds at most one version per key, so ``(tweet_key, batch_id)`` names
a version and the tags of the current version are found by that pair.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tagstream.schemas import (POST_COLUMNS, QUARANTINE_SCHEMA, SOURCE_COLUMNS, STORE_POST_SCHEMA,
                               STORED_POST_SCHEMA, STORED_TAG_SCHEMA, TAG_COLUMNS)


def version_order(posts: DataFrame) -> Column:
    """Ordering of the versions of one key; the greatest is current."""
    if set(SOURCE_COLUMNS) <= set(posts.columns):
        return F.struct(*SOURCE_COLUMNS, "batch_id")
    return F.struct("batch_id")


def current_versions(posts: DataFrame) -> DataFrame:
    """(tweet_key, batch_id) of the current version of every key."""
    if set(SOURCE_COLUMNS) <= set(posts.columns):
        return posts.groupBy("tweet_key").agg(F.max_by("batch_id", version_order(posts)).alias("batch_id"))
    return posts.groupBy("tweet_key").agg(F.max("batch_id").alias("batch_id"))


def current_posts(posts: DataFrame, with_source: bool = False, columns: list[str] | None = None) -> DataFrame:
    """One row per tweet_key: its current version, all post columns and batch_id.

    With `columns`, only those are read and returned beside tweet_key and batch_id.
    """
    payload = [c for c in POST_COLUMNS if c != "tweet_key" and (columns is None or c in columns)] + ["batch_id"]
    if with_source:
        payload += SOURCE_COLUMNS
    return (posts.groupBy("tweet_key")
            .agg(F.max_by(F.struct(*payload), version_order(posts)).alias("_cur"))
            .select("tweet_key", *[F.col(f"_cur.{c}").alias(c) for c in payload]))


def with_payload(chosen: DataFrame, posts: DataFrame, columns: list[str]) -> DataFrame:
    """A few chosen versions, (tweet_key, batch_id, ...), with further columns of theirs.

    Rankings choose among narrow rows and fetch wide columns afterwards: the few
    chosen keys go to the table, not the table's texts through a shuffle.
    """
    wide = posts.join(chosen.select("tweet_key", "batch_id"), ["tweet_key", "batch_id"], "left_semi")
    return chosen.join(wide.select("tweet_key", *columns).dropDuplicates(["tweet_key"]), "tweet_key")


def current_tags(tags: DataFrame, posts: DataFrame | None = None, versions: DataFrame | None = None) -> DataFrame:
    """Tag rows of current versions only, one per (tweet_key, pos).

    Rows repeated by a replayed write are exact copies, so a hash ``distinct``
    removes them; it runs after the semi-join on (tweet_key, batch_id) and reuses
    that join's partitioning, so the tag table is shuffled once. `versions` may
    be given as (tweet_key, batch_id) rows, e.g. projected from current posts.
    """
    if versions is None:
        versions = current_versions(posts)
    return (tags.join(versions.select("tweet_key", "batch_id"), ["tweet_key", "batch_id"], "left_semi")
            .select(*TAG_COLUMNS, "batch_id").distinct()
            .select(*TAG_COLUMNS))


class PostStore:
    """Post and hashtag tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.posts_path = f"{self.root}/posts"
        self.tags_path = f"{self.root}/tags"
        self.quarantine_path = f"{self.root}/quarantine"

    def _read(self, path: str, schema) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return None

    def _empty(self, schema) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def _read_or_empty(self, path: str, schema) -> DataFrame:
        df = self._read(path, schema)
        return self._empty(schema) if df is None else df

    def posts(self) -> DataFrame:
        return self._read_or_empty(self.posts_path, STORE_POST_SCHEMA)

    def tags(self) -> DataFrame:
        return self._read_or_empty(self.tags_path, STORED_TAG_SCHEMA)

    def quarantine(self) -> DataFrame:
        schema = StructType(QUARANTINE_SCHEMA.fields + [StructField("batch_id", LongType(), True)])
        return self._read_or_empty(self.quarantine_path, schema)

    def exists(self) -> bool:
        return (self._read(self.posts_path, STORE_POST_SCHEMA) is not None
                and self._read(self.tags_path, STORED_TAG_SCHEMA) is not None)

    def is_empty(self) -> bool:
        """Neither table nor the quarantine holds a row."""
        return self.posts().isEmpty() and self.tags().isEmpty() and self.quarantine().isEmpty()

    def create_if_absent(self) -> None:
        """Create both tables, empty, where absent; existing rows are never touched.

        An empty file holds the schema, so any reader can infer it; batches add
        their partition folders beside it.
        """
        for path, schema in ((self.posts_path, STORED_POST_SCHEMA), (self.tags_path, STORED_TAG_SCHEMA)):
            self._empty(schema).write.mode("ignore").parquet(path)

    def truncate(self, table: str) -> None:
        """Empty one table ('posts' or 'tags'), keeping its schema; the other is untouched."""
        path, schema = {"posts": (self.posts_path, STORED_POST_SCHEMA),
                        "tags": (self.tags_path, STORED_TAG_SCHEMA)}[table]
        self._empty(schema).write.mode("overwrite").parquet(path)

    def truncate_tags(self) -> None:
        self.truncate("tags")

    def write_batch(self, posts: DataFrame, tags: DataFrame, quarantine: DataFrame | None = None) -> None:
        """Replace the batch partitions present in the given rows (idempotent on replay).

        The tables are written by concurrent Spark jobs; if any write fails the
        call fails, and writing the same batch again replaces what was written.
        """
        jobs = [(posts.select(*STORE_POST_SCHEMA.fieldNames()), self.posts_path),
                (tags.select(*STORED_TAG_SCHEMA.fieldNames()), self.tags_path)]
        if quarantine is not None:
            jobs.append((quarantine, self.quarantine_path))

        def write(job) -> None:
            df, path = job
            df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("batch_id").parquet(path)

        with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
            for done in [pool.submit(write, job) for job in jobs]:
                done.result()

    def adopt(self, posts: DataFrame, tags: DataFrame) -> None:
        """Take over the rows of an older store; they carry no source position."""
        for c in SOURCE_COLUMNS:
            posts = posts.withColumn(c, F.lit(None).cast(STORE_POST_SCHEMA[c].dataType))
        self.write_batch(posts, tags)

    def compact_into(self, root: str) -> "PostStore":
        """Write only the current versions to a new store, as its batch 0.

        A long-running ingest adds a partition per micro-batch; rewriting the
        current contents into a fresh location keeps readers fast. The old
        location is left as it is, for the caller to retire.
        """
        target = PostStore(self.spark, root)
        posts = current_posts(self.posts(), with_source=True)
        tags = current_tags(self.tags(), versions=posts)
        target.write_batch(posts.withColumn("batch_id", F.lit(0).cast("long")),
                           tags.withColumn("batch_id", F.lit(0).cast("long")))
        return target

    def max_batch_id(self) -> int | None:
        return self.posts().agg(F.max("batch_id")).first()[0]

    def current_posts(self) -> DataFrame:
        return current_posts(self.posts())

    def current_posts_with_source(self) -> DataFrame:
        return current_posts(self.posts(), with_source=True)

    def current_tags(self) -> DataFrame:
        return current_tags(self.tags(), self.posts())

    def register_views(self, posts_view: str = "posts", tags_view: str = "tags") -> None:
        """Expose the current tables to ad-hoc SQL."""
        self.current_posts().createOrReplaceTempView(posts_view)
        self.current_tags().createOrReplaceTempView(tags_view)


def table_counts(current_posts_df: DataFrame, current_tags_df: DataFrame) -> DataFrame:
    """Rows of each current table, as a store's count command reports them."""
    posts = current_posts_df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("posts").alias("table_name"), "n_rows")
    tags = current_tags_df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("tags").alias("table_name"), "n_rows")
    return posts.unionByName(tags)


def preview_rows(table: DataFrame, n: int = 10, key_columns=("tweet_key",)) -> DataFrame:
    """The first n rows in row-key order (UTF-8 byte order, as Spark compares strings).

    For the hashtag table pass key_columns=("tweet_key", "pos").
    """
    return table.orderBy(*key_columns).limit(n)


# Wide-column layout of a post: family, qualifier and the column that fills it.
# 'Hastags' is spelled as the store's existing column is named.
COLUMN_FAMILIES = (
    ("Tweet", "Hastags", "hashtags"),
    ("Tweet", "Text", "text"),
    ("Tweet", "Created", "user_created_at"),
    ("Tweet", "User", "user_name"),
    ("Tweet", "ReceivedAt", "received_at"),
    ("Geo", "Latitude", "latitude"),
    ("Geo", "Longitude", "longitude"),
)


def export_column_families(current_posts_df: DataFrame) -> DataFrame:
    """One text cell per post, family and qualifier; NULL values and empty lists give ''."""
    def as_text(column: str) -> Column:
        c = F.col(column)
        if column == "hashtags":
            c = F.array_join(c, " ")
        elif column in ("user_created_at", "received_at"):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif column in ("latitude", "longitude"):
            c = c.cast("string")
        return F.coalesce(c, F.lit(""))

    cells = F.array(*[F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"),
                               as_text(col).alias("cell_value"))
                      for fam, qual, col in COLUMN_FAMILIES])
    return current_posts_df.select("tweet_key", F.inline(cells))
