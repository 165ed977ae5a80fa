"""Read the landed tables of one folder (``<folder>/<name>.parquet``).

Tables with a declared schema are read with it, so a column that drifts in type
fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tagstream.schemas import (BATCH_COMMIT_SCHEMA, FEED_SCHEMA, MESSAGE_SCHEMA,
                               STORED_POST_SCHEMA, STORED_TAG_SCHEMA, TRACK_PHRASE_SCHEMA)
from tagstream.session import use_utc

DECLARED = {
    "feed": FEED_SCHEMA,
    "messages": MESSAGE_SCHEMA,
    "stored_posts": STORED_POST_SCHEMA,
    "stored_tags": STORED_TAG_SCHEMA,
    "batch_commits": BATCH_COMMIT_SCHEMA,
    "track_phrases": TRACK_PHRASE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Where a landed table lives in a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_pattern(path: str) -> str:
    """A pattern under which a file stream finds a table, be it one file or a folder of part files."""
    folder, name = os.path.split(path.rstrip("/"))
    return f"{folder}/{{{name}}}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table; the session is switched to UTC first."""
    use_utc(spark)
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str, names=tuple(DECLARED)) -> None:
    """Expose the landed tables to ad-hoc SQL under their own names."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def read_statuses(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
                  max_files_per_batch: int | None = None) -> DataFrame:
    """Landed statuses and notices (JSON lines or Parquet) with the declared feed schema.

    With ``streaming=True`` the file or folder is read as a file stream, optionally bounded
    to ``max_files_per_batch`` files per micro-batch.
    """
    use_utc(spark)
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(FEED_SCHEMA)
    if streaming and max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if fmt == "json":
        reader = reader.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSS][XXX]")
    return reader.format(fmt).load(stream_pattern(path) if streaming else path)
