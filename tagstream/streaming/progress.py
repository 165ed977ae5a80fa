"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def has_progress(spark: SparkSession, checkpoint: str) -> bool:
    """True when a checkpoint folder already records at least one planned batch."""
    try:
        return spark.read.text(f"{checkpoint.rstrip('/')}/offsets").limit(1).count() > 0
    except AnalysisException:
        return False


def run_to_end(query) -> None:
    """Wait for an availableNow query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_all_to_end(queries: list) -> None:
    """Wait for several availableNow queries; if one fails, the others stop and its failure surfaces."""
    try:
        for query in queries:
            run_to_end(query)
    finally:
        for query in queries:
            query.stop()


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Start a streaming query with `n` shuffle partitions.

    A streaming query copies the session's settings when it starts, and a
    stateful query keeps its partition count in the checkpoint, so the setting
    only needs to hold while the query is being started.
    """
    if not n:
        yield
        return
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
