"""Running totals of which each micro-batch writes only what it changed.

A total is the sum of signed counts, and the counts lie in runs. A micro-batch writes one run: its
own changes, merged with the runs before it whenever `FAN_IN` runs of equal length have come
together. After n batches a table is therefore the sum of at most about FAN_IN * log(n) runs, every
row has been rewritten log(n) times at most, and a written run never changes. Which runs count
follows from the number of batches alone, so a replayed batch writes the same run again and a
reader needs to know nothing but how far the stream has come.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

FAN_IN = 8
KEYS = ["chart", "at", "name"]
SCHEMA = "chart string, at timestamp, name string, n long"
ROWS_PER_FILE = 1_000_000


def runs_after(n_batches: int) -> list[tuple[int, int]]:
    """The runs, as (first batch, batch after the last), that add up to the first n batches."""
    runs, first = [], 0
    while first < n_batches:
        size = 1
        while first % (size * FAN_IN) == 0 and first + size * FAN_IN <= n_batches:
            size *= FAN_IN
        runs.append((first, first + size))
        first += size
    return runs


def written(spark: SparkSession, path: str, schema: str) -> bool:
    """True if the folder holds a finished table."""
    try:
        return bool(spark.read.schema(schema).parquet(path).inputFiles())
    except AnalysisException:
        return False


def last_true(holds: Callable[[int], bool], known: int = -1) -> int:
    """The greatest i for which holds(i), which is true up to that i and false beyond; -1 if there is none."""
    low, step = known, 1
    while holds(low + step):
        low, step = low + step, 2 * step
    high = low + step
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if holds(middle) else (low, middle)
    return low


def n_files(rows: int) -> int:
    """Files to write, as adaptive execution does not size them inside a micro-batch."""
    return max(1, -(-rows // ROWS_PER_FILE))


class Totals:
    """Totals by (chart, at, name); `at` and `name` may be null."""

    def __init__(self, root: str):
        self.root, self._known = root.rstrip("/"), -1

    def _path(self, run: tuple[int, int]) -> str:
        return f"{self.root}/{run[0]}-{run[1]}"

    def _read(self, spark: SparkSession, runs: list[tuple[int, int]]) -> DataFrame:
        if not runs:
            return spark.createDataFrame([], SCHEMA)
        return spark.read.schema(SCHEMA).parquet(*map(self._path, runs))

    def after(self, spark: SparkSession, n_batches: int, chart: str) -> DataFrame:
        """(at, name, n): the totals of a chart after the first n batches; those of zero are left out."""
        changes = self._read(spark, runs_after(n_batches)).where(F.col("chart") == chart)
        return changes.groupBy("at", "name").agg(F.sum("n").alias("n")).where("n != 0")

    def changed(self, spark: SparkSession, n_batches: int, chart: str, names: DataFrame) -> DataFrame:
        """As :meth:`after`, for some names only: the others are passed over before anything is summed."""
        changes = self._read(spark, runs_after(n_batches)).where(F.col("chart") == chart)
        return changes.join(names, "name", "left_semi").groupBy("at", "name").agg(F.sum("n").alias("n")).where("n != 0")

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write the run of a batch. `changes` has one row per (chart, at, name)."""
        run = runs_after(batch_id + 1)[-1]
        merged = [r for r in runs_after(batch_id) if r[0] >= run[0]]
        rows = changes.count()
        if merged:
            before = self._read(changes.sparkSession, merged)
            rows += before.count()
            changes = before.unionByName(changes).groupBy(KEYS).agg(F.sum("n").alias("n")).where("n != 0")
        # Rows of one chart lie together, so a reader skips the row groups of the others.
        changes.coalesce(n_files(rows)).sortWithinPartitions(KEYS).write.mode("overwrite").parquet(self._path(run))

    def n_batches(self, spark: SparkSession) -> int:
        """How many batches have been added."""
        self._known = last_true(lambda i: written(spark, self._path(runs_after(i + 1)[-1]), SCHEMA), self._known)
        return self._known + 1
