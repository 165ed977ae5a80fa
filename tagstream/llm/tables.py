"""Helpers shared by the document operators: written intermediate tables and row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tagstream.session import run_dir


def written(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """The rows of df, written once as Parquet in the shared folder and read back.

    Later steps read the written rows, so an executor that is lost costs no
    recomputation of what came before.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def part_of(text: Column, chars: int) -> Column:
    """At most `chars` characters of a text, from a place drawn by its hash."""
    room = F.greatest(F.lit(0), F.length(text) - chars)
    return F.substring(text, (F.pmod(F.xxhash64(text), room + 1) + 1).cast("int"), F.lit(chars))


def with_next(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """df with columns of the next row by ascending key; the row after the last is the first.

    `columns` maps columns to the names of their next values. Keys must be distinct. Rows are dealt
    into key ranges that are ordered independently; the first row of a range also goes
    to the range before it, and the very first row to the last one.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n for i in range(1, n)] or [0.5]
    first, last, bounds = df.agg(F.min(key), F.max(key), F.percentile_approx(key, shares, 100 * n)).first()
    bounds = sorted(set(bounds or []))

    def bucket_of(value: Column) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= value)) if bounds else F.lit(0)

    opens, begins = F.col(key).isin(bounds), F.col(key) == F.lit(first)
    places = F.array(F.struct(bucket_of(F.col(key)).alias("bucket"), F.lit(0).alias("copy")),
                     F.when(opens, F.struct((bucket_of(F.col(key)) - 1).alias("bucket"), F.lit(1).alias("copy"))),
                     F.when(begins, F.struct(bucket_of(F.lit(last)).alias("bucket"), F.lit(2).alias("copy"))))
    order = Window.partitionBy("_place.bucket").orderBy("_place.copy", key)
    return (df.withColumn("_place", F.explode(F.filter(places, lambda p: p.isNotNull())))
            .withColumns({new: F.lead(old).over(order) for old, new in columns.items()})
            .where("_place.copy = 0").drop("_place"))
