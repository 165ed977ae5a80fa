"""Exact nearest-rank percentiles per group, without gathering a group in one task.

The value at rank r = ceil(q * n) of a group is found in two passes:

1. Count the values per (group, coarse bucket), where a bucket is the value
   rounded down to a whole unit. The cumulative bucket counts of a group show
   which bucket holds rank r and the rank inside it. This table is bounded by the
   value range, not by the number of rows.
2. Count the distinct values inside only those target buckets and walk their
   cumulative counts to the exact value.

Both passes are hash aggregations with map-side combining, so a group that holds
a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def nearest_rank_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                             qs: Sequence[float], unit: float = 1.0) -> DataFrame:
    """Rows (*group_cols, n, q, value): the value at position ceil(q * n), ascending."""
    g = list(group_cols)
    values = df.select(*g, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    values = values.withColumn("_b", F.floor(F.col("_v") / F.lit(unit)))

    buckets = values.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy(*g)
    running = by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (buckets.withColumn("_cum", F.sum("_c").over(running))
               .withColumn("_n", F.sum("_c").over(by_group)))
    q_list = F.array(*[F.lit(float(q)) for q in qs])
    targets = (buckets.withColumn("_q", F.explode(q_list))
               # ceil(q * n) in exact decimal arithmetic
               .withColumn("_r", F.ceil(F.col("_q").cast("decimal(12,6)") * F.col("_n")).cast("long"))
               .where((F.col("_cum") - F.col("_c") < F.col("_r")) & (F.col("_r") <= F.col("_cum")))
               .select(*g, "_b", "_q", "_n", (F.col("_r") - F.col("_cum") + F.col("_c")).alias("_rank")))

    inside = (values.join(targets, [*g, "_b"])
              .groupBy(*g, "_q", "_n", "_rank", "_v").agg(F.count(F.lit(1)).alias("_c")))
    within = Window.partitionBy(*g, "_q").orderBy("_v").rowsBetween(Window.unboundedPreceding,
                                                                     Window.currentRow)
    inside = inside.withColumn("_cum", F.sum("_c").over(within))
    hit = (F.col("_cum") - F.col("_c") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum"))
    return inside.where(hit).select(*g, F.col("_n").alias("n"), F.col("_q").alias("q"),
                                    F.col("_v").alias("value"))
