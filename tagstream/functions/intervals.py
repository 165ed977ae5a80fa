"""Positions against half-open ranges, per key, by a sweep inside fixed-size blocks.

Offsets of one topic partition can be a large share of all records, so no step
here groups a whole partition into one task. Positions are cut into blocks of
``block`` consecutive offsets; each range is clipped into the blocks it spans.
Inside a block a running sum over (+1 at a range start, -1 at its end) gives the
coverage at every position, in one ordered pass. No pair of position and range is
ever formed, so many small ranges cost no more than one large one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

DEFAULT_BLOCK = 1 << 20


def _block(c, block: int):
    return F.floor(c / F.lit(block)).cast("long")


def positions_outside_ranges(points: DataFrame, ranges: DataFrame, keys: Sequence[str],
                             pos: str = "offset", start: str = "start_offset", end: str = "end_offset",
                             block: int = DEFAULT_BLOCK) -> DataFrame:
    """Rows of `points` whose `pos` lies in no [start, end) range with the same keys."""
    keys = list(keys)
    payload = points.columns
    pts = points.select(*[F.col(k) for k in keys], _block(F.col(pos), block).alias("_blk"),
                        F.col(pos).alias("_at"), F.lit(0).alias("_d"), F.lit(2).alias("_o"),
                        F.struct(*payload).alias("_row"))
    spans = (ranges.where(F.col(start) < F.col(end))
             .select(*keys, start, end,
                     F.explode(F.sequence(_block(F.col(start), block),
                                          _block(F.col(end) - 1, block))).alias("_blk")))
    lo = F.greatest(F.col(start), F.col("_blk") * block)
    hi = F.least(F.col(end), (F.col("_blk") + 1) * block)
    no_row = F.lit(None).cast(pts.schema["_row"].dataType)
    # At one offset, range ends (_o 0) sort before range starts (_o 1), which sort
    # before positions (_o 2): a range covers its start and not its end.
    opens = spans.select(*keys, "_blk", lo.alias("_at"), F.lit(1).alias("_d"), F.lit(1).alias("_o"),
                         no_row.alias("_row"))
    closes = spans.select(*keys, "_blk", hi.alias("_at"), F.lit(-1).alias("_d"), F.lit(0).alias("_o"),
                          no_row.alias("_row"))
    sweep = Window.partitionBy(*keys, "_blk").orderBy("_at", "_o").rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)
    events = pts.unionByName(opens).unionByName(closes)
    covered = events.withColumn("_cover", F.sum("_d").over(sweep))
    return covered.where((F.col("_o") == 2) & (F.col("_cover") == 0)).select("_row.*")


def gaps_between_positions(points: DataFrame, keys: Sequence[str], pos: str = "offset",
                           block: int = DEFAULT_BLOCK) -> DataFrame:
    """Maximal runs of absent positions strictly between the smallest and largest present.

    Rows (*keys, gap_start, gap_end, n_missing); gap_end is the next present position.
    Gaps inside a block come from lag() within the block; gaps across blocks from
    lag() over the per-block minimum and maximum, a table of one row per block.
    """
    keys = list(keys)
    pts = points.select(*keys, F.col(pos).alias("_p")).distinct().withColumn("_blk", _block(F.col("_p"), block))
    inner_w = Window.partitionBy(*keys, "_blk").orderBy("_p")
    inner = (pts.withColumn("_prev", F.lag("_p").over(inner_w))
             .where(F.col("_p") - F.col("_prev") > 1)
             .select(*keys, (F.col("_prev") + 1).alias("gap_start"), F.col("_p").alias("gap_end")))
    blocks = pts.groupBy(*keys, "_blk").agg(F.min("_p").alias("_lo"), F.max("_p").alias("_hi"))
    across_w = Window.partitionBy(*keys).orderBy("_blk")
    across = (blocks.withColumn("_prev", F.lag("_hi").over(across_w))
              .where(F.col("_lo") - F.col("_prev") > 1)
              .select(*keys, (F.col("_prev") + 1).alias("gap_start"), F.col("_lo").alias("gap_end")))
    return inner.unionByName(across).withColumn("n_missing", F.col("gap_end") - F.col("gap_start"))
