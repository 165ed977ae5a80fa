"""Geographic hotspots of geotagged statuses.

Statuses are counted on a grid; cells with at least ``min_statuses`` are dense,
and dense cells that touch (including diagonally, and across the antimeridian)
form one hotspot. Each dense cell is compared only with its eight neighbours,
never with every other cell, and the grouping is a connected-components job, so
the work grows with the number of dense cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagstream.operators.feed import status_facts
from tagstream.operators.components import connected_components


def geo_hotspots(feed: DataFrame, cell_degrees: float = 1.0, min_statuses: int = 5,
                 skip_null_island: bool = False) -> DataFrame:
    """(hotspot, center_lat, center_lon, n_statuses, n_cells), largest first.

    ``hotspot`` names the hotspot by its smallest cell ('row:col' of the grid);
    some feeds use (0.0, 0.0) as a placeholder location, which ``skip_null_island`` leaves out.
    """
    located = feed.where(F.col("geo.latitude").isNotNull() & F.col("geo.longitude").isNotNull())
    points = status_facts(located, _geo=F.col("geo")).select(
        F.col("_geo.latitude").alias("lat"), F.col("_geo.longitude").alias("lon"))
    if skip_null_island:
        points = points.where(~((F.col("lat") == 0.0) & (F.col("lon") == 0.0)))
    n_cols = int(round(360 / cell_degrees))
    cells = (points.select(F.floor(F.col("lat") / cell_degrees).cast("long").alias("row"),
                           F.pmod(F.floor(F.col("lon") / cell_degrees).cast("long"), F.lit(n_cols)).alias("col"),
                           "lat", "lon")
             .groupBy("row", "col")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("lat").alias("sum_lat"),
                  F.sum(F.sin(F.radians("lon"))).alias("sin_lon"), F.sum(F.cos(F.radians("lon"))).alias("cos_lon"))
             .where(F.col("n") >= min_statuses)
             .withColumn("cell", F.col("row") * F.lit(n_cols) + F.col("col")))
    steps = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc"))
                      for dr in (-1, 0, 1) for dc in (-1, 0, 1) if (dr, dc) != (0, 0)])
    neighbours = (cells.select("cell", "row", "col", F.explode(steps).alias("s"))
                  .select(F.col("cell").alias("src"),
                          ((F.col("row") + F.col("s.dr")) * F.lit(n_cols)
                           + F.pmod(F.col("col") + F.col("s.dc"), F.lit(n_cols))).alias("dst")))
    edges = neighbours.join(cells.select(F.col("cell").alias("dst")), "dst").select("src", "dst")
    linked = connected_components(edges).withColumnRenamed("node", "cell")
    labelled = (cells.join(linked, "cell", "left")
                .withColumn("component", F.coalesce("component", "cell")))
    return (labelled.groupBy("component")
            .agg(F.sum("n").alias("n_statuses"), F.count(F.lit(1)).alias("n_cells"),
                 (F.sum("sum_lat") / F.sum("n")).alias("center_lat"),
                 # circular mean, so a hotspot across the antimeridian is centred on it
                 F.degrees(F.atan2(F.sum("sin_lon"), F.sum("cos_lon"))).alias("center_lon"))
            .select(F.concat_ws(":", F.floor(F.col("component") / n_cols).cast("string"),
                                F.pmod(F.col("component"), F.lit(n_cols)).cast("string")).alias("hotspot"),
                    "center_lat", "center_lon", "n_statuses", "n_cells")
            .orderBy(F.col("n_statuses").desc(), F.col("hotspot").asc()))
