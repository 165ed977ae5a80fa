"""Next-hour volume forecasts for the leading hashtags."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagstream.operators.feed import top_k


def tag_volume_forecast(tags: DataFrame, leaders: int = 10, history_hours: int = 24,
                        rising_ratio: float = 1.5) -> DataFrame:
    """Least-squares trend over each leading tag's last `history_hours` hourly counts.

    Leading tags are the `leaders` most used ones. Hours without a tag count 0.
    The forecast for the hour after the newest hour with data is the fitted line
    at that hour, floored at 0; a tag is flagged rising when the forecast exceeds
    `rising_ratio` times its hourly mean over the history. Every step is a
    built-in aggregate; the per-tag series are bounded by `history_hours`.
    """
    hour = F.date_trunc("hour", "received_at")
    hourly = tags.groupBy(hour.alias("hour"), "hashtag").agg(F.count(F.lit(1)).alias("n"))
    lead = top_k(tags, "hashtag", leaders).select("hashtag")
    newest = hourly.select(F.max("hour")).scalar()
    grid = lead.select("hashtag", F.explode(F.sequence(F.lit(1 - history_hours), F.lit(0))).alias("t")) \
        .withColumn("hour", newest + F.make_interval(hours=F.col("t")))
    series = (grid.join(hourly, ["hashtag", "hour"], "left")
              .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("double")))
    fit = series.groupBy("hashtag").agg(
        F.regr_slope("n", "t").alias("slope"), F.regr_intercept("n", "t").alias("intercept"),
        F.avg("n").alias("mean_count"), F.max(F.when(F.col("t") == 0, F.col("n"))).alias("last_count"))
    forecast = F.greatest(F.col("intercept") + F.col("slope"), F.lit(0.0))
    return fit.select(
        "hashtag", (newest + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
        F.col("last_count").cast("long").alias("last_count"), "mean_count", "slope",
        forecast.alias("forecast"), (forecast > F.col("mean_count") * rising_ratio).alias("rising"))
