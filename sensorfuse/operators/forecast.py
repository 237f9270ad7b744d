"""Forecasts of the next hour's PM2.5 mean.

A linear model predicts how much the mean will change within the hour. It is fitted from sums
over all past hours, so its cost grows with the hours and not with the sites' history in one
task. What it looks at is known when the hour begins: the site's last two means, what the other
sites measured in the last hour, and how means usually change at that time of day.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.session import kept

SIGNALS = ["excess", "trend", "usual_change"]
# Keeps the weights finite where signals do not vary.
RIDGE = 1e-3
# Hours that the model needs; with fewer, the last hour's mean is the forecast.
LEAST_HOURS = 50


def _with_signals(hourly: DataFrame) -> DataFrame:
    """Hours whose preceding hour has a mean, with that mean and the signals known when they begin."""
    hour = F.unix_seconds("window_start_utc") / 3600
    hours = kept(hourly.select("site_id", "window_start_utc", "pm25_mean_ug_m3", hour.cast("long").alias("hour")), "forecast")
    in_site = Window.partitionBy("site_id").orderBy("hour")

    def mean_before(hours_ago: int) -> F.Column:
        return F.max("pm25_mean_ug_m3").over(in_site.rangeBetween(-hours_ago, -hours_ago))

    rows = hours.withColumns({"last": mean_before(1), "before_last": mean_before(2)}).where("last is not null")
    network = hours.groupBy((F.col("hour") + 1).alias("hour")).agg(F.avg("pm25_mean_ug_m3").alias("network"))
    return rows.join(network, "hour").withColumns({
        "change": F.col("pm25_mean_ug_m3") - F.col("last"),
        "excess": F.col("last") - F.col("network"),
        "trend": F.coalesce(F.col("last") - F.col("before_last"), F.lit(0.0)),
        "hour_of_day": F.pmod("hour", F.lit(24)),
    })


def forecast_next_hour_pm25(hourly: DataFrame, since: str) -> DataFrame:
    """Forecast each fused hour from ``since`` on, learning from the hours before.

    ``hourly`` is the hourly fused table. Hours whose preceding hour has no mean get no forecast.
    """
    rows = _with_signals(hourly)
    start = F.lit(since).cast("timestamp")
    past = rows.where((F.col("window_start_utc") < start) & F.col("change").isNotNull())
    usual = past.groupBy("hour_of_day").agg(F.avg("change").alias("usual_change"))
    rows = rows.join(usual, "hour_of_day", "left").withColumn("usual_change", F.coalesce("usual_change", F.lit(0.0)))
    learnt = VectorAssembler(inputCols=SIGNALS, outputCol="signals").transform(
        rows.where((F.col("window_start_utc") < start) & F.col("change").isNotNull())
    ).persist()
    change = F.lit(0.0)
    if learnt.count() >= LEAST_HOURS:
        model = LinearRegression(featuresCol="signals", labelCol="change", regParam=RIDGE, solver="normal").fit(learnt)
        change = F.lit(float(model.intercept))
        for name, weight in zip(SIGNALS, model.coefficients, strict=True):
            change = change + F.col(name) * float(weight)
    learnt.unpersist()
    return rows.where(F.col("window_start_utc") >= start).select(
        "site_id", "window_start_utc", "pm25_mean_ug_m3", F.greatest(F.col("last") + change, F.lit(0.0)).alias("pm25_forecast_ug_m3")
    )
