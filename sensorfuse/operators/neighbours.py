"""What nearby sites tell about a site.

Sites meet through a grid of cubes as wide as the search radius, laid over the sphere, so only
sites in the same or touching cubes are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.operators.components import component_roots
from sensorfuse.session import kept

EARTH_KM = 6371.0


def nearby_sites(sites: DataFrame, radius_km: float) -> DataFrame:
    """``site_id``, ``other`` and ``km`` for all pairs of different sites at most ``radius_km`` apart.

    Sites without both coordinates are left out.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    placed = sites.where("latitude is not null and longitude is not null").select("site_id", lat.alias("lat"), lon.alias("lon"))
    # a straight line through the earth is never longer than the way over its surface
    ahead = [F.cos("lat") * F.cos("lon"), F.cos("lat") * F.sin("lon"), F.sin("lat")]
    cells = [F.floor(a * EARTH_KM / radius_km).cast("long") for a in ahead]
    around = placed.select("*", F.array(*cells).alias("cell"))
    for axis in range(3):
        moved = [F.col("cell")[i] + F.col("step") if i == axis else F.col("cell")[i] for i in range(3)]
        around = around.withColumn("step", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn("cell", F.array(*moved))
    others = placed.select(F.col("site_id").alias("other"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), F.array(*cells).alias("cell"))
    half = F.pow(F.sin((F.col("other_lat") - F.col("lat")) / 2), 2) + F.cos("lat") * F.cos("other_lat") * F.pow(F.sin((F.col("other_lon") - F.col("lon")) / 2), 2)
    km = 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    pairs = around.join(others, "cell").where("site_id != other").select("site_id", "other", km.alias("km"))
    return pairs.where(F.col("km") <= radius_km)


def estimate_missing_hours(hourly: DataFrame, sites: DataFrame, radius_km: float = 15.0, most: int = 3) -> DataFrame:
    """Estimate hours without a PM2.5 mean, between a site's first and last hour, from the nearest sites.

    The means of up to ``most`` sites are weighted by the inverse square of their distance. Sites
    at the very same place count alone.
    """
    means = kept(hourly.select("site_id", "window_start_utc", "pm25_mean_ug_m3"), "hourly_means")
    near = nearby_sites(sites, radius_km)
    every = F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("window_start_utc")
    spans = means.groupBy("site_id").agg(F.min("window_start_utc").alias("first"), F.max("window_start_utc").alias("last"))
    measured = means.where("pm25_mean_ug_m3 is not null")
    missing = spans.select("site_id", every).join(measured, ["site_id", "window_start_utc"], "left_anti")
    known = measured.select(F.col("site_id").alias("other"), "window_start_utc", F.col("pm25_mean_ug_m3").alias("mean"))
    found = missing.join(near, "site_id").join(known, ["other", "window_start_utc"])
    nearest = Window.partitionBy("site_id", "window_start_utc").orderBy("km", "other")
    found = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= most)
    weight = 1 / F.pow(F.when(F.col("km") > 0, F.col("km")), 2)
    return found.groupBy("site_id", "window_start_utc").agg(
        F.count("*").cast("int").alias("neighbours"), F.min("km").alias("nearest_km"),
        F.coalesce(F.avg(F.when(F.col("km") == 0, F.col("mean"))), F.try_divide(F.sum(weight * F.col("mean")), F.sum(weight))).alias("pm25_estimate_ug_m3"),
    )


def _polluted_runs(hourly: DataFrame, threshold: float) -> DataFrame:
    """Runs of successive hours above a threshold, per site; ``node`` sorts by first hour, then by site."""
    hours = hourly.where(F.col("pm25_mean_ug_m3") > threshold).select("site_id", F.col("window_start_utc").alias("hour"), F.col("pm25_mean_ug_m3").alias("mean"))
    number = (F.unix_seconds("hour") / 3600).cast("long")
    run = number - F.row_number().over(Window.partitionBy("site_id").orderBy("hour"))
    peak = F.min(F.struct((-F.col("mean")).alias("least"), "hour", "site_id"))
    runs = hours.withColumn("run", run).groupBy("site_id", "run").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.count("*").alias("hours"), peak.alias("peak"))
    return runs.withColumn("node", F.concat(F.date_format("first", "yyyyMMddHH"), F.lit(" "), "site_id")).drop("run")


def regional_smog_episodes(hourly: DataFrame, sites: DataFrame, threshold: float = 50.0, radius_km: float = 15.0) -> DataFrame:
    """Group polluted hours of sites at most ``radius_km`` and one hour apart, directly or through others.

    Successive hours of a site belong together anyway, so whole runs are linked.
    """
    runs = kept(_polluted_runs(hourly, threshold), "smog_runs")
    hour = F.expr("interval 1 hour")
    # runs meet on every day that both touch, with an hour's reach
    days = F.explode(F.sequence(F.to_date(F.col("first") - hour), F.to_date(F.col("last") + hour))).alias("day")
    spans = runs.select("site_id", "node", "first", "last", days)
    others = spans.select(*(F.col(c).alias(f"other_{c}") for c in ("node", "first", "last")), F.col("site_id").alias("other"), "day")
    near = spans.join(nearby_sites(sites, radius_km), "site_id").join(others, ["other", "day"])
    near = near.where((F.col("first") <= F.col("other_last") + hour) & (F.col("other_first") <= F.col("last") + hour))
    roots = component_roots(near.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct())
    placed = runs.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    episodes = placed.groupBy("root").agg(
        F.min("first").alias("start_utc"), (F.max("last") + hour).alias("end_utc"), F.countDistinct("site_id").alias("sites"),
        F.sum("hours").alias("site_hours"), F.min("peak").alias("peak"),
    )
    return episodes.select("start_utc", F.expr("substring(root, 12)").alias("first_site_id"), "end_utc", "sites", "site_hours",
                           (-F.col("peak.least")).alias("peak_ug_m3"), F.col("peak.site_id").alias("peak_site_id"))
