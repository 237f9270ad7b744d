"""Site and device metadata: registry clean-up, enrichment and sampling coverage.

Registries and site tables are small dimensions that grow slowly. Spark broadcasts them
when their size in bytes allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfuse.functions import sqltext as q
from sensorfuse.functions.text import folder_site, normalise_status
from sensorfuse.functions.timefn import parse_utc, window_start

REGISTRY_COLUMNS = ["site_id", "device_id", "device_type", "model_name", "manufacturer", "communication_interface",
                    "sampling_interval_sec", "status", "notes"]


def clean_device_registry(devices: DataFrame) -> DataFrame:
    """One row per site and device; identical repeats collapse, conflicting rows fail the job."""
    cols = ["device_type", "model_name", "manufacturer", "communication_interface", "sampling_interval_sec",
            "status", "notes"]
    content = F.struct(*[F.col(c) for c in cols])
    g = devices.withColumn("site_id", folder_site("registry_path")).groupBy("site_id", "device_id").agg(
        F.count_distinct(F.hash(content), F.to_json(content)).alias("variants"), F.min(content).alias("r")
    )
    checked = g.withColumn(
        "r",
        F.when(F.col("variants") <= 1, F.col("r")).otherwise(
            F.raise_error(F.concat(F.lit("conflicting registry rows for "), F.col("site_id"), F.lit("/"), F.col("device_id")))
        ),
    )
    return checked.select(
        "site_id", "device_id", *[F.col("r." + c).alias(c) for c in cols]
    ).withColumn("status", normalise_status("status")).select(*REGISTRY_COLUMNS)


def enrich_device(pm: DataFrame, devices: DataFrame) -> DataFrame:
    reg = clean_device_registry(devices).select(
        "site_id", "device_id", "device_type", "model_name", "manufacturer", "sampling_interval_sec", "status"
    )
    rows = pm.select("source_path", "line_no", folder_site("source_path").alias("site_id"), "device_id")
    return rows.join(reg, ["site_id", "device_id"], "left").select(
        "source_path", "line_no", "site_id", "device_id", "device_type", "model_name", "manufacturer",
        "sampling_interval_sec", "status",
    )


def enrich_site(hourly: DataFrame, sites: DataFrame) -> DataFrame:
    s = sites.select("site_id", "site_name", "location_name", "latitude", "longitude", "floor_level",
                     "deployment_environment")
    return hourly.select("site_id", "window_start_utc", "pm25_mean_ug_m3").join(s, "site_id", "left")


def cadence_coverage(pm: DataFrame, weather: DataFrame, devices: DataFrame) -> DataFrame:
    """Per feed, site, device and UTC hour: distinct readings received over those expected."""
    def rows(df: DataFrame, feed: str) -> DataFrame:
        return df.select(
            F.lit(feed).alias("feed"), folder_site("source_path").alias("site_id"), "device_id", "event_id",
            parse_utc("timestamp_utc").alias("ts"),
        ).where(F.col("ts").isNotNull())

    counts = (
        rows(pm, "pm").unionByName(rows(weather, "weather"))
        .groupBy("feed", "site_id", "device_id", window_start("ts", 60).alias("window_start_utc"))
        .agg(F.count_distinct("event_id").alias("received"))
    )
    reg = clean_device_registry(devices).select("site_id", "device_id", F.col("sampling_interval_sec").alias("interval_sec"))
    j = counts.join(reg, ["site_id", "device_id"], "left")
    return j.select(
        "feed", "site_id", "device_id", "window_start_utc", "received", "interval_sec",
        (F.col("received") / (F.lit(3600.0) / F.col("interval_sec"))).alias("coverage"),
    )


# ---- DuckDB statements restating the results above ------------------------------------

CLEAN_DEVICE_REGISTRY_SQL = (
    "SELECT site_id, device_id, device_type, model_name, manufacturer, communication_interface, sampling_interval_sec, "
    f"{q.norm_status('status')} AS status, notes FROM (SELECT DISTINCT {q.site('registry_path')} AS site_id, device_id, "
    "device_type, model_name, manufacturer, communication_interface, sampling_interval_sec, status, notes FROM devices)"
)

ENRICH_DEVICE_SQL = (
    f"SELECT p.source_path, p.line_no, {q.site('p.source_path')} AS site_id, p.device_id, r.device_type, r.model_name, "
    f"r.manufacturer, r.sampling_interval_sec, r.status FROM pm_readings p LEFT JOIN ({CLEAN_DEVICE_REGISTRY_SQL}) r "
    f"ON r.site_id = {q.site('p.source_path')} AND r.device_id = p.device_id"
)

CADENCE_COVERAGE_SQL = (
    "SELECT c.feed, c.site_id, c.device_id, c.ws AS window_start_utc, c.received, r.sampling_interval_sec AS interval_sec, "
    "c.received / (3600.0 / r.sampling_interval_sec) AS coverage FROM (SELECT feed, site_id, device_id, ws, "
    "count(DISTINCT event_id) AS received FROM ("
    + " UNION ALL ".join(
        f"SELECT '{f}' AS feed, {q.site('source_path')} AS site_id, device_id, event_id, "
        f"{q.bucket(q.ts('timestamp_utc'), 60)} AS ws FROM {t} WHERE {q.ts('timestamp_utc')} IS NOT NULL"
        for f, t in (("pm", "pm_readings"), ("weather", "weather_readings"))
    )
    + f") GROUP BY ALL) c LEFT JOIN ({CLEAN_DEVICE_REGISTRY_SQL}) r USING (site_id, device_id)"
)


def enrich_site_sql(hourly_sql: str) -> str:
    return (
        f"SELECT h.site_id, h.window_start_utc, h.pm25_mean_ug_m3, s.site_name, s.location_name, s.latitude, s.longitude, "
        f"s.floor_level, s.deployment_environment FROM ({hourly_sql}) h LEFT JOIN sites s USING (site_id)"
    )
