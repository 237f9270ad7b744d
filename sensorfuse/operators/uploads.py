"""Upload bookkeeping: which site-months each upload touches, lateness and file reconciliation."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.functions import sqltext as q
from sensorfuse.functions.text import folder_site
from sensorfuse.functions.timefn import parse_utc, utc_month
from sensorfuse.operators import fusion

FEEDS = ("pm", "weather", "image")


def _timed(df: DataFrame, feed: str) -> DataFrame:
    return df.select(
        F.lit(feed).alias("feed"), "upload_id", "source_path", folder_site("source_path").alias("site_id"),
        parse_utc("timestamp_utc").alias("ts"),
    )


def upload_touched_months(feeds: dict[str, DataFrame], uploads: DataFrame) -> DataFrame:
    rows = reduce(DataFrame.unionByName, [_timed(df, f) for f, df in feeds.items()]).where(F.col("ts").isNotNull())
    g = rows.groupBy("upload_id", "site_id", utc_month("ts").alias("month")).agg(
        *[F.count(F.when(F.col("feed") == f, 1)).alias(f"{f}_rows") for f in FEEDS]
    )
    return g.join(uploads.select("upload_id", "landed_at"), "upload_id", "left").select(
        "upload_id", "site_id", "month", "landed_at", "pm_rows", "weather_rows", "image_rows"
    )


def upload_lateness(pm: DataFrame, uploads: DataFrame) -> DataFrame:
    rows = _timed(pm, "pm").where(F.col("ts").isNotNull())
    g = rows.groupBy("upload_id").agg(
        F.min("site_id").alias("site_id"), F.min("ts").alias("first_reading_utc"), F.max("ts").alias("last_reading_utc"),
        F.array_sort(F.collect_set(utc_month("ts"))).alias("months"),
    )
    j = g.join(uploads.select("upload_id", "landed_at"), "upload_id", "left")
    late = F.floor((F.unix_micros("landed_at") - F.unix_micros("last_reading_utc")) / F.lit(60_000_000)).cast("long")
    return j.select("upload_id", "site_id", "first_reading_utc", "last_reading_utc", "landed_at",
                    late.alias("lateness_minutes"), "months")


def upload_file_reconcile(feeds: dict[str, DataFrame], uploads: DataFrame) -> DataFrame:
    rows = reduce(DataFrame.unionByName, [df.select("upload_id", "source_path") for df in feeds.values()])
    seen = rows.groupBy("upload_id").agg(F.count_distinct("source_path").alias("files_seen"), F.count(F.lit(1)).alias("rows_seen"))
    j = uploads.select("upload_id", "status", "file_count").join(seen, "upload_id", "left")
    fs = F.coalesce("files_seen", F.lit(0))
    return j.select(
        "upload_id", "status", "file_count", fs.alias("files_seen"), F.coalesce("rows_seen", F.lit(0)).alias("rows_seen"),
        F.greatest(F.col("file_count") - fs, F.lit(0)).cast("long").alias("missing"),
    )


# ---- DuckDB statements restating the results above ------------------------------------

_TABLES = (("pm", "pm_readings"), ("weather", "weather_readings"), ("image", "image_manifest"))
_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, upload_id, source_path, {q.site('source_path')} AS site_id, {q.ts('timestamp_utc')} AS ts FROM {t}"
    for f, t in _TABLES
)

UPLOAD_TOUCHED_MONTHS_SQL = (
    "SELECT r.upload_id, r.site_id, r.month, u.landed_at, r.pm_rows, r.weather_rows, r.image_rows FROM ("
    "SELECT upload_id, site_id, strftime(ts, '%Y-%m') AS month, "
    + ", ".join(f"count(*) FILTER (WHERE feed = '{f}') AS {f}_rows" for f in FEEDS)
    + f" FROM ({_ROWS_SQL}) WHERE ts IS NOT NULL GROUP BY ALL) r LEFT JOIN uploads u USING (upload_id)"
)

UPLOAD_LATENESS_SQL = (
    "SELECT g.upload_id, g.site_id, g.first_reading_utc, g.last_reading_utc, u.landed_at, "
    "CAST(floor((epoch_us(u.landed_at) - epoch_us(g.last_reading_utc)) / 60000000) AS BIGINT) AS lateness_minutes, g.months "
    "FROM (SELECT upload_id, min(site_id) AS site_id, min(ts) AS first_reading_utc, max(ts) AS last_reading_utc, "
    "list_sort(list_distinct(list(strftime(ts, '%Y-%m')))) AS months FROM ("
    f"SELECT upload_id, {q.site('source_path')} AS site_id, {q.ts('timestamp_utc')} AS ts FROM pm_readings) "
    "WHERE ts IS NOT NULL GROUP BY upload_id) g LEFT JOIN uploads u USING (upload_id)"
)

UPLOAD_FILE_RECONCILE_SQL = (
    "SELECT u.upload_id, u.status, u.file_count, coalesce(s.files_seen, 0) AS files_seen, coalesce(s.rows_seen, 0) AS rows_seen, "
    "CAST(greatest(u.file_count - coalesce(s.files_seen, 0), 0) AS BIGINT) AS missing FROM uploads u LEFT JOIN ("
    "SELECT upload_id, count(DISTINCT source_path) AS files_seen, count(*) AS rows_seen FROM ("
    + " UNION ALL ".join(f"SELECT upload_id, source_path FROM {t}" for _, t in _TABLES)
    + ") GROUP BY upload_id) s USING (upload_id)"
)


# Columns of the hourly table that the change log follows, and their names there.
CHANGE_LOG_VALUES = {
    "pm25_mean_ug_m3": "pm25_mean", "pm10_mean_ug_m3": "pm10_mean", "temperature_mean_c": "temperature_mean",
    "humidity_mean_pct": "humidity_mean", "pressure_mean_hpa": "pressure_mean", "pm_sensor_count": "pm_count",
    "weather_sensor_count": "weather_count", "image_count": "image_count",
}


def upload_change_log(pm: DataFrame, weather: DataFrame, images: DataFrame, uploads: DataFrame) -> DataFrame:
    """For each upload, the fused hours whose values it changed, with values before and after.

    Uploads are ordered by landing time (ties by id, unknown ids last). Each feed is
    reduced to exact partial sums per (site, hour, upload); running sums over the
    uploads that touched an hour give the hour as it stood after each upload, and
    subtracting the upload's own share gives it just before. No table is rebuilt
    per upload, and the ordered pass only sees the few uploads touching each hour.
    A row is listed when the upload creates the hour (its first PM row) or changes
    a mean or a count; record-id shifts of other hours are not changes of value.
    """
    parts = fusion.hourly_parts(pm, weather, images).join(uploads.select("upload_id", "landed_at"), "upload_id", "left")
    upto = Window.partitionBy("site_id", "window_start_utc").orderBy(
        F.col("landed_at").isNull(), "landed_at", "upload_id"
    ).rowsBetween(Window.unboundedPreceding, 0)
    summed = parts.select("*", *(F.sum(c).over(upto).alias(f"{c}_after") for c in fusion.PART_COLUMNS))
    before = fusion.hourly_values(lambda c: F.col(f"{c}_after") - F.col(c))
    after = fusion.hourly_values(lambda c: F.col(f"{c}_after"))
    is_new = F.col("pm_rows_after") == F.col("pm_rows")
    changed = reduce(or_, (~before[c].eqNullSafe(after[c]) for c in CHANGE_LOG_VALUES))
    return summed.where((F.col("pm_rows_after") > 0) & (is_new | changed)).select(
        "upload_id", "landed_at", "site_id", "window_start_utc",
        F.when(is_new, F.lit("new_hour")).otherwise(F.lit("updated")).alias("change"),
        *(F.when(~is_new, before[c]).alias(f"{name}_before") for c, name in CHANGE_LOG_VALUES.items()),
        *(after[c].alias(f"{name}_after") for c, name in CHANGE_LOG_VALUES.items()),
    )
