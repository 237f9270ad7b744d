"""Fusion of the PM, weather and image feeds on UTC windows.

PM drives the output: one row per site and window that holds a PM reading. Each side
feed is reduced to at most one row per (site_id, window_start_utc) before it meets
PM, so the left joins never multiply rows. Raw rows are shuffled only once, on the
fine (site, window) key after map-side partial aggregation; the only other exchange
numbers windows within each site-month, on already aggregated rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.functions import sqltext as q
from sensorfuse.functions.stats import mean3, micros, nan_to_null, rounded_ratio
from sensorfuse.functions.timefn import plus_minutes, utc_month, window_start

KEY = ["site_id", "window_start_utc"]

HOURLY_COLUMNS = [
    "record_id", "site_id", "window_start_utc", "window_end_utc", "anchor_timestamp_utc", "image_count",
    "pm25_mean_ug_m3", "pm10_mean_ug_m3", "temperature_mean_c", "humidity_mean_pct", "pressure_mean_hpa",
    "pm_sensor_count", "weather_sensor_count", "image_available",
]
FIVE_MIN_COLUMNS = [
    "record_id", "site_id", "window_start_utc", "window_end_utc", "anchor_timestamp_utc", "image_id",
    "relative_path", "pm25_mean_ug_m3", "pm10_mean_ug_m3", "temperature_c", "humidity_pct", "pressure_hpa",
    "pm_sensor_count", "image_available",
]


def _bucketed(df: DataFrame, width: int) -> DataFrame:
    return df.where(F.col("timestamp_utc").isNotNull()).withColumn(
        "window_start_utc", window_start("timestamp_utc", width)
    )


def pm_means(pm: DataFrame, width: int) -> DataFrame:
    """Per site and window: exact PM means and the count of non-null event ids."""
    return _bucketed(pm, width).groupBy(*KEY).agg(
        mean3("pm25_ug_m3").alias("pm25_mean_ug_m3"),
        mean3("pm10_ug_m3").alias("pm10_mean_ug_m3"),
        F.count("event_id").alias("pm_sensor_count"),
    )


def weather_means(weather: DataFrame, width: int) -> DataFrame:
    """Per site and window: exact weather means and the count of non-null event ids."""
    return _bucketed(weather, width).groupBy(*KEY).agg(
        mean3("temperature_c").alias("temperature_mean_c"),
        mean3("humidity_pct").alias("humidity_mean_pct"),
        mean3("pressure_hpa").alias("pressure_mean_hpa"),
        F.count("event_id").alias("weather_sensor_count"),
    )


def image_counts(images: DataFrame, width: int) -> DataFrame:
    return _bucketed(images, width).groupBy(*KEY).agg(F.count("image_id").alias("image_count"))


def first_weather_in_file(weather: DataFrame, width: int) -> DataFrame:
    """Per site and window, the weather row that comes first in file order (path, line)."""
    picked = _bucketed(weather, width).groupBy(*KEY).agg(
        F.min(
            F.struct(
                "source_path", "line_no",
                nan_to_null("temperature_c").alias("temperature_c"),
                nan_to_null("humidity_pct").alias("humidity_pct"),
                nan_to_null("pressure_hpa").alias("pressure_hpa"),
            )
        ).alias("w")
    )
    return picked.select(*KEY, "w.temperature_c", "w.humidity_pct", "w.pressure_hpa")


def earliest_image(images: DataFrame, width: int) -> DataFrame:
    """Per site and window, the earliest manifest row, ties broken by file order."""
    picked = _bucketed(images, width).groupBy(*KEY).agg(
        F.min(F.struct("timestamp_utc", "source_path", "line_no", "image_id", "relative_path")).alias("i")
    )
    return picked.select(*KEY, "i.image_id", "i.relative_path", F.lit(True).alias("image_available"))


def _number(df: DataFrame, prefix: str, *versions: str) -> DataFrame:
    """record_id: prefix_YYYY-MM_NNNNNN, ranking windows by start within site and UTC month (and version)."""
    month = utc_month("window_start_utc")
    w = Window.partitionBy(*versions, "site_id", "month").orderBy("window_start_utc")
    return (
        df.withColumn("month", month)
        .withColumn("record_id", F.format_string(prefix + "_%s_%06d", F.col("month"), F.row_number().over(w)))
        .drop("month")
    )


def fuse_width(pm: DataFrame, weather: DataFrame, images: DataFrame, width: int) -> DataFrame:
    """Hourly-style fusion at any width dividing a day, without record ids."""
    out = (
        pm_means(pm, width)
        .join(weather_means(weather, width), KEY, "left")
        .join(image_counts(images, width), KEY, "left")
        .withColumn("image_count", F.coalesce("image_count", F.lit(0)).cast("long"))
        .withColumn("image_available", F.col("image_count") > 0)
        .withColumn("window_end_utc", plus_minutes("window_start_utc", width))
        .withColumn("anchor_timestamp_utc", F.col("window_end_utc"))
    )
    return out.select(*[c for c in HOURLY_COLUMNS if c != "record_id"])


def fused_hourly(pm: DataFrame, weather: DataFrame, images: DataFrame) -> DataFrame:
    """The hourly fused table: means, counts and image count per site and UTC hour."""
    return _number(fuse_width(pm, weather, images, 60), "fh").select(*HOURLY_COLUMNS)


# Hourly means and the readings they are taken of, per feed.
_PM_MEANS = {"pm25_mean_ug_m3": "pm25_ug_m3", "pm10_mean_ug_m3": "pm10_ug_m3"}
_WEATHER_MEANS = {
    "temperature_mean_c": "temperature_c", "humidity_mean_pct": "humidity_pct", "pressure_mean_hpa": "pressure_hpa",
}
_MEANS = _PM_MEANS | _WEATHER_MEANS
_COUNTS = ["pm_rows", "pm_ids", "weather_rows", "weather_ids", "image_ids"]
# Whole numbers that add up over uploads: a total and a count per reading, and counts of rows and ids.
PART_COLUMNS = [f"{v}_{kind}" for v in _MEANS.values() for kind in ("total", "n")] + _COUNTS


def hourly_parts(pm: DataFrame, weather: DataFrame, images: DataFrame) -> DataFrame:
    """What each upload adds to each site and UTC hour: ``PART_COLUMNS`` per (site, hour, ``upload_id``)."""
    key = [*KEY, "upload_id"]
    one = F.lit(1)
    rows = [
        _bucketed(pm, 60).select(*key, *_PM_MEANS.values(), one.alias("pm_rows"), F.col("event_id").alias("pm_ids")),
        _bucketed(weather, 60).select(
            *key, *_WEATHER_MEANS.values(), one.alias("weather_rows"), F.col("event_id").alias("weather_ids")
        ),
        _bucketed(images, 60).select(*key, F.col("image_id").alias("image_ids")),
    ]
    together = rows[0].unionByName(rows[1], allowMissingColumns=True).unionByName(rows[2], allowMissingColumns=True)
    sums = [
        part for v in _MEANS.values()
        for part in (F.coalesce(F.sum(micros(v)), F.lit(0)).alias(f"{v}_total"), F.count(micros(v)).alias(f"{v}_n"))
    ]
    return together.groupBy(*key).agg(*sums, *(F.count(c).alias(c) for c in _COUNTS))


def hourly_values(part: Callable[[str], Column]) -> dict[str, Column]:
    """The means and counts of an hour, from its summed ``PART_COLUMNS``."""
    values = {mean: rounded_ratio(part(f"{v}_total"), part(f"{v}_n")) for mean, v in _MEANS.items()}
    return values | {
        "pm_sensor_count": part("pm_ids"),
        "weather_sensor_count": F.when(part("weather_rows") > 0, part("weather_ids")),
        "image_count": part("image_ids"),
    }


def fused_hourly_versions(parts: DataFrame, first: int) -> DataFrame:
    """The hourly fused table as each upload from position ``first`` on leaves it, in the site-months it touches.

    ``parts`` holds the parts of all uploads with their ``position`` in landing order and their ``month``.
    An hour's values are running totals over the uploads, so the work grows with the rows returned.
    """
    touched = parts.where(F.col("position") >= first).select("position", "site_id", "month").distinct()
    here = touched.select(F.col("site_id").alias("site"), F.col("month").alias("of"), F.col("position").alias("step"))
    same_month = F.col("site_id").eqNullSafe(F.col("site")) & F.col("month").eqNullSafe(F.col("of"))
    known = parts.join(here.select("site", "of").distinct(), same_month, "left_semi")
    # an upload also carries forward the hours of its site-months that it does not add to
    hours = known.groupBy(*KEY, "month").agg(F.min("position").alias("since"))
    carried = hours.join(here, same_month & (F.col("since") <= F.col("step"))).select(F.col("step").alias("position"), *KEY)
    each = known.select("position", *KEY, *PART_COLUMNS).unionByName(carried, allowMissingColumns=True)
    each = each.groupBy("position", *KEY).agg(*(F.sum(c).alias(c) for c in PART_COLUMNS))
    so_far = Window.partitionBy(*KEY).orderBy("position")
    totals = each.select("position", *KEY, *(F.sum(c).over(so_far).alias(c) for c in PART_COLUMNS))
    totals = totals.where((F.col("position") >= first) & (F.col("pm_rows") > 0))
    end = plus_minutes("window_start_utc", 60)
    out = totals.select(
        "position", *KEY, end.alias("window_end_utc"), end.alias("anchor_timestamp_utc"),
        (F.col("image_ids") > 0).alias("image_available"), *(value.alias(name) for name, value in hourly_values(F.col).items()),
    )
    return _number(out, "fh", "position").select("position", *HOURLY_COLUMNS)


def fused_5min(pm: DataFrame, weather: DataFrame, images: DataFrame) -> DataFrame:
    """The 5-minute fused table: PM means, the first weather row and the earliest image."""
    out = (
        pm_means(pm, 5)
        .join(first_weather_in_file(weather, 5), KEY, "left")
        .join(earliest_image(images, 5), KEY, "left")
        .withColumn("image_available", F.coalesce("image_available", F.lit(False)))
        .withColumn("window_end_utc", plus_minutes("window_start_utc", 5))
        .withColumn("anchor_timestamp_utc", F.col("window_end_utc"))
    )
    return _number(out, "f5").select(*FIVE_MIN_COLUMNS)


def _sql_feed(table: str, where: str = "true") -> str:
    return f"SELECT *, {q.site('source_path')} AS site, {q.ts('timestamp_utc')} AS t FROM {table} WHERE {where}"


def _sql_hourly_body(width: int, pm_where: str = "true", wx_where: str = "true", im_where: str = "true") -> str:
    ws = q.bucket("t", width)
    return f"""
WITH pm AS ({_sql_feed('pm_readings', pm_where)}), wx AS ({_sql_feed('weather_readings', wx_where)}),
im AS ({_sql_feed('image_manifest', im_where)}),
p AS (SELECT site, {ws} AS ws, {q.mean3('pm25_ug_m3')} AS pm25, {q.mean3('pm10_ug_m3')} AS pm10,
      count(event_id) AS pmc FROM pm WHERE t IS NOT NULL GROUP BY ALL),
w AS (SELECT site, {ws} AS ws, {q.mean3('temperature_c')} AS tc, {q.mean3('humidity_pct')} AS hu,
      {q.mean3('pressure_hpa')} AS pr, count(event_id) AS wc FROM wx WHERE t IS NOT NULL GROUP BY ALL),
i AS (SELECT site, {ws} AS ws, count(image_id) AS ic FROM im WHERE t IS NOT NULL GROUP BY ALL)
SELECT p.site AS site_id, p.ws AS window_start_utc, p.ws + INTERVAL {width} MINUTE AS window_end_utc,
  p.ws + INTERVAL {width} MINUTE AS anchor_timestamp_utc, CAST(coalesce(i.ic, 0) AS BIGINT) AS image_count,
  pm25 AS pm25_mean_ug_m3, pm10 AS pm10_mean_ug_m3, tc AS temperature_mean_c, hu AS humidity_mean_pct,
  pr AS pressure_mean_hpa, pmc AS pm_sensor_count, wc AS weather_sensor_count, coalesce(i.ic, 0) > 0 AS image_available
FROM p LEFT JOIN w USING (site, ws) LEFT JOIN i USING (site, ws)"""


def _sql_record_id(prefix: str) -> str:
    return (
        f"'{prefix}_' || strftime(window_start_utc, '%Y-%m') || '_' || lpad(CAST(row_number() OVER "
        f"(PARTITION BY site_id, strftime(window_start_utc, '%Y-%m') ORDER BY window_start_utc) AS VARCHAR), 6, '0')"
    )


def fused_hourly_sql(pm_where: str = "true", wx_where: str = "true", im_where: str = "true") -> str:
    """The hourly fused table in DuckDB SQL, over feed rows meeting the given conditions."""
    body = _sql_hourly_body(60, pm_where, wx_where, im_where)
    return f"SELECT {_sql_record_id('fh')} AS record_id, * FROM ({body}) x"


# Hourly fused table restated in DuckDB SQL.
FUSED_HOURLY_SQL = fused_hourly_sql()

# Hourly fused table over rows with a good status in every feed.
FUSED_HOURLY_VALID_SQL = fused_hourly_sql(
    q.good("sensor_status"), q.good("sensor_status"), q.good("capture_status")
)

# Instant at which the as-of view of the hourly table is taken by default.
DEFAULT_AS_OF = "2026-06-01 00:00:00"

_LANDED = f"upload_id IN (SELECT upload_id FROM uploads WHERE landed_at <= TIMESTAMP '{DEFAULT_AS_OF}')"
# Hourly fused table from the uploads that had landed by the default instant.
FUSED_HOURLY_AS_OF_SQL = fused_hourly_sql(_LANDED, _LANDED, _LANDED)

# Fusion at a 15-minute width (the default of the width-parameterised job).
FUSE_SITES_WIDTH_SQL = f"SELECT * FROM ({_sql_hourly_body(15)}) x"

# Five-minute fused table restated in DuckDB SQL.
FUSED_5MIN_SQL = f"""
WITH pm AS ({_sql_feed('pm_readings')}), wx AS ({_sql_feed('weather_readings')}),
im AS ({_sql_feed('image_manifest')}),
p AS (SELECT site, {q.bucket('t', 5)} AS ws, {q.mean3('pm25_ug_m3')} AS pm25, {q.mean3('pm10_ug_m3')} AS pm10,
      count(event_id) AS pmc FROM pm WHERE t IS NOT NULL GROUP BY ALL),
w AS (SELECT site, ws, CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
      CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS humidity_pct,
      CASE WHEN isnan(pressure_hpa) THEN NULL ELSE pressure_hpa END AS pressure_hpa
      FROM (SELECT *, {q.bucket('t', 5)} AS ws, row_number() OVER (PARTITION BY site, {q.bucket('t', 5)}
            ORDER BY source_path, line_no) AS rn FROM wx WHERE t IS NOT NULL) WHERE rn = 1),
i AS (SELECT site, ws, image_id, relative_path
      FROM (SELECT *, {q.bucket('t', 5)} AS ws, row_number() OVER (PARTITION BY site, {q.bucket('t', 5)}
            ORDER BY t, source_path, line_no) AS rn FROM im WHERE t IS NOT NULL) WHERE rn = 1),
j AS (SELECT p.site AS site_id, p.ws AS window_start_utc, p.ws + INTERVAL 5 MINUTE AS window_end_utc,
  p.ws + INTERVAL 5 MINUTE AS anchor_timestamp_utc, i.image_id, i.relative_path, pm25 AS pm25_mean_ug_m3,
  pm10 AS pm10_mean_ug_m3, w.temperature_c, w.humidity_pct, w.pressure_hpa, pmc AS pm_sensor_count,
  i.site IS NOT NULL AS image_available
  FROM p LEFT JOIN w USING (site, ws) LEFT JOIN i USING (site, ws))
SELECT {_sql_record_id('f5')} AS record_id, * FROM j"""


def landed_by(feed: DataFrame, uploads: DataFrame, instant: str) -> DataFrame:
    """Rows of a feed whose upload had landed at or before ``instant`` (UTC)."""
    landed = uploads.where(F.col("landed_at") <= F.lit(instant).cast("timestamp")).select("upload_id")
    return feed.join(landed, "upload_id", "left_semi")


def good_rows(feed: DataFrame, status_col: str) -> DataFrame:
    from sensorfuse.functions.text import is_good_status

    return feed.where(is_good_status(status_col))
