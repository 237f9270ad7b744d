"""Ready-to-run jobs over a folder of network tables.

Each function takes a SparkSession and the folder holding the tables
(``pm_readings``, ``weather_readings``, ``image_manifest``, ``image_files``,
``capture_logs``, ``uploads``, ``sites``, ``devices``; one Parquet dataset each),
runs one job with its default parameters and returns the result DataFrame. Jobs
that write (refreshes, landing, streaming) put their output under the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfuse.operators import analytics, changes, forecast, fusion, images, logs, neighbours, outages, quality, registry, series, templates, uploads
from sensorfuse.plans import landing, refresh
from sensorfuse.session import prepare, work_dir
from sensorfuse.sources import feed_files, schemas
from sensorfuse.sources.tables import near_month, read_table, typed_feed


def feeds(spark: SparkSession, root: str, strict: bool = True, month: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw feeds, typed: folder site, parsed UTC time, NaN as null; only rows near ``month``, if given."""
    prepare(spark)
    values = {"pm_readings": schemas.PM_VALUES, "weather_readings": schemas.WEATHER_VALUES, "image_manifest": ()}
    raw = {name: read_table(spark, root, name) for name in values}
    pm, wx, im = (typed_feed(near_month(df, month) if month else df, values[name], strict) for name, df in raw.items())
    return pm, wx, im


def fused_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly fused table: PM and weather means and image count per site and UTC hour."""
    return fusion.fused_hourly(*feeds(spark, root))


def fused_5min(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute fused table: PM means, first weather reading and earliest image."""
    return fusion.fused_5min(*feeds(spark, root))


def fuse_sites_width(spark: SparkSession, root: str, width_minutes: int = 15) -> DataFrame:
    """Hourly-style fusion at a width dividing a day, for all sites in one job."""
    return fusion.fuse_width(*feeds(spark, root), width_minutes)


# ---- feed scans, validation and quality reports ------------------------------------------



def raw_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    prepare(spark)
    return {
        "pm": read_table(spark, root, "pm_readings"),
        "weather": read_table(spark, root, "weather_readings"),
        "image": read_table(spark, root, "image_manifest"),
    }


def scan_pm_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw PM lines as typed rows with folder site and file position; bad time text fails."""
    return quality.scan_feed(raw_feeds(spark, root)["pm"], "pm")


def scan_weather_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw weather lines as typed rows with folder site and file position."""
    return quality.scan_feed(raw_feeds(spark, root)["weather"], "weather")


def scan_image_manifest_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw manifest lines as typed rows with folder site and file position."""
    return quality.scan_feed(raw_feeds(spark, root)["image"], "image")


def _validated(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Validate a feed, write the clean and quarantine tables, and return both read back."""
    out = work_dir(spark, f"validate_{feed}")
    quality.split_validated(quality.validate_rows(raw_feeds(spark, root)[feed], feed), f"{out}/clean", f"{out}/quarantine")
    clean = spark.read.parquet(f"{out}/clean")
    return clean.unionByName(spark.read.schema(clean.schema).parquet(f"{out}/quarantine"))


def validate_pm_rows(spark: SparkSession, root: str) -> DataFrame:
    """PM rows split into accepted rows and a quarantine with each row's first failing reason."""
    return _validated(spark, root, "pm")


def validate_weather_rows(spark: SparkSession, root: str) -> DataFrame:
    """Weather rows split into accepted rows and a quarantine with reasons."""
    return _validated(spark, root, "weather")


def validate_manifest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows split into accepted rows and a quarantine with reasons."""
    return _validated(spark, root, "image")


def timestamp_form_audit(spark: SparkSession, root: str) -> DataFrame:
    """Time text forms per feed and site, to check parsing rules before fusion."""
    return quality.timestamp_form_audit(raw_feeds(spark, root))


def site_id_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose in-row site disagrees with their folder, per feed and written value."""
    return quality.site_id_mismatch_report(raw_feeds(spark, root))


def status_summary_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rows per feed, site, local day and normalised status."""
    return quality.status_summary_daily(raw_feeds(spark, root))


def pm_value_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per site and UTC day, PM rows with null, NaN, negative or saturated values."""
    return quality.pm_value_anomalies(raw_feeds(spark, root)["pm"])


def duplicate_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Event ids repeated within a site and feed, and whether the copies agree."""
    f = raw_feeds(spark, root)
    return quality.duplicate_event_ids({"pm": f["pm"], "weather": f["weather"]})


def weather_double_reads(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute marks with more than one weather reading, and their temperature spread."""
    return quality.weather_double_reads(raw_feeds(spark, root)["weather"])


def late_written_lines(spark: SparkSession, root: str) -> DataFrame:
    """PM lines written after a line with a later reading time in the same file."""
    return quality.late_written_lines(raw_feeds(spark, root)["pm"])


def approx_distinct_events_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per site and UTC day, rows and an estimate of distinct PM event ids."""
    return quality.approx_distinct_events_daily(raw_feeds(spark, root)["pm"])


def filter_valid_readings(spark: SparkSession, root: str) -> DataFrame:
    """Opt-in clean PM view: good status only, typed and stamped with the folder site."""
    return quality.filter_valid_readings(raw_feeds(spark, root)["pm"])


def dedupe_retried_readings(spark: SparkSession, root: str) -> DataFrame:
    """PM rows without the copies that retried uploads repeated."""
    return quality.dedupe_retried_readings(raw_feeds(spark, root)["pm"], read_table(spark, root, "uploads"))


# ---- reading statistics and analyses of the fused tables -----------------------------------


def daily_site_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per site and local day: mean, min, max and count of usable PM2.5 and PM10."""
    return analytics.daily_site_summary(raw_feeds(spark, root)["pm"])


def daily_pm25_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per site and local day: exact nearest-rank median and 95th percentile of usable PM2.5."""
    return analytics.daily_pm25_quantiles(raw_feeds(spark, root)["pm"])


def daily_pm25_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per site and local day: approximate 50th, 90th and 99th percentiles of usable PM2.5."""
    return analytics.daily_pm25_quantiles_approx(raw_feeds(spark, root)["pm"])


def diurnal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per site and local hour of day: mean usable PM2.5 and PM10 over the whole period."""
    return analytics.diurnal_profile(raw_feeds(spark, root)["pm"])


def monthly_site_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Sites ranked within each UTC month by mean usable PM2.5, worst first."""
    return analytics.monthly_site_ranking(raw_feeds(spark, root)["pm"])


def site_month_inventory(spark: SparkSession, root: str) -> DataFrame:
    """UTC months per site holding PM rows: the months a fusion run writes."""
    return analytics.site_month_inventory(raw_feeds(spark, root)["pm"])


def weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly weather means per site for every hour with a weather reading."""
    return analytics.weather_hourly(raw_feeds(spark, root)["weather"])


def robust_hourly_pm25(spark: SparkSession, root: str) -> DataFrame:
    """Hourly PM2.5 mean per site after iterative three-sigma clipping."""
    return analytics.robust_hourly_pm25(raw_feeds(spark, root)["pm"])


def rolling_24h_pm25(spark: SparkSession, root: str) -> DataFrame:
    """For each fused hour, the mean of hourly PM2.5 means over the 24 hours ending with it."""
    return analytics.rolling_24h_pm25(fused_hourly(spark, root))


def exceedance_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per site and local day, fused hours whose PM2.5 mean is above the threshold."""
    return analytics.exceedance_hours(fused_hourly(spark, root), analytics.DEFAULT_PM25_THRESHOLD)


def exceedance_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive fused hours above the PM2.5 threshold."""
    return analytics.exceedance_streaks(fused_hourly(spark, root), analytics.DEFAULT_PM25_THRESHOLD)


def top_polluted_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per site and local day, the three fused hours with the highest PM2.5 mean."""
    return analytics.top_polluted_hours(fused_hourly(spark, root), 3)


def pm_humidity_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per site, Pearson correlation of hourly PM2.5 and humidity means."""
    return analytics.pm_humidity_correlation(fused_hourly(spark, root))


def pm_weather_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per site, least-squares fit of hourly PM2.5 on humidity and temperature."""
    return analytics.pm_weather_regression(fused_hourly(spark, root))


def site_comparison_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per UTC hour with one PM2.5 mean column per site of the sites table."""
    prepare(spark)
    sites = sorted(r[0] for r in read_table(spark, root, "sites").select("site_id").distinct().collect())
    return analytics.site_comparison_pivot(fused_hourly(spark, root), sites)


# ---- fused-table variants, metadata, images, logs, uploads and series ---------------------


def fused_hourly_valid(spark: SparkSession, root: str) -> DataFrame:
    """Hourly fused table built only from rows with good status in all three feeds."""
    pm, wx, im = feeds(spark, root)
    return fusion.fused_hourly(
        fusion.good_rows(pm, "sensor_status"), fusion.good_rows(wx, "sensor_status"), fusion.good_rows(im, "capture_status")
    )


def fused_hourly_as_of(spark: SparkSession, root: str, instant: str = fusion.DEFAULT_AS_OF) -> DataFrame:
    """The hourly fused table as it stood at ``instant``, from the uploads landed by then."""
    pm, wx, im = feeds(spark, root)
    up = read_table(spark, root, "uploads")
    return fusion.fused_hourly(*(fusion.landed_by(f, up, instant) for f in (pm, wx, im)))


def enrich_site(spark: SparkSession, root: str) -> DataFrame:
    """Hourly fused rows with their site's name, place, coordinates and environment."""
    return registry.enrich_site(fused_hourly(spark, root), read_table(spark, root, "sites"))


def enrich_device(spark: SparkSession, root: str) -> DataFrame:
    """Each PM reading with the registry details of its site and device."""
    return registry.enrich_device(raw_feeds(spark, root)["pm"], read_table(spark, root, "devices"))


def clean_device_registry(spark: SparkSession, root: str) -> DataFrame:
    """One clean registry row per site and device, status normalised."""
    prepare(spark)
    return registry.clean_device_registry(read_table(spark, root, "devices"))


def cadence_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, site, device and UTC hour, the share of expected readings that arrived."""
    f = raw_feeds(spark, root)
    return registry.cadence_coverage(f["pm"], f["weather"], read_table(spark, root, "devices"))


def resolve_image_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each manifest row's stored path normalised under the image store root."""
    return images.resolve_image_paths(raw_feeds(spark, root)["image"])


def link_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows matched to stored files: existence, size and modification time."""
    return images.link_image_files(raw_feeds(spark, root)["image"], read_table(spark, root, "image_files"))


def orphan_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored image files that no manifest row refers to."""
    return images.orphan_image_files(raw_feeds(spark, root)["image"], read_table(spark, root, "image_files"))


def image_inventory_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per site and local day: captures, good captures, captures with a file, empty files."""
    return images.image_inventory_daily(raw_feeds(spark, root)["image"], read_table(spark, root, "image_files"))


def flag_daytime(spark: SparkSession, root: str) -> DataFrame:
    """Every manifest row with local time, date, hour and a daytime flag."""
    return images.flag_daytime(raw_feeds(spark, root)["image"])


def night_captures(spark: SparkSession, root: str) -> DataFrame:
    """Good captures taken outside local daytime, per site and local day."""
    return images.night_captures(raw_feeds(spark, root)["image"])


def daytime_image_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Daytime hours with PM data but no good image, per site and local day."""
    f = raw_feeds(spark, root)
    return images.daytime_image_gaps(f["pm"], f["image"])


def parse_capture_logs(spark: SparkSession, root: str) -> DataFrame:
    """Capture log lines parsed into site, device, feed, UTC time, level, message and fields."""
    prepare(spark)
    return logs.parse_capture_logs(read_table(spark, root, "capture_logs")).drop("local_text")


def log_level_summary(spark: SparkSession, root: str) -> DataFrame:
    """Capture log lines by site, feed, local day and level."""
    prepare(spark)
    return logs.log_level_summary(read_table(spark, root, "capture_logs"))


def capture_service_restarts(spark: SparkSession, root: str) -> DataFrame:
    """Per log and local day: service starts and failed reads."""
    prepare(spark)
    return logs.capture_service_restarts(read_table(spark, root, "capture_logs"))


def reconcile_logs_with_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per site, feed and local day: successful reads logged against good raw rows."""
    f = raw_feeds(spark, root)
    return logs.reconcile_logs_with_readings(read_table(spark, root, "capture_logs"), f["pm"], f["weather"])


def log_saved_images_unlisted(spark: SparkSession, root: str) -> DataFrame:
    """Images the logs say were saved but no manifest row refers to."""
    f = raw_feeds(spark, root)
    return logs.log_saved_images_unlisted(read_table(spark, root, "capture_logs"), f["image"])


def upload_touched_months(spark: SparkSession, root: str) -> DataFrame:
    """For each upload, the site-months its readings touch."""
    return uploads.upload_touched_months(raw_feeds(spark, root), read_table(spark, root, "uploads"))


def upload_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: how late it landed after its PM readings, and the months it touches."""
    return uploads.upload_lateness(raw_feeds(spark, root)["pm"], read_table(spark, root, "uploads"))


def upload_file_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: declared file count against raw files present in the feeds."""
    return uploads.upload_file_reconcile(raw_feeds(spark, root), read_table(spark, root, "uploads"))


def device_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per PM device, split at silences longer than five minutes."""
    return series.device_sessions(raw_feeds(spark, root)["pm"])


def site_outages(spark: SparkSession, root: str) -> DataFrame:
    """Periods over fifteen minutes in which a site received no PM reading."""
    return series.site_outages(raw_feeds(spark, root)["pm"])


def weather_gap_fill_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Each site's complete hourly weather series with short gaps interpolated."""
    return series.weather_gap_fill_hourly(weather_hourly(spark, root))


def daily_air_quality_index(spark: SparkSession, root: str) -> DataFrame:
    """Per site and local day, the air quality index with its category and leading pollutant."""
    prepare(spark)
    return analytics.daily_air_quality_index(read_table(spark, root, "pm_readings"))


def sensor_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per site, PM sensor and local day, its offset from the sensors beside it."""
    prepare(spark)
    return analytics.sensor_drift_report(read_table(spark, root, "colocated_pm_readings"))


def find_broken_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Per raw feed file, the lines that would abort a strict read, and the first of them."""
    return feed_files.broken_files(read_table(spark, root, "unchecked_feed_files"))


def fill_5min_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each site's complete five-minute PM series with short gaps interpolated."""
    return series.fill_5min_gaps(fused_5min(spark, root))


def pm_weather_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each PM reading with its site's latest weather reading within ten minutes before it."""
    f = raw_feeds(spark, root)
    return series.pm_weather_asof(f["pm"], f["weather"])


# ---- writing jobs: sinks, refreshes, landing and incremental upkeep -----------------------
# ``out`` is the folder to write to; by default a new one under ``spark.checkpoint.dir``.
# Give the same folder again to refresh its tables, or to resume where a run stopped.

# Month rebuilt by the month refresh unless one is given.
DEFAULT_REFRESH_MONTH = "2026-05"


def fuse_all(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write both fused grains as CSV and Parquet by site and month; rows written per partition."""
    out = out or work_dir(spark, "fused")
    return refresh.fuse_all(spark, *feeds(spark, root), out)


def refresh_month(spark: SparkSession, root: str, month: str = DEFAULT_REFRESH_MONTH, out: str | None = None) -> DataFrame:
    """Rebuild both grains for one UTC month and replace only that month's partitions."""
    out = out or work_dir(spark, "fused")
    return refresh.refresh_month(*feeds(spark, root, month=month), month, out)


def refresh_site(spark: SparkSession, root: str, site: str | None = None, out: str | None = None) -> DataFrame:
    """Rebuild both grains for one site (by default the first in the sites table)."""
    prepare(spark)
    if site is None:
        site = read_table(spark, root, "sites").agg(F.min("site_id")).first()[0]
    out = out or work_dir(spark, "fused")
    return refresh.refresh_site(*feeds(spark, root), site, out)


def land_uploads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land every upload's raw rows once, in landing order; rows landed per upload and feed."""
    return landing.land_uploads(spark, raw_feeds(spark, root), read_table(spark, root, "uploads"), out or work_dir(spark, "landing"))


def refresh_incremental(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land uploads one by one, rebuilding only touched hourly site-months; the final table."""
    return landing.refresh_incremental(
        spark, raw_feeds(spark, root), read_table(spark, root, "uploads"), out or work_dir(spark, "incremental")
    )


def upload_change_log(spark: SparkSession, root: str) -> DataFrame:
    """For each upload, the fused hours whose values it changed, before and after."""
    return uploads.upload_change_log(*feeds(spark, root, strict=False), read_table(spark, root, "uploads"))


# ---- forecasts, estimates and explanations ----------------------------------------------------

DEFAULT_FORECAST_START = "2026-06-01 00:00:00"


def forecast_next_hour_pm25(spark: SparkSession, root: str, since: str = DEFAULT_FORECAST_START) -> DataFrame:
    """Each site's PM2.5 mean one hour ahead, learnt from the hours before ``since``."""
    return forecast.forecast_next_hour_pm25(fused_hourly(spark, root), since)


def sensor_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Spells of steady offset per PM sensor, which date knocks, cleanings and swaps."""
    return changes.sensor_change_points(sensor_drift_report(spark, root))


def log_message_templates(spark: SparkSession, root: str) -> DataFrame:
    """The kinds of message in the capture logs, with variable parts masked."""
    return templates.log_message_templates(parse_capture_logs(spark, root))


def estimate_missing_hours(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 means of hours that a site missed, estimated from the nearest sites that measured."""
    return neighbours.estimate_missing_hours(fused_hourly(spark, root), read_table(spark, root, "sites"))


def regional_smog_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of polluted hours that spread over nearby sites."""
    return neighbours.regional_smog_episodes(fused_hourly(spark, root), read_table(spark, root, "sites"))


def explain_site_outages(spark: SparkSession, root: str) -> DataFrame:
    """Each site outage with the log errors and restarts around it, and the sites that fell silent with it."""
    return outages.explain_site_outages(site_outages(spark, root), parse_capture_logs(spark, root))


def image_air_labels(spark: SparkSession, root: str) -> DataFrame:
    """Particulate level and humidity around the moment each stored picture was taken."""
    f = raw_feeds(spark, root)
    return images.image_air_labels(f["image"], read_table(spark, root, "image_files"), f["pm"], f["weather"])


def limit_compliance_report(spark: SparkSession, root: str) -> DataFrame:
    """Days over the PM2.5 limit per partner site and local month."""
    prepare(spark)
    return analytics.limit_compliance_report(read_table(spark, root, "partner_pm_readings"), read_table(spark, root, "partner_sites"))


def salvage_damaged_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every complete reading of unchecked raw feed files; the rest of their text goes to a quarantine table."""
    prepare(spark)
    out = out or work_dir(spark, "salvage")
    return feed_files.salvage_files(read_table(spark, root, "unchecked_feed_files"), f"{out}/readings", f"{out}/quarantine")
