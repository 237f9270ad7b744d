"""Each job against its DuckDB restatement, on the smallest tables and on the odd-rows copy.

The odd copy carries nulls, repeated rows and repeated keys, so every job is also
checked on the dirt it must tolerate.
"""

from __future__ import annotations

import os

import pytest

from sensorfuse import catalog
from sensorfuse.operators import analytics, fusion, images, logs, quality, registry, series, uploads
from tests.helpers import duck, rows, spark_rows

STATEMENTS = {
    "fused_hourly": (catalog.fused_hourly, fusion.FUSED_HOURLY_SQL),
    "fused_5min": (catalog.fused_5min, fusion.FUSED_5MIN_SQL),
    "fuse_sites_width": (catalog.fuse_sites_width, fusion.FUSE_SITES_WIDTH_SQL),
    "fused_hourly_valid": (catalog.fused_hourly_valid, fusion.FUSED_HOURLY_VALID_SQL),
    "fused_hourly_as_of": (catalog.fused_hourly_as_of, fusion.FUSED_HOURLY_AS_OF_SQL),
    "scan_pm_raw": (catalog.scan_pm_raw, quality.SCAN_PM_RAW_SQL),
    "scan_weather_raw": (catalog.scan_weather_raw, quality.SCAN_WEATHER_RAW_SQL),
    "scan_image_manifest_raw": (catalog.scan_image_manifest_raw, quality.SCAN_IMAGE_MANIFEST_RAW_SQL),
    "validate_pm_rows": (catalog.validate_pm_rows, quality.VALIDATE_PM_ROWS_SQL),
    "validate_weather_rows": (catalog.validate_weather_rows, quality.VALIDATE_WEATHER_ROWS_SQL),
    "validate_manifest_rows": (catalog.validate_manifest_rows, quality.VALIDATE_MANIFEST_ROWS_SQL),
    "timestamp_form_audit": (catalog.timestamp_form_audit, quality.TIMESTAMP_FORM_AUDIT_SQL),
    "site_id_mismatch_report": (catalog.site_id_mismatch_report, quality.SITE_ID_MISMATCH_REPORT_SQL),
    "status_summary_daily": (catalog.status_summary_daily, quality.STATUS_SUMMARY_DAILY_SQL),
    "pm_value_anomalies": (catalog.pm_value_anomalies, quality.PM_VALUE_ANOMALIES_SQL),
    "duplicate_event_ids": (catalog.duplicate_event_ids, quality.DUPLICATE_EVENT_IDS_SQL),
    "weather_double_reads": (catalog.weather_double_reads, quality.WEATHER_DOUBLE_READS_SQL),
    "late_written_lines": (catalog.late_written_lines, quality.LATE_WRITTEN_LINES_SQL),
    "filter_valid_readings": (catalog.filter_valid_readings, quality.FILTER_VALID_READINGS_SQL),
    "dedupe_retried_readings": (catalog.dedupe_retried_readings, quality.DEDUPE_RETRIED_READINGS_SQL),
    "daily_site_summary": (catalog.daily_site_summary, analytics.DAILY_SITE_SUMMARY_SQL),
    "daily_pm25_quantiles": (catalog.daily_pm25_quantiles, analytics.DAILY_PM25_QUANTILES_SQL),
    "diurnal_profile": (catalog.diurnal_profile, analytics.DIURNAL_PROFILE_SQL),
    "monthly_site_ranking": (catalog.monthly_site_ranking, analytics.MONTHLY_SITE_RANKING_SQL),
    "site_month_inventory": (catalog.site_month_inventory, analytics.SITE_MONTH_INVENTORY_SQL),
    "weather_hourly": (catalog.weather_hourly, analytics.WEATHER_HOURLY_SQL),
    "rolling_24h_pm25": (catalog.rolling_24h_pm25, analytics.ROLLING_24H_PM25_SQL),
    "exceedance_hours": (catalog.exceedance_hours, analytics.EXCEEDANCE_HOURS_SQL),
    "exceedance_streaks": (catalog.exceedance_streaks, analytics.EXCEEDANCE_STREAKS_SQL),
    "top_polluted_hours": (catalog.top_polluted_hours, analytics.TOP_POLLUTED_HOURS_SQL),
    "pm_humidity_correlation": (catalog.pm_humidity_correlation, analytics.PM_HUMIDITY_CORRELATION_SQL),
    "pm_weather_regression": (catalog.pm_weather_regression, analytics.PM_WEATHER_REGRESSION_SQL),
    "enrich_site": (catalog.enrich_site, registry.enrich_site_sql(fusion.FUSED_HOURLY_SQL)),
    "enrich_device": (catalog.enrich_device, registry.ENRICH_DEVICE_SQL),
    "clean_device_registry": (catalog.clean_device_registry, registry.CLEAN_DEVICE_REGISTRY_SQL),
    "cadence_coverage": (catalog.cadence_coverage, registry.CADENCE_COVERAGE_SQL),
    "resolve_image_paths": (catalog.resolve_image_paths, images.RESOLVE_IMAGE_PATHS_SQL),
    "link_image_files": (catalog.link_image_files, images.LINK_IMAGE_FILES_SQL),
    "orphan_image_files": (catalog.orphan_image_files, images.ORPHAN_IMAGE_FILES_SQL),
    "image_inventory_daily": (catalog.image_inventory_daily, images.IMAGE_INVENTORY_DAILY_SQL),
    "flag_daytime": (catalog.flag_daytime, images.FLAG_DAYTIME_SQL),
    "night_captures": (catalog.night_captures, images.NIGHT_CAPTURES_SQL),
    "daytime_image_gaps": (catalog.daytime_image_gaps, images.DAYTIME_IMAGE_GAPS_SQL),
    "log_level_summary": (catalog.log_level_summary, logs.LOG_LEVEL_SUMMARY_SQL),
    "capture_service_restarts": (catalog.capture_service_restarts, logs.CAPTURE_SERVICE_RESTARTS_SQL),
    "reconcile_logs_with_readings": (catalog.reconcile_logs_with_readings, logs.RECONCILE_LOGS_WITH_READINGS_SQL),
    "upload_touched_months": (catalog.upload_touched_months, uploads.UPLOAD_TOUCHED_MONTHS_SQL),
    "upload_lateness": (catalog.upload_lateness, uploads.UPLOAD_LATENESS_SQL),
    "upload_file_reconcile": (catalog.upload_file_reconcile, uploads.UPLOAD_FILE_RECONCILE_SQL),
    "device_sessions": (catalog.device_sessions, series.DEVICE_SESSIONS_SQL),
    "site_outages": (catalog.site_outages, series.SITE_OUTAGES_SQL),
    "pm_weather_asof": (catalog.pm_weather_asof, series.PM_WEATHER_ASOF_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables under TEST_DATA_DIR")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, folder, con, name):
    job, sql = STATEMENTS[name]
    got = job(spark, folder)
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), name
    assert spark_rows(got) == rows(want), name
