"""Explicit schemas for every dataset, so no read ever infers types (which costs a scan)."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# File coordinates every raw feed row keeps: the upload that carried the file,
# the file path (<site folder>/raw/<file>.jsonl) and the 1-based line number.
FILE_FIELDS = (("upload_id", _L), ("source_path", _S), ("line_no", _L))

PM_FIELDS = (
    ("event_id", _S), ("site_id", _S), ("device_id", _S), ("timestamp_utc", _S), ("timestamp_local", _S),
    ("pm25_ug_m3", _D), ("pm10_ug_m3", _D), ("sensor_status", _S), ("error_code", _S),
)
WEATHER_FIELDS = (
    ("event_id", _S), ("site_id", _S), ("device_id", _S), ("timestamp_utc", _S), ("timestamp_local", _S),
    ("temperature_c", _D), ("humidity_pct", _D), ("pressure_hpa", _D), ("sensor_status", _S), ("error_code", _S),
)
MANIFEST_FIELDS = (
    ("image_id", _S), ("site_id", _S), ("device_id", _S), ("timestamp_utc", _S), ("timestamp_local", _S),
    ("filename", _S), ("relative_path", _S), ("width_px", _I), ("height_px", _I), ("capture_status", _S),
)

PM = _struct(*PM_FIELDS, *FILE_FIELDS)
WEATHER = _struct(*WEATHER_FIELDS, *FILE_FIELDS)
MANIFEST = _struct(*MANIFEST_FIELDS, *FILE_FIELDS)

# Raw JSON lines hold only the reading fields; file coordinates come from the reader.
PM_JSON = _struct(*PM_FIELDS)
WEATHER_JSON = _struct(*WEATHER_FIELDS)
MANIFEST_JSON = _struct(*MANIFEST_FIELDS)

IMAGE_FILES = _struct(("path", _S), ("modification_time", T.TimestampType()), ("length", _L))
CAPTURE_LOGS = _struct(("log_path", _S), ("line_no", _L), ("line", _S))
UPLOADS = _struct(
    ("upload_id", _L), ("site_id", _S), ("landed_at", T.TimestampType()), ("file_count", _I), ("status", _S)
)
SITES = _struct(
    ("site_id", _S), ("site_name", _S), ("location_name", _S), ("latitude", _D), ("longitude", _D),
    ("floor_level", _I), ("deployment_environment", _S), ("camera_view_description", _S),
    ("installation_date", T.DateType()), ("notes", _S),
)
DEVICES = _struct(
    ("device_id", _S), ("device_type", _S), ("model_name", _S), ("manufacturer", _S),
    ("communication_interface", _S), ("sampling_interval_sec", _I), ("status", _S), ("notes", _S),
    ("registry_path", _S),
)

COLOCATED = _struct(*PM_FIELDS, ("source_path", _S), ("line_no", _L))
UNCHECKED_FILES = _struct(("path", _S), ("content", _S))

PARTNER_SITES = _struct(("site_id", _S), ("time_zone", _S))

TABLES = {
    "partner_pm_readings": COLOCATED,
    "partner_sites": PARTNER_SITES,
    "colocated_pm_readings": COLOCATED,
    "unchecked_feed_files": UNCHECKED_FILES,
    "pm_readings": PM,
    "weather_readings": WEATHER,
    "image_manifest": MANIFEST,
    "image_files": IMAGE_FILES,
    "capture_logs": CAPTURE_LOGS,
    "uploads": UPLOADS,
    "sites": SITES,
    "devices": DEVICES,
}

# Measurement columns per feed.
PM_VALUES = ("pm25_ug_m3", "pm10_ug_m3")
WEATHER_VALUES = ("temperature_c", "humidity_pct", "pressure_hpa")
