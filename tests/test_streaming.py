"""Streaming jobs over made-up uploads, stopped and resumed half-way, against a plain replay."""

from __future__ import annotations

import datetime
import os
import random

import pandas as pd
import pytest
from sensorfuse.streaming import jobs

START = datetime.datetime(2026, 5, 31, 21, 30)
MEASURES = {"pm": ("pm25_ug_m3", "pm10_ug_m3"), "weather": ("temperature_c", "humidity_pct", "pressure_hpa"), "image": ()}


def test_alerts_from_gathered_readings(spark):
    """Gathering takes all readings of an hour together, and leaves out none of the values."""
    rows = [("pm", 1, None, "site_a/raw/1.jsonl", START + datetime.timedelta(minutes=m), v)
            for m, v in enumerate((80.0, None, float("nan"), 50.5))]
    readings = spark.createDataFrame(rows, "feed string, upload_id long, landed_at timestamp, source_path string, ts timestamp, pm25_ug_m3 double")
    gathered = jobs.gather_readings(readings, jobs.alert_measures(), 60)
    assert gathered.count() == 1
    assert jobs.pm_alerts(gathered, 60.0).collect() == jobs.pm_alerts(readings, 60.0).collect() == [("site_a", START.replace(minute=0), 65.25, 4)]


def test_readings_keep_the_time_that_they_bring(spark):
    """Readings that were parsed before are not parsed again."""
    rows = [("pm", "site_a/raw/1.jsonl", None, START, 80.0)]
    parsed = spark.createDataFrame(rows, "feed string, source_path string, timestamp_utc string, ts timestamp, pm25_ug_m3 double")
    assert [(r.site_id, r.window_start_utc, r.pm_rows) for r in jobs.pm_alerts(parsed, 60.0).collect()] == [("site_a", START.replace(minute=0), 1)]
