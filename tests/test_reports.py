"""Reports and readers on hand-made rows, with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from sensorfuse.operators import analytics, series
from sensorfuse.session import prepare
from sensorfuse.sources import feed_files
from tests.fixtures import pm_rows


def test_air_quality_index(spark):
    prepare(spark)
    readings = [("2026-03-01T00:00:00Z", 20.0, 40.0), ("2026-03-01T01:00:00Z", 40.0, -1.0), ("2026-03-02T00:00:00Z", None, 175.0),
                ("2026-03-03T00:00:00Z", 900.0, 10.0), ("2026-03-04T00:00:00Z", 999.9, None)]
    pm = pm_rows(spark, [(f"e{i}", t, a, b, "ok") for i, (t, a, b) in enumerate(readings)])
    got = [(r.local_date.day, r.aqi, r.leading, r.category) for r in analytics.daily_air_quality_index(pm).orderBy("local_date").collect()]
    assert got == [(1, 50.0, "pm25", "good"), (2, 150.0, "pm10", "moderate"), (3, 500.0, "pm25", "severe")]


def test_drift_between_two_sensors(spark):
    prepare(spark)
    rows = pm_rows(spark, [(f"e{i}", f"2026-03-01T00:0{i}:00Z", v, None, "ok") for i, v in enumerate([10.0, 12.0, 20.0, 22.0])])
    rows = rows.withColumn("device_id", F.when(F.col("line_no") <= 2, "a").otherwise("b"))
    got = sorted((r.device_id, r.pm25_windows, r.pm25_offset_ug_m3, r.pm10_windows) for r in analytics.sensor_drift_report(rows).collect())
    assert got == [("a", 1, -10.0, 0), ("b", 1, 10.0, 0)]


def test_weather_gaps(spark):
    hours = {0: 10.0, 1: None, 3: 16.0, 8: 20.0}
    rows = [("s", datetime.datetime(2026, 3, 1, h), t, 50.0, 0.0) for h, t in hours.items()]
    hourly = spark.createDataFrame(rows, "site_id string, window_start_utc timestamp, temperature_mean_c double, humidity_mean_pct double, pressure_mean_hpa double")
    got = series.weather_gap_fill_hourly(hourly).orderBy("window_start_utc").collect()
    assert [r.temperature_c for r in got] == [10, 12, 14, 16, None, None, None, None, 20]
    assert [r.temperature_filled for r in got] == [False, True, True] + [False] * 6


def test_weather_gaps_take_one_pass_each_way(spark):
    hourly = spark.range(9).selectExpr(
        "'s' site_id", "timestamp_seconds(id * 7200) window_start_utc",
        *(f"double(id) {c}" for c in ("temperature_mean_c", "humidity_mean_pct", "pressure_mean_hpa")),
    )
    plan = series.weather_gap_fill_hourly(hourly)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "unboundedfollowing" not in plan


LINES = ['{"event_id": "é\\n", "pm25_ug_m3": NaN, "pm10_ug_m3": 3, "timestamp_utc": "2026-03-01T05:30:00+05:30", "new": {"a": [1]}}', "", "  ",
         '{"event_id": "b"}']
BROKEN = ['{"a": 1', '{"a": 1}{"b": 2}', "{'a': 1}", "[1]", "x {}"]


@pytest.mark.parametrize("split", ["128m", "40"])
def test_feed_files(spark, tmp_path, split):
    folder = tmp_path / "Büro 1+a%" / "raw"
    folder.mkdir(parents=True)
    (folder / "pm_sensor_raw_1.jsonl").write_bytes("\r\n".join(LINES).encode())
    (folder / "weather_sensor_raw_1.jsonl").write_bytes(b"")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = feed_files.read_feed_files(spark, str(tmp_path)).orderBy("line_no").collect()
        assert [(r.source_path, r.line_no, r.site_id, r.feed, r.event_id, r.pm25_ug_m3, r.pm10_ug_m3, str(r.timestamp_utc)) for r in got] == [
            ("Büro 1+a%/raw/pm_sensor_raw_1.jsonl", 1, "Büro 1+a%", "pm", "é\n", None, 3.0, "2026-03-01 00:00:00"),
            ("Büro 1+a%/raw/pm_sensor_raw_1.jsonl", 4, "Büro 1+a%", "pm", "b", None, None, "None"),
        ]
        for i, line in enumerate(BROKEN):
            (folder / "pm_sensor_raw_2.jsonl").write_text(line)
            with pytest.raises(Exception, match="not one JSON object"):
                feed_files.read_feed_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")


def test_broken_files(spark):
    files = spark.createDataFrame([("s/raw/a", "\n".join([*LINES, *BROKEN])), ("s/raw/b", "")], "path string, content string")
    assert sorted(map(tuple, feed_files.broken_files(files).collect())) == [("s/raw/a", "s", 7, 5, 5), ("s/raw/b", "s", 0, 0, None)]
