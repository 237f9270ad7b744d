"""Small hand-made inputs that are unusual but valid, with results worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorfuse.functions.stats import mean3
from sensorfuse.operators import analytics, images, logs, quality
from tests.fixtures import image_rows, pm_rows


def test_means_keep_large_values(spark):
    rows = spark.createDataFrame([(5.0,), (2e12,), (float("nan"),), (None,)], "v double")
    assert rows.agg(mean3("v")).first()[0] == (5 + 2e12) / 2


def test_constant_humidity_has_no_correlation(spark):
    hours = [("a", float(i), 50.0) for i in range(5)] + [("b", float(i), 2.0 * i) for i in range(5)]
    hourly = spark.createDataFrame(hours, "site_id string, pm25_mean_ug_m3 double, humidity_mean_pct double")
    got = {r.site_id: r.r for r in analytics.pm_humidity_correlation(hourly).collect()}
    assert got["a"] is None
    assert abs(got["b"] - 1) < 1e-12


def test_log_line_with_impossible_date_is_left_out(spark):
    lines = [("s/logs/d/pm_capture.log", i, f"{day} 10:00:00 INFO heartbeat") for i, day in enumerate(["2026-02-31", "2026-02-28"])]
    found = logs.log_level_summary(spark.createDataFrame(lines, "log_path string, line_no long, line string")).collect()
    assert [(str(r.local_date), r.lines) for r in found] == [("2026-02-28", 1)]


def test_site_folder_in_capitals_matches_itself(spark):
    rows = pm_rows(spark, [("e1", "2026-03-01T00:00:00Z", 1.0, 1.0, "ok")] * 2, site="Site_A")
    report = quality.site_id_mismatch_report({"pm": rows}).collect()
    assert [(r.written_site_id, r.row_count) for r in report] == [("SITE_B", 1)]


def test_images_without_path_are_kept(spark):
    manifest = image_rows(spark, [("i1", "2026-03-01T06:00:00Z", "a.jpg", "ok"), ("i2", "2026-03-01T06:05:00Z", None, "failed")])
    files = spark.createDataFrame([("file:/srv/fieldlab/a.jpg", 7)], "path string, length long").withColumn("modification_time", F.current_timestamp())
    found = {r.image_id: (r.file_exists, r.length_bytes) for r in images.link_image_files(manifest, files).collect()}
    assert found == {"i1": (True, 7), "i2": (False, None)}
