"""Fusion semantics on a hand-made edge case: bounds, nulls, NaN, picks and numbering."""

from __future__ import annotations

from datetime import datetime

import pytest

from sensorfuse.operators import fusion
from sensorfuse.sources import schemas
from sensorfuse.sources.tables import typed_feed
from tests.fixtures import edge_feeds


def _typed(spark):
    pm, wx, im = edge_feeds(spark)
    return (
        typed_feed(pm, schemas.PM_VALUES),
        typed_feed(wx, schemas.WEATHER_VALUES),
        typed_feed(im, ()),
    )


def _dt(s: str) -> datetime:
    return datetime.fromisoformat(s)


def test_fused_5min_edge_case(spark):
    rows = [r.asDict() for r in fusion.fused_5min(*_typed(spark)).orderBy("window_start_utc").collect()]
    got = [
        (r["record_id"], r["window_start_utc"], r["image_id"], r["relative_path"], r["pm25_mean_ug_m3"],
         r["pm10_mean_ug_m3"], r["temperature_c"], r["humidity_pct"], r["pressure_hpa"], r["pm_sensor_count"],
         r["image_available"])
        for r in rows
    ]
    assert got == [
        ("f5_2026-05_000001", _dt("2026-05-31 23:50:00"), "i2", "b.jpg", 15.0, 20.0, None, 70.12345, 1000.0, 2, True),
        ("f5_2026-05_000002", _dt("2026-05-31 23:55:00"), None, None, 0.062, 0.502, None, None, None, 1, False),
        ("f5_2026-06_000001", _dt("2026-06-01 00:00:00"), None, "c.jpg", 40.0, 60.0, None, None, None, 2, True),
        ("f5_2026-06_000002", _dt("2026-06-01 01:10:00"), None, None, None, None, None, None, None, 1, False),
    ]
    assert all(r["site_id"] == "site_a" for r in rows)
    assert rows[1]["window_end_utc"] == _dt("2026-06-01 00:00:00") == rows[1]["anchor_timestamp_utc"]


def test_fused_hourly_edge_case(spark):
    df = fusion.fused_hourly(*_typed(spark))
    assert df.columns == fusion.HOURLY_COLUMNS
    rows = [r.asDict() for r in df.orderBy("window_start_utc").collect()]
    got = [
        (r["record_id"], r["window_start_utc"], r["image_count"], r["pm25_mean_ug_m3"], r["pm10_mean_ug_m3"],
         r["temperature_mean_c"], r["humidity_mean_pct"], r["pressure_mean_hpa"], r["pm_sensor_count"],
         r["weather_sensor_count"], r["image_available"])
        for r in rows
    ]
    assert got == [
        ("fh_2026-05_000001", _dt("2026-05-31 23:00:00"), 2, 10.021, 10.251, 25.0, 65.062, 1001.0, 3, 2, True),
        ("fh_2026-06_000001", _dt("2026-06-01 00:00:00"), 0, 40.0, 60.0, 26.0, 50.0, 1004.0, 2, 1, False),
        ("fh_2026-06_000002", _dt("2026-06-01 01:00:00"), 0, None, None, None, None, None, 1, None, False),
    ]


def test_half_even_rounding_is_exact(spark):
    from pyspark.sql import functions as F

    from sensorfuse.functions.stats import mean3

    df = spark.createDataFrame([(1, 0.0025), (2, 0.0035), (3, 10.0205), (3, 10.0205), (4, -0.0005)], "g int, x double")
    got = dict(df.groupBy("g").agg(mean3("x").alias("m")).select("g", "m").collect())
    assert got == {1: 0.002, 2: 0.004, 3: 10.02, 4: -0.0}
    assert df.agg(mean3(F.lit(None).cast("double"))).first()[0] is None


def test_malformed_time_fails_fused_tables(spark):
    pm, wx, im = edge_feeds(spark)
    from pyspark.sql import functions as F

    bad = pm.withColumn("timestamp_utc", F.when(F.col("line_no") == 3, F.lit("junk")).otherwise(F.col("timestamp_utc")))
    with pytest.raises(Exception):
        fusion.fused_hourly(
            typed_feed(bad, schemas.PM_VALUES), typed_feed(wx, schemas.WEATHER_VALUES), typed_feed(im, ())
        ).collect()
