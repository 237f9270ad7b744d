"""Small hand-made feeds for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorfuse.sources import schemas

NAN = float("nan")


def pm_rows(spark: SparkSession, rows: list[tuple], site: str = "site_a", path: str = "raw/pm.jsonl") -> DataFrame:
    """rows: (event_id, timestamp_utc, pm25, pm10, status); lines numbered in order."""
    data = [
        (e, "SITE_B" if i == 0 else site, "pm_01", t, None, a, b, s, None, 1, f"{site}/{path}", i + 1)
        for i, (e, t, a, b, s) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.PM)


def weather_rows(spark: SparkSession, rows: list[tuple], site: str = "site_a",
                 path: str = "raw/weather.jsonl") -> DataFrame:
    """rows: (event_id, timestamp_utc, temperature, humidity, pressure)."""
    data = [
        (e, site, "wx_01", t, None, tc, h, p, "ok", None, 1, f"{site}/{path}", i + 1)
        for i, (e, t, tc, h, p) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.WEATHER)


def image_rows(spark: SparkSession, rows: list[tuple], site: str = "site_a",
               path: str = "raw/image_manifest.jsonl") -> DataFrame:
    """rows: (image_id, timestamp_utc, relative_path, capture_status)."""
    data = [
        (i_, site, "cam_01", t, None, None, rp, None, None, st, 1, f"{site}/{path}", i + 1)
        for i, (i_, t, rp, st) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.MANIFEST)


def edge_feeds(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Window bounds, nulls, NaN, repeats, file order and month edges in one small site."""
    pm = pm_rows(spark, [
        ("p1", "2026-05-31T23:50:00Z", 10.0, 20.0, "ok"),
        ("p2", "2026-05-31T23:54:59Z", 20.0, None, "ok"),
        ("p3", "2026-05-31T23:55:00Z", 0.0625, 0.5015, "ok"),
        ("p4", "2026-06-01T00:00:00Z", 30.0, 60.0, "error"),
        ("p4", "2026-06-01T00:00:00Z", 30.0, 60.0, "error"),
        (None, "2026-06-01T00:01:00Z", 60.0, NAN, "ok"),
        ("p5", "2026-06-01T01:10:00Z", None, None, "error"),
    ])
    wx = weather_rows(spark, [
        ("w2", "2026-05-31T23:53:00Z", None, 70.12345, 1000.0),
        ("w1", "2026-05-31T23:50:00Z", 25.0, 60.0, 1002.0),
        ("w3", "2026-06-01T00:05:00Z", 26.0, 50.0, 1004.0),
        ("w4", "2026-07-01T00:00:00Z", 27.0, 40.0, 1006.0),
        ("w5", None, 28.0, 30.0, 1008.0),
    ])
    im = image_rows(spark, [
        ("i1", "2026-05-31T23:52:00Z", "a.jpg", "ok"),
        ("i2", "2026-05-31T23:51:00Z", "b.jpg", "error"),
        (None, "2026-06-01T00:02:00Z", "c.jpg", "ok"),
    ])
    return pm, wx, im
