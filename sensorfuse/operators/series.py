"""Time-series work on readings: sessions, outages, gap filling and as-of matching.

Ordered passes are partitioned on keys whose size is bounded by time rather than by
data volume: a single device's stream (one reading every few seconds), a site's
slots of reading times within one day, or a site's five-minute grid. A site that
holds a large share of all rows is therefore still split into many small tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.functions import sqltext as q
from sensorfuse.functions.stats import micros
from sensorfuse.functions.text import folder_site
from sensorfuse.functions.timefn import parse_utc, window_start

US = 1_000_000


def _timed(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(
        folder_site("source_path").alias("site_id"), parse_utc("timestamp_utc").alias("ts"), *cols
    ).where(F.col("ts").isNotNull())


def device_sessions(pm: DataFrame, gap_sec: int = 300) -> DataFrame:
    """Split each device's readings into sessions separated by silences longer than ``gap_sec``.

    Readings are ordered per (site, device, UTC day) only, and each day is cut into
    pieces at its silences, counting the day's first reading as a cut. The pieces
    (a few per device-day) are aggregated before the second ordered pass, which
    joins a piece to the one before it unless the silence between them exceeds the
    gap. A device holding a large share of all rows is thus split by day.
    """
    keys = ["site_id", "device_id"]
    rows = _timed(pm, "device_id").withColumn("day", F.to_date("ts"))
    w = Window.partitionBy(*keys, "day").orderBy("ts")
    prev = F.lag("ts").over(w)
    cut = F.when(prev.isNull() | ((F.unix_micros("ts") - F.unix_micros(prev)) > gap_sec * US), 1).otherwise(0)
    pieces = (
        rows.withColumn("cut", cut)
        .withColumn("piece", F.sum("cut").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "day", "piece")
        .agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"), F.count(F.lit(1)).alias("n"))
    )
    pw = Window.partitionBy(*keys).orderBy("lo")
    before = F.lag("hi").over(pw)
    start = F.when(before.isNull() | ((F.unix_micros("lo") - F.unix_micros(before)) > gap_sec * US), 1).otherwise(0)
    sessions = pieces.withColumn("start", start).withColumn(
        "session", F.sum("start").over(pw.rowsBetween(Window.unboundedPreceding, 0))
    )
    return sessions.groupBy(*keys, "session").agg(
        F.min("lo").alias("session_start"), F.max("hi").alias("session_end"), F.sum("n").alias("rows")
    ).drop("session")


def site_outages(pm: DataFrame, gap_sec: int = 900) -> DataFrame:
    """Periods longer than ``gap_sec`` between consecutive distinct reading times of a site.

    Times in one slot as wide as the gap lie closer together than that, so the first and last
    time of each slot are enough, and only those are shuffled. Gaps inside a UTC day come from an
    ordered pass per (site, day); gaps that cross midnight come from each day's first and last
    time, a table of one row per site-day.
    """
    at = F.unix_micros("ts")
    slot = F.timestamp_micros(at - F.pmod(at, F.lit(max(gap_sec * US, 1))))
    slots = _timed(pm).groupBy("site_id", slot.alias("slot")).agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    slots = slots.withColumn("day", F.to_date("slot"))
    w = Window.partitionBy("site_id", "day").orderBy("slot")
    inner = slots.select("site_id", F.lag("hi").over(w).alias("last_before"), F.col("lo").alias("first_after"))
    days = slots.groupBy("site_id", "day").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    dw = Window.partitionBy("site_id").orderBy("day")
    cross = days.select("site_id", F.lag("hi").over(dw).alias("last_before"), F.col("lo").alias("first_after"))
    gaps = inner.unionByName(cross).where(F.col("last_before").isNotNull())
    gap_us = F.unix_micros("first_after") - F.unix_micros("last_before")
    return gaps.where(gap_us > gap_sec * US).select(
        "site_id", "last_before", "first_after", F.floor(gap_us / US).cast("long").alias("gap_sec")
    )


def fill_5min_gaps(fused5: DataFrame, max_run: int = 3) -> DataFrame:
    """Complete each site's 5-minute grid and fill short gaps by linear interpolation.

    A run of at most ``max_run`` windows without a value, lying between two valued
    windows, gets values on the straight line between them, computed exactly with
    decimals and rounded half to even to 3 decimals.
    """
    step = 5 * 60
    own = F.col("window_start_utc")
    following = F.lead(own).over(Window.partitionBy("site_id").orderBy(own))
    # each window, and those missing between it and the next
    until = F.coalesce(following - F.expr("INTERVAL 5 MINUTES"), own)
    rows = fused5.select("site_id", own.alias("own"), "pm25_mean_ug_m3", "pm10_mean_ug_m3", until.alias("until"))
    g = rows.withColumn("window_start_utc", F.explode(F.sequence("own", "until", F.expr("INTERVAL 5 MINUTES"))))
    g = g.select("site_id", "window_start_utc", *(F.when(F.col("own") == own, F.col(v)).alias(v) for v in ("pm25_mean_ug_m3", "pm10_mean_ug_m3")))
    g = g.withColumn("i", (F.unix_seconds("window_start_utc") / step).cast("long"))
    before = Window.partitionBy("site_id").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("site_id").orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, -1)
    cols = []
    for v, name in (("pm25_mean_ug_m3", "pm25"), ("pm10_mean_ug_m3", "pm10")):
        val = F.col(v)
        has = F.when(val.isNotNull(), F.struct(F.col("i").alias("i"), val.alias("v")))
        p = F.last(has, ignorenulls=True).over(before)
        n = F.last(has, ignorenulls=True).over(after)
        g = g.withColumn(f"{name}_p", p).withColumn(f"{name}_n", n)
        pi, pv, ni, nv = (F.col(f"{name}_p.i"), F.col(f"{name}_p.v").cast("decimal(20,3)"),
                          F.col(f"{name}_n.i"), F.col(f"{name}_n.v").cast("decimal(20,3)"))
        span = ni - pi
        fillable = val.isNull() & F.col(f"{name}_p").isNotNull() & F.col(f"{name}_n").isNotNull() & (span - 1 <= max_run)
        interp = F.bround(pv + (nv - pv) * (F.col("i") - pi).cast("decimal(20,0)") / span.cast("decimal(20,0)"), 3).cast("double")
        cols += [F.when(val.isNotNull(), val).when(fillable, interp).alias(f"{name}_ug_m3"),
                 F.coalesce(fillable, F.lit(False)).alias(f"{name}_filled")]
    return g.select("site_id", "window_start_utc", *cols)


def weather_gap_fill_hourly(hourly: DataFrame, max_hours: int = 3) -> DataFrame:
    """Complete each site's hourly weather means and fill short gaps of each on a straight line."""
    values = {"temperature_mean_c": "temperature", "humidity_mean_pct": "humidity", "pressure_mean_hpa": "pressure"}
    names = {"temperature": "temperature_c", "humidity": "humidity_pct", "pressure": "pressure_hpa"}
    bounds = hourly.groupBy("site_id").agg(F.min("window_start_utc").alias("lo"), F.max("window_start_utc").alias("hi"))
    grid = bounds.select("site_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("window_start_utc"))
    rows = grid.join(hourly.select("site_id", "window_start_utc", *values), ["site_id", "window_start_utc"], "left")
    hour = F.unix_seconds("window_start_utc") / 3600
    in_site = Window.partitionBy("site_id").orderBy("window_start_utc")
    # read backwards, since Spark works out a frame that ends with the series anew for each row
    backwards = Window.partitionBy("site_id").orderBy(F.desc("window_start_utc"))
    known = {
        name: F.when(F.col(value).isNotNull(), F.struct(hour.alias("hour"), F.col(value).alias("value")))
        for value, name in values.items()
    }
    rows = rows.withColumns({f"{name}_before": F.last(k, ignorenulls=True).over(in_site) for name, k in known.items()})
    rows = rows.withColumns({f"{name}_after": F.last(k, ignorenulls=True).over(backwards) for name, k in known.items()})
    columns = []
    for value, name in values.items():
        before, after = F.col(f"{name}_before"), F.col(f"{name}_after")
        span = after["hour"] - before["hour"]
        fits = F.coalesce(F.col(value).isNull() & (span - 1 <= max_hours), F.lit(False))
        line = before["value"] + F.try_divide((after["value"] - before["value"]) * (hour - before["hour"]), span)
        columns += [F.coalesce(value, F.when(fits, line)).alias(names[name]), fits.alias(f"{name}_filled")]
    return rows.select("site_id", "window_start_utc", *columns)


def pm_weather_asof(pm: DataFrame, weather: DataFrame, lookback_min: int = 10) -> DataFrame:
    """Each PM row with its site's latest weather row at or before it, within the look-back.

    Time is cut into buckets as wide as the look-back. A bucket's PM rows can only
    match weather rows of the same or the previous bucket, so weather rows are copied
    into both, PM and weather rows are sorted together per (site, bucket), and a
    running "last weather seen" gives each PM row its match: no pairs are built.
    Among weather rows at one time, the first in file order wins.
    """
    width_us = lookback_min * 60 * US
    p = _timed(pm, "source_path", "line_no", "pm25_ug_m3").select(
        "site_id", "ts", F.lit(1).alias("kind"), "source_path", "line_no", "pm25_ug_m3",
        F.lit(None).cast("struct<t:timestamp,temperature_c:double,humidity_pct:double,pressure_hpa:double>").alias("w"),
    )
    wx = _timed(weather, "source_path", "line_no", "temperature_c", "humidity_pct", "pressure_hpa").select(
        "site_id", "ts", F.lit(0).alias("kind"), "source_path", "line_no", F.lit(None).cast("double").alias("pm25_ug_m3"),
        F.struct(F.col("ts").alias("t"), "temperature_c", "humidity_pct", "pressure_hpa").alias("w"),
    )
    bucket = F.floor(F.unix_micros("ts") / F.lit(width_us))
    p = p.withColumn("bucket", bucket)
    wx = wx.withColumn("b0", bucket)
    wx = wx.withColumn("bucket", F.col("b0")).drop("b0").unionByName(wx.withColumn("bucket", F.col("b0") + 1).drop("b0"))
    both = p.unionByName(wx)
    w = Window.partitionBy("site_id", "bucket").orderBy(
        "ts", "kind", F.desc("source_path"), F.desc("line_no")
    ).rowsBetween(Window.unboundedPreceding, 0)
    matched = both.withColumn("m", F.last("w", ignorenulls=True).over(w)).where(F.col("kind") == 1)
    within = F.col("m").isNotNull() & ((F.unix_micros("ts") - F.unix_micros("m.t")) <= width_us)
    return matched.select(
        "source_path", "line_no", "site_id", F.col("ts").alias("ts_utc"), "pm25_ug_m3",
        F.when(within, F.col("m.t")).alias("weather_ts_utc"),
        F.when(within, F.col("m.temperature_c")).alias("temperature_c"),
        F.when(within, F.col("m.humidity_pct")).alias("humidity_pct"),
        F.when(within, F.col("m.pressure_hpa")).alias("pressure_hpa"),
    )


# ---- DuckDB statements restating the results above ------------------------------------

_T = q.ts("timestamp_utc")

DEVICE_SESSIONS_SQL = (
    "SELECT site_id, device_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS rows FROM ("
    "SELECT *, sum(st) OVER (PARTITION BY site_id, device_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s "
    "FROM (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY site_id, device_id ORDER BY ts) IS NULL OR "
    "epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY site_id, device_id ORDER BY ts)) > 300000000 THEN 1 ELSE 0 END AS st "
    f"FROM (SELECT {q.site('source_path')} AS site_id, device_id, {_T} AS ts FROM pm_readings WHERE {_T} IS NOT NULL))) "
    "GROUP BY site_id, device_id, s"
)

SITE_OUTAGES_SQL = (
    "SELECT site_id, last_before, first_after, CAST(floor((epoch_us(first_after) - epoch_us(last_before)) / 1000000) AS BIGINT) "
    "AS gap_sec FROM (SELECT site_id, lag(ts) OVER (PARTITION BY site_id ORDER BY ts) AS last_before, ts AS first_after FROM ("
    f"SELECT DISTINCT {q.site('source_path')} AS site_id, {_T} AS ts FROM pm_readings WHERE {_T} IS NOT NULL)) "
    "WHERE last_before IS NOT NULL AND epoch_us(first_after) - epoch_us(last_before) > 900000000"
)

PM_WEATHER_ASOF_SQL = (
    "SELECT p.source_path, p.line_no, p.site_id, p.ts AS ts_utc, p.pm25_ug_m3, w.ts AS weather_ts_utc, w.temperature_c, "
    "w.humidity_pct, w.pressure_hpa FROM (SELECT source_path, line_no, pm25_ug_m3, "
    f"{q.site('source_path')} AS site_id, {_T} AS ts FROM pm_readings WHERE {_T} IS NOT NULL) p LEFT JOIN LATERAL ("
    f"SELECT {_T} AS ts, temperature_c, humidity_pct, pressure_hpa FROM weather_readings x "
    f"WHERE {q.site('x.source_path')} = p.site_id AND {q.ts('x.timestamp_utc')} <= p.ts "
    f"AND {q.ts('x.timestamp_utc')} >= p.ts - INTERVAL 10 MINUTE ORDER BY {q.ts('x.timestamp_utc')} DESC, x.source_path, x.line_no "
    "LIMIT 1) w ON true"
)
