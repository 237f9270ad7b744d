"""Feed scans, row validation and data-quality reports.

Everything here is a single pass over a feed with at most one shuffle, keyed on
(feed, site, day, ...) after map-side partial aggregation, so a hot site only costs
its share of the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.functions import sqltext as q
from sensorfuse.functions.stats import nan_to_null
from sensorfuse.functions.text import folder_site, is_blank, is_good_status, normalise_status, strip_ws
from sensorfuse.functions.timefn import local_date, parse_utc, timestamp_form, utc_date

FEED_VALUES = {
    "pm": ("pm25_ug_m3", "pm10_ug_m3"),
    "weather": ("temperature_c", "humidity_pct", "pressure_hpa"),
    "image": (),
}
FEED_STATUS = {"pm": "sensor_status", "weather": "sensor_status", "image": "capture_status"}


def scan_feed(raw: DataFrame, feed: str) -> DataFrame:
    """Typed rows of a raw feed in file order, stamped with their folder site.

    Nothing is dropped: repeats and retried uploads stay. Time text that is not ISO
    8601 fails the job; null text stays null. NaN measurements become null.
    """
    values = FEED_VALUES[feed]
    lead = ["source_path", "line_no", "site_id", "upload_id"]
    if feed == "image":
        rest = ["image_id", "device_id", "timestamp_utc", "timestamp_local", "filename", "relative_path",
                "width_px", "height_px", "capture_status"]
    else:
        rest = ["event_id", "device_id", "timestamp_utc", "timestamp_local", *values, "sensor_status", "error_code"]
    out = raw.withColumn("site_id", folder_site("source_path")).withColumn(
        "timestamp_utc", parse_utc("timestamp_utc", strict=True)
    )
    for v in values:
        out = out.withColumn(v, nan_to_null(v))
    return out.select(*lead, *rest)


def validate_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Judge each row alone and give a rejected row its first failing reason.

    Order: no_time, no id, site_mismatch, bad status, then no value (all measurements
    null or NaN) for readings or no_path for manifest rows. Never fails on a bad row.
    """
    base = raw.withColumn("folder", folder_site("source_path")).withColumn("ts", parse_utc("timestamp_utc"))
    in_site = F.lower(strip_ws("site_id"))
    mismatch = in_site.isNotNull() & (in_site != F.lower("folder"))
    ts = F.col("ts")
    if feed == "image":
        checks = [
            (ts.isNull(), "no_time"),
            (is_blank("image_id"), "no_image_id"),
            (mismatch, "site_mismatch"),
            (~is_good_status("capture_status"), "capture_not_ok"),
            (is_blank("relative_path"), "no_path"),
        ]
    else:
        no_value = reduce(lambda a, b: a & b, [nan_to_null(v).isNull() for v in FEED_VALUES[feed]])
        checks = [
            (ts.isNull(), "no_time"),
            (is_blank("event_id"), "no_event_id"),
            (mismatch, "site_mismatch"),
            (~is_good_status("sensor_status"), "bad_status"),
            (no_value, "no_value"),
        ]
    reason = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, name in checks[1:]:
        reason = reason.when(cond, F.lit(name))
    return base.select(
        "source_path", "line_no", F.col("folder").alias("site_id"), ts.alias("timestamp_utc"), reason.alias("reason")
    ).withColumn("accepted", F.col("reason").isNull())


def split_validated(validated: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write accepted rows to the clean table and rejected rows, with reasons, to quarantine."""
    validated = validated.persist()
    validated.where("accepted").write.mode("append").parquet(clean_path)
    validated.where("NOT accepted").write.mode("append").parquet(quarantine_path)
    validated.unpersist()


def _tagged(raw: DataFrame, feed: str) -> DataFrame:
    return raw.select(
        F.lit(feed).alias("feed"),
        folder_site("source_path").alias("site_id"),
        F.col("site_id").alias("written_site_id"),
        F.col("timestamp_utc").alias("ts_text"),
        parse_utc("timestamp_utc").alias("ts"),
        F.col(FEED_STATUS[feed]).alias("status"),
    )


def timestamp_form_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """Count time text forms per feed and site (null, z, utc_offset, other_offset, naive, invalid)."""
    parts = [
        raw.select(F.lit(f).alias("feed"), folder_site("source_path").alias("site_id"),
                   timestamp_form("timestamp_utc").alias("form"))
        for f, raw in feeds.items()
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("feed", "site_id", "form").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def site_id_mismatch_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows whose in-row site is null or differs (beyond case and blanks) from their folder."""
    parts = [_tagged(raw, f) for f, raw in feeds.items()]
    rows = reduce(DataFrame.unionByName, parts)
    written = F.lower(strip_ws("written_site_id"))
    return (
        rows.where(written.isNull() | (written != F.lower("site_id")))
        .groupBy("feed", F.col("site_id").alias("folder_site"), "written_site_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def status_summary_daily(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed, site, local day and normalised status."""
    parts = [_tagged(raw, f) for f, raw in feeds.items()]
    rows = reduce(DataFrame.unionByName, parts).where(F.col("ts").isNotNull())
    return rows.groupBy(
        "feed", "site_id", local_date("ts").alias("local_date"), normalise_status("status").alias("status")
    ).agg(F.count(F.lit(1)).alias("row_count"))


def pm_value_anomalies(pm: DataFrame) -> DataFrame:
    """Per site and UTC day, PM rows by kind of bad value: null, NaN, negative, saturated."""
    ts = parse_utc("timestamp_utc")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for v, name in (("pm25_ug_m3", "pm25"), ("pm10_ug_m3", "pm10")):
        c = F.col(v)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"{name}_null"),
            F.count(F.when(F.isnan(c), 1)).alias(f"{name}_nan"),
            F.count(F.when(~F.isnan(c) & (c < 0), 1)).alias(f"{name}_negative"),
            F.count(F.when(~F.isnan(c) & (c >= 999.9), 1)).alias(f"{name}_saturated"),
        ]
    return (
        pm.withColumn("ts", ts).where(F.col("ts").isNotNull())
        .groupBy(folder_site("source_path").alias("site_id"), utc_date("ts").alias("day_utc"))
        .agg(*aggs)
    )


def duplicate_event_ids(feeds: dict[str, DataFrame]) -> DataFrame:
    """Event ids held by two or more rows of one site and feed, and whether the copies agree."""
    parts = []
    for feed, raw in feeds.items():
        content = F.struct(F.col("timestamp_utc"), *[F.col(v) for v in FEED_VALUES[feed]], F.col("sensor_status"))
        parts.append(
            raw.where(F.col("event_id").isNotNull())
            .groupBy(F.lit(feed).alias("feed"), folder_site("source_path").alias("site_id"), "event_id")
            .agg(
                F.count(F.lit(1)).alias("copies"),
                F.count_distinct("upload_id").alias("uploads"),
                F.min(content).alias("lo"),
                F.max(content).alias("hi"),
            )
            .where(F.col("copies") >= 2)
            .select("feed", "site_id", "event_id", "copies", "uploads", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))
        )
    return reduce(DataFrame.unionByName, parts)


def weather_double_reads(weather: DataFrame) -> DataFrame:
    """Five-minute marks where a site logged two or more weather rows, with temperature spread."""
    from sensorfuse.functions.timefn import window_start

    t = nan_to_null("temperature_c")
    return (
        weather.withColumn("ts", parse_utc("timestamp_utc")).where(F.col("ts").isNotNull())
        .groupBy(folder_site("source_path").alias("site_id"), window_start("ts", 5).alias("window_start_utc"))
        .agg(F.count(F.lit(1)).alias("reads"), F.max(t).alias("hi"), F.min(t).alias("lo"), F.count(t).alias("n"))
        .where(F.col("reads") >= 2)
        .select("site_id", "window_start_utc", "reads",
                F.when(F.col("n") >= 2, F.col("hi") - F.col("lo")).alias("temperature_spread"))
    )


def late_written_lines(pm: DataFrame, jitter_sec: int = 1) -> DataFrame:
    """Lines written after a line with a later reading time in the same file.

    The window is per file, and a file is one upload's worth of lines, so its size
    is bounded however large the feed grows.
    """
    w = Window.partitionBy("source_path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    timed = pm.select("source_path", "line_no", parse_utc("timestamp_utc").alias("timestamp_utc")).where(
        F.col("timestamp_utc").isNotNull()
    )
    lag_us = F.unix_micros(F.max("timestamp_utc").over(w)) - F.unix_micros("timestamp_utc")
    return (
        timed.withColumn("lag_us", lag_us)
        .where(F.col("lag_us") > jitter_sec * 1_000_000)
        .select("source_path", "line_no", "timestamp_utc", F.floor(F.col("lag_us") / 1_000_000).cast("long").alias("lag_sec"))
    )


def approx_distinct_events_daily(pm: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per site and UTC day: exact rows and a HyperLogLog++ estimate of distinct event ids."""
    ts = parse_utc("timestamp_utc")
    return (
        pm.withColumn("ts", ts).where(F.col("ts").isNotNull())
        .groupBy(folder_site("source_path").alias("site_id"), utc_date("ts").alias("day_utc"))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("event_id", rsd).alias("d"))
        .select("site_id", "day_utc", "rows", F.least("d", "rows").alias("distinct_events"))
    )


def filter_valid_readings(pm: DataFrame) -> DataFrame:
    """Opt-in clean view: PM rows with a good status and a parseable time, values untouched."""
    return pm.where(is_good_status("sensor_status")).select(
        "source_path", "line_no", folder_site("source_path").alias("site_id"), "device_id", "event_id",
        parse_utc("timestamp_utc").alias("timestamp_utc"), "pm25_ug_m3", "pm10_ug_m3",
        normalise_status("sensor_status").alias("sensor_status"),
    ).where(F.col("timestamp_utc").isNotNull())


def dedupe_retried_readings(pm: DataFrame, uploads: DataFrame) -> DataFrame:
    """Keep one PM row per folder site and event id: the copy from the earliest landed upload.

    Ties go to the smaller upload id, then line number; an unknown upload sorts last.
    Rows without an event id are all kept. The pick is an aggregate on (site, event
    id), whose groups are only as large as the number of retries.
    """
    landed = uploads.select("upload_id", "landed_at")
    rows = pm.withColumn("site_id", folder_site("source_path")).join(landed, "upload_id", "left")
    cols = ["source_path", "line_no", "upload_id", "site_id", "event_id", "timestamp_utc", "pm25_ug_m3",
            "pm10_ug_m3", "sensor_status"]
    order = F.struct(
        F.col("landed_at").isNull().alias("unknown"), "landed_at", "upload_id", "line_no", "source_path",
        *[F.col(c).alias("v_" + c) for c in cols],
    )
    kept = rows.where(F.col("event_id").isNotNull()).groupBy("site_id", "event_id").agg(F.min(order).alias("k"))
    kept = kept.select(*[F.col("k.v_" + c).alias(c) for c in cols])
    return kept.unionByName(rows.where(F.col("event_id").isNull()).select(*cols))


# ---- DuckDB statements restating the results above ------------------------------------


def _scan_sql(table: str, feed: str) -> str:
    vals = FEED_VALUES[feed]
    nanfix = ", ".join(f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS {v}" for v in vals)
    if feed == "image":
        rest = ("image_id, device_id, {ts} AS timestamp_utc, timestamp_local, filename, relative_path, "
                "width_px, height_px, capture_status")
    else:
        rest = "event_id, device_id, {ts} AS timestamp_utc, timestamp_local, " + nanfix + ", sensor_status, error_code"
    return (f"SELECT source_path, line_no, {q.site('source_path')} AS site_id, upload_id, "
            + rest.format(ts=q.ts("timestamp_utc")) + f" FROM {table}")


SCAN_PM_RAW_SQL = _scan_sql("pm_readings", "pm")
SCAN_WEATHER_RAW_SQL = _scan_sql("weather_readings", "weather")
SCAN_IMAGE_MANIFEST_RAW_SQL = _scan_sql("image_manifest", "image")


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR {q.strip(c)} = '')"


def _validate_sql(table: str, feed: str) -> str:
    site = q.site("source_path")
    ins = f"lower({q.strip('site_id')})"
    mism = f"({ins} IS NOT NULL AND {ins} <> {site})"
    if feed == "image":
        cases = [(f"{q.ts('timestamp_utc')} IS NULL", "no_time"), (_blank_sql("image_id"), "no_image_id"),
                 (mism, "site_mismatch"), (f"NOT {q.good('capture_status')}", "capture_not_ok"),
                 (_blank_sql("relative_path"), "no_path")]
    else:
        nv = " AND ".join(f"({v} IS NULL OR isnan({v}))" for v in FEED_VALUES[feed])
        cases = [(f"{q.ts('timestamp_utc')} IS NULL", "no_time"), (_blank_sql("event_id"), "no_event_id"),
                 (mism, "site_mismatch"), (f"NOT {q.good('sensor_status')}", "bad_status"), (f"({nv})", "no_value")]
    reason = "CASE " + " ".join(f"WHEN {c} THEN '{n}'" for c, n in cases) + " END"
    return (f"SELECT source_path, line_no, {site} AS site_id, {q.ts('timestamp_utc')} AS timestamp_utc, "
            f"{reason} AS reason, ({reason}) IS NULL AS accepted FROM {table}")


VALIDATE_PM_ROWS_SQL = _validate_sql("pm_readings", "pm")
VALIDATE_WEATHER_ROWS_SQL = _validate_sql("weather_readings", "weather")
VALIDATE_MANIFEST_ROWS_SQL = _validate_sql("image_manifest", "image")

_FEEDS_SQL = {"pm": ("pm_readings", "sensor_status"), "weather": ("weather_readings", "sensor_status"),
              "image": ("image_manifest", "capture_status")}


def _union_sql(select: str) -> str:
    return " UNION ALL ".join(
        select.format(feed=f, table=t, status=s, site=q.site("source_path"), ts=q.ts("timestamp_utc"))
        for f, (t, s) in _FEEDS_SQL.items()
    )


def _form_sql() -> str:
    s, t = q.strip("timestamp_utc"), q.ts("timestamp_utc")
    return (
        f"CASE WHEN {s} IS NULL OR {s} = '' THEN 'null' "
        f"WHEN NOT regexp_full_match({s}, '{q.ISO_RE}') OR {t} IS NULL THEN 'invalid' "
        f"WHEN regexp_matches({s}, '[Zz]$') THEN 'z' WHEN regexp_matches({s}, '[+-]00:00$') THEN 'utc_offset' "
        f"WHEN regexp_matches({s}, '[+-]\\d\\d:\\d\\d$') THEN 'other_offset' ELSE 'naive' END"
    )


TIMESTAMP_FORM_AUDIT_SQL = (
    "SELECT feed, site_id, form, count(*) AS row_count FROM ("
    + " UNION ALL ".join(
        f"SELECT '{f}' AS feed, {q.site('source_path')} AS site_id, {_form_sql()} AS form FROM {t}"
        for f, (t, _) in _FEEDS_SQL.items()
    )
    + ") GROUP BY ALL"
)

SITE_ID_MISMATCH_REPORT_SQL = (
    "SELECT feed, folder_site, written_site_id, count(*) AS row_count FROM ("
    + _union_sql("SELECT '{feed}' AS feed, {site} AS folder_site, site_id AS written_site_id FROM {table}")
    + f") WHERE written_site_id IS NULL OR lower({q.strip('written_site_id')}) <> folder_site GROUP BY ALL"
)

STATUS_SUMMARY_DAILY_SQL = (
    f"SELECT feed, site_id, {q.local_date('t')} AS local_date, {q.norm_status('status')} AS status, "
    "count(*) AS row_count FROM ("
    + _union_sql("SELECT '{feed}' AS feed, {site} AS site_id, {ts} AS t, {status} AS status FROM {table}")
    + ") WHERE t IS NOT NULL GROUP BY ALL"
)


def _anom(v: str, n: str) -> str:
    return (f"count(*) FILTER (WHERE {v} IS NULL) AS {n}_null, count(*) FILTER (WHERE isnan({v})) AS {n}_nan, "
            f"count(*) FILTER (WHERE NOT isnan({v}) AND {v} < 0) AS {n}_negative, "
            f"count(*) FILTER (WHERE NOT isnan({v}) AND {v} >= 999.9) AS {n}_saturated")


PM_VALUE_ANOMALIES_SQL = (
    f"SELECT site_id, CAST(t AS DATE) AS day_utc, count(*) AS rows, {_anom('pm25_ug_m3', 'pm25')}, "
    f"{_anom('pm10_ug_m3', 'pm10')} FROM (SELECT * EXCLUDE (site_id), {q.site('source_path')} AS site_id, "
    f"{q.ts('timestamp_utc')} AS t FROM pm_readings) WHERE t IS NOT NULL GROUP BY site_id, CAST(t AS DATE)"
)

DUPLICATE_EVENT_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, {q.site('source_path')} AS site_id, event_id, count(*) AS copies, "
    f"count(DISTINCT upload_id) AS uploads, count(DISTINCT (timestamp_utc, {', '.join(FEED_VALUES[f])}, sensor_status)) = 1 "
    f"AS identical FROM {t} WHERE event_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"
    for f, t in (("pm", "pm_readings"), ("weather", "weather_readings"))
)

WEATHER_DOUBLE_READS_SQL = (
    f"SELECT site_id, ws AS window_start_utc, count(*) AS reads, CASE WHEN count(tc) >= 2 THEN max(tc) - min(tc) END "
    f"AS temperature_spread FROM (SELECT {q.site('source_path')} AS site_id, {q.bucket(q.ts('timestamp_utc'), 5)} AS ws, "
    f"CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS tc, {q.ts('timestamp_utc')} AS t "
    f"FROM weather_readings) WHERE t IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"
)

LATE_WRITTEN_LINES_SQL = (
    "SELECT source_path, line_no, t AS timestamp_utc, CAST(floor((epoch_us(prev) - epoch_us(t)) / 1000000) AS BIGINT) "
    "AS lag_sec FROM (SELECT source_path, line_no, t, max(t) OVER (PARTITION BY source_path ORDER BY line_no "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM (SELECT source_path, line_no, "
    f"{q.ts('timestamp_utc')} AS t FROM pm_readings) WHERE t IS NOT NULL) WHERE epoch_us(prev) - epoch_us(t) > 1000000"
)

FILTER_VALID_READINGS_SQL = (
    f"SELECT source_path, line_no, {q.site('source_path')} AS site_id, device_id, event_id, "
    f"{q.ts('timestamp_utc')} AS timestamp_utc, pm25_ug_m3, pm10_ug_m3, {q.norm_status('sensor_status')} AS sensor_status "
    f"FROM pm_readings WHERE {q.good('sensor_status')} AND {q.ts('timestamp_utc')} IS NOT NULL"
)

DEDUPE_RETRIED_READINGS_SQL = (
    "SELECT source_path, line_no, upload_id, site_id, event_id, timestamp_utc, pm25_ug_m3, pm10_ug_m3, sensor_status "
    f"FROM (SELECT p.*, {q.site('p.source_path')} AS site_id2, row_number() OVER (PARTITION BY {q.site('p.source_path')}, "
    "p.event_id ORDER BY u.landed_at IS NULL, u.landed_at, p.upload_id, p.line_no, p.source_path) AS rn "
    "FROM pm_readings p LEFT JOIN uploads u USING (upload_id)) x "
    "WHERE event_id IS NULL OR rn = 1"
).replace("SELECT source_path, line_no, upload_id, site_id,", "SELECT source_path, line_no, upload_id, site_id2 AS site_id,")
