"""Image manifest work: path resolution, file linking, daytime flags and image gaps.

Files are matched by exact path equality, so linking is an equi-join of the manifest
with the file listing (both grow with the data; Spark chooses the strategy, and AQE
can broadcast a side only when its runtime size is small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.functions import sqltext as q
from sensorfuse.functions.stats import nan_to_null
from sensorfuse.functions.text import folder_site, is_good_status, resolve_path
from sensorfuse.functions.timefn import is_daytime, local_date, local_hour, local_wall_time, parse_utc
from sensorfuse.operators.analytics import timed_pm

# Root of the image store as the file listing names it.
DEFAULT_IMAGE_ROOT = "file:/srv/fieldlab"


def resolve_image_paths(manifest: DataFrame, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    return manifest.select("source_path", "line_no", "image_id", resolve_path(root, "relative_path").alias("resolved_path"))


def link_image_files(manifest: DataFrame, files: DataFrame, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    listed = files.select(F.col("path").alias("resolved_path"), F.col("length").alias("length_bytes"),
                          F.col("modification_time").alias("modified_at"), F.lit(True).alias("found"))
    resolved = resolve_image_paths(manifest, root)
    # rows without a path match nothing, and would all meet in one task of the join
    pathless = resolved.where("resolved_path is null")
    linked = resolved.where("resolved_path is not null").join(listed, "resolved_path", "left")
    return linked.unionByName(pathless, allowMissingColumns=True).select(
        "source_path", "line_no", "image_id", "resolved_path", F.coalesce("found", F.lit(False)).alias("file_exists"),
        "length_bytes", "modified_at",
    )


def image_air_labels(manifest: DataFrame, files: DataFrame, pm: DataFrame, weather: DataFrame, minutes: int = 5,
                     root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    """Mean PM2.5 and nearest humidity within ``minutes`` of each stored picture that a good capture refers to.

    Pictures and readings meet by site and by time slots of that length, so a picture is
    compared with the readings of three slots only.
    """
    captures = manifest.where(is_good_status("capture_status")).select(
        resolve_path(root, "relative_path").alias("path"), parse_utc("timestamp_utc").alias("taken_utc"),
        "source_path", "line_no", folder_site("source_path").alias("site_id"), "image_id",
    ).where("path is not null and taken_utc is not null")
    first = captures.groupBy("path").agg(F.min(F.struct("taken_utc", "source_path", "line_no", "site_id", "image_id")).alias("first"))
    pictures = first.join(files.where("length > 0").select("path"), "path").select("path", "first.site_id", "first.image_id", "first.taken_utc")
    width = minutes * 60_000_000

    def slot(time: str) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(width))

    around = pictures.select("path", "site_id", "taken_utc", F.explode(F.sequence(slot("taken_utc") - 1, slot("taken_utc") + 1)).alias("slot"))
    apart = F.abs(F.unix_micros("ts") - F.unix_micros("taken_utc"))

    def near(readings: DataFrame) -> DataFrame:
        return around.join(readings.withColumn("slot", slot("ts")), ["site_id", "slot"]).withColumn("apart", apart).where(F.col("apart") <= width)

    particles = near(timed_pm(pm).where("pm25 is not null")).groupBy("path").agg(F.count("*").alias("pm25_n"), F.avg("pm25").alias("pm25_mean_ug_m3"))
    moist = weather.where(is_good_status("sensor_status") & nan_to_null("humidity_pct").isNotNull()).select(
        folder_site("source_path").alias("site_id"), parse_utc("timestamp_utc").alias("ts"), "source_path", "line_no", "humidity_pct")
    nearest = near(moist).groupBy("path").agg(F.min(F.struct("apart", "ts", "source_path", "line_no", "humidity_pct")).alias("nearest"))
    return pictures.join(particles, "path", "left").join(nearest, "path", "left").select(
        "path", "site_id", "image_id", "taken_utc", F.coalesce("pm25_n", F.lit(0)).alias("pm25_n"), "pm25_mean_ug_m3",
        F.col("nearest.humidity_pct").alias("humidity_pct"),
    )


def orphan_image_files(manifest: DataFrame, files: DataFrame, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    refs = resolve_image_paths(manifest, root).select(F.col("resolved_path").alias("path")).where(F.col("path").isNotNull())
    prefix = root.rstrip("/") + "/"
    site = F.substring_index(F.expr(f"substring(path, {len(prefix) + 1})"), "/", 1)
    return files.join(refs, "path", "left_anti").select(
        "path", F.when(F.col("path").startswith(prefix), site).alias("site_id"), "length", "modification_time"
    )


def image_inventory_daily(manifest: DataFrame, files: DataFrame, root: str = DEFAULT_IMAGE_ROOT) -> DataFrame:
    rows = manifest.select(
        folder_site("source_path").alias("site_id"), parse_utc("timestamp_utc").alias("ts"),
        is_good_status("capture_status").alias("ok"), resolve_path(root, "relative_path").alias("path"),
    ).where(F.col("ts").isNotNull())
    listed = files.select("path", F.col("length").alias("length_bytes"), F.lit(True).alias("file_exists"))
    j = rows.where("path is not null").join(listed, "path", "left").unionByName(rows.where("path is null"), allowMissingColumns=True)
    return j.groupBy("site_id", local_date("ts").alias("local_date")).agg(
        F.count(F.lit(1)).alias("captures"), F.count(F.when(F.col("ok"), 1)).alias("ok_captures"),
        F.count(F.when(F.col("file_exists"), 1)).alias("with_file"),
        F.count(F.when(F.col("length_bytes") == 0, 1)).alias("empty_files"),
    )


def flag_daytime(manifest: DataFrame) -> DataFrame:
    ts = F.col("timestamp_utc")
    return manifest.select(
        "source_path", "line_no", folder_site("source_path").alias("site_id"), "image_id",
        parse_utc("timestamp_utc").alias("timestamp_utc"),
    ).select("*", local_wall_time(ts).alias("local_time"), local_date(ts).alias("local_date"),
             local_hour(ts).alias("local_hour"), is_daytime(ts).alias("daytime"))


def night_captures(manifest: DataFrame) -> DataFrame:
    rows = flag_daytime(manifest.where(is_good_status("capture_status"))).where(
        F.col("timestamp_utc").isNotNull() & ~F.col("daytime")
    )
    return rows.groupBy("site_id", "local_date").agg(
        F.count(F.lit(1)).alias("night_count"), F.min("local_time").alias("first_local_time"),
        F.max("local_time").alias("last_local_time"),
    )


def daytime_image_gaps(pm: DataFrame, manifest: DataFrame) -> DataFrame:
    """Daytime local hours with PM rows but no good capture, per site and local day."""
    keys = ["site_id", "local_date", "local_hour"]

    def hourly(df: DataFrame) -> DataFrame:
        t = parse_utc("timestamp_utc")
        return df.select(folder_site("source_path").alias("site_id"), t.alias("ts"), "*").where(F.col("ts").isNotNull()) \
            .withColumn("local_date", local_date("ts")).withColumn("local_hour", local_hour("ts")) \
            .where(F.col("local_hour").between(6, 17))

    p = hourly(pm.select("source_path", "timestamp_utc")).groupBy(*keys).agg(F.count(F.lit(1)).alias("pm_rows"))
    i = hourly(manifest.select("source_path", "timestamp_utc", "capture_status")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("image_rows"), F.count(F.when(is_good_status("capture_status"), 1)).alias("good")
    )
    return p.join(i, keys, "left").where(F.coalesce("good", F.lit(0)) == 0).select(
        *keys, "pm_rows", F.coalesce("image_rows", F.lit(0)).alias("image_rows")
    )


# ---- DuckDB statements restating the results above ------------------------------------


def _resolve_sql(root: str, col: str = "relative_path") -> str:
    p = q.strip(col)
    rel = f"array_to_string(list_filter(string_split({p}, '/'), lambda x: x <> '.' AND x <> ''), '/')"
    return (f"CASE WHEN {p} IS NULL OR {p} = '' THEN NULL WHEN starts_with({p}, '/') THEN {p} "
            f"WHEN {rel} = '' THEN '{root}' ELSE '{root}/' || {rel} END")


RESOLVE_IMAGE_PATHS_SQL = (
    f"SELECT source_path, line_no, image_id, {_resolve_sql(DEFAULT_IMAGE_ROOT)} AS resolved_path FROM image_manifest"
)

LINK_IMAGE_FILES_SQL = (
    "SELECT m.source_path, m.line_no, m.image_id, m.resolved_path, f.path IS NOT NULL AS file_exists, "
    f"f.length AS length_bytes, f.modification_time AS modified_at FROM ({RESOLVE_IMAGE_PATHS_SQL}) m "
    "LEFT JOIN image_files f ON f.path = m.resolved_path"
)

ORPHAN_IMAGE_FILES_SQL = (
    f"SELECT path, CASE WHEN starts_with(path, '{DEFAULT_IMAGE_ROOT}/') THEN split_part(substr(path, "
    f"{len(DEFAULT_IMAGE_ROOT) + 2}), '/', 1) END AS site_id, length, modification_time FROM image_files "
    f"WHERE path NOT IN (SELECT resolved_path FROM ({RESOLVE_IMAGE_PATHS_SQL}) WHERE resolved_path IS NOT NULL)"
)

IMAGE_INVENTORY_DAILY_SQL = (
    f"SELECT {q.site('m.source_path')} AS site_id, {q.local_date(q.ts('m.timestamp_utc'))} AS local_date, count(*) AS captures, "
    f"count(*) FILTER (WHERE {q.good('m.capture_status')}) AS ok_captures, count(*) FILTER (WHERE l.file_exists) AS with_file, "
    f"count(*) FILTER (WHERE l.length_bytes = 0) AS empty_files FROM image_manifest m JOIN ({LINK_IMAGE_FILES_SQL}) l "
    f"ON l.source_path = m.source_path AND l.line_no = m.line_no WHERE {q.ts('m.timestamp_utc')} IS NOT NULL GROUP BY ALL"
)

_T = q.ts("timestamp_utc")
FLAG_DAYTIME_SQL = (
    f"SELECT source_path, line_no, {q.site('source_path')} AS site_id, image_id, {_T} AS timestamp_utc, "
    f"{_T} + INTERVAL 330 MINUTE AS local_time, {q.local_date(_T)} AS local_date, {q.local_hour(_T)} AS local_hour, "
    f"{q.local_hour(_T)} BETWEEN 6 AND 17 AS daytime FROM image_manifest"
)

NIGHT_CAPTURES_SQL = (
    "SELECT site_id, local_date, count(*) AS night_count, min(local_time) AS first_local_time, "
    f"max(local_time) AS last_local_time FROM ({FLAG_DAYTIME_SQL} WHERE {q.good('capture_status')}) "
    "WHERE timestamp_utc IS NOT NULL AND NOT daytime GROUP BY ALL"
)


def _hour_rows_sql(table: str, extra: str = "") -> str:
    return (f"SELECT {q.site('source_path')} AS site_id, {q.local_date(_T)} AS local_date, {q.local_hour(_T)} AS local_hour"
            f"{extra} FROM {table} WHERE {_T} IS NOT NULL AND {q.local_hour(_T)} BETWEEN 6 AND 17")


DAYTIME_IMAGE_GAPS_SQL = (
    "SELECT p.site_id, p.local_date, p.local_hour, p.pm_rows, coalesce(i.image_rows, 0) AS image_rows FROM "
    f"(SELECT site_id, local_date, local_hour, count(*) AS pm_rows FROM ({_hour_rows_sql('pm_readings')}) GROUP BY ALL) p "
    f"LEFT JOIN (SELECT site_id, local_date, local_hour, count(*) AS image_rows, count(*) FILTER (WHERE g) AS good FROM "
    f"({_hour_rows_sql('image_manifest', ', ' + q.good('capture_status') + ' AS g')}) GROUP BY ALL) i "
    "USING (site_id, local_date, local_hour) WHERE coalesce(i.good, 0) = 0"
)
