"""Capture-log parsing and the reports built on it.

A log line is ``YYYY-MM-DD HH:MM:SS LEVEL message`` in local time without an offset.
Parsing is a projection over the lines (regular expressions run inside whole-stage
code generation); reports then aggregate on (site, feed, day) keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfuse.functions import sqltext as q
from sensorfuse.functions.text import folder_site, is_good_status
from sensorfuse.functions.timefn import DEFAULT_LOCAL_OFFSET_MINUTES, local_date, parse_utc

LINE_RE = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) (INFO|WARNING|ERROR)(?: (.*))?$"
TOKEN_RE = r"^[A-Za-z0-9_]+="


def parse_capture_logs(logs: DataFrame, offset_minutes: int = DEFAULT_LOCAL_OFFSET_MINUTES) -> DataFrame:
    """One row per well-formed line: site, device, feed, UTC time, level, message, key=value fields."""
    line = F.regexp_replace("line", r"\s+$", "")
    parsed = logs.select("log_path", "line_no", line.alias("l")).where(F.col("l").rlike(LINE_RE))
    local = F.try_to_timestamp(F.regexp_extract("l", LINE_RE, 1), F.lit("yyyy-MM-dd HH:mm:ss"))
    # a line with an impossible date is no log line
    parsed = parsed.where(local.isNotNull())
    parts = F.split("log_path", "/")
    file_name = F.element_at(parts, -1)
    after_logs = F.element_at(parts, F.array_position(parts, "logs").cast("int") + 1)
    message = F.trim(F.regexp_extract("l", LINE_RE, 3))
    tokens = F.filter(F.split(message, r"\s+"), lambda t: t.rlike(TOKEN_RE))
    keys = F.transform(tokens, lambda t: F.substring_index(t, "=", 1))
    vals = F.transform(tokens, lambda t: F.regexp_replace(t, r"^[A-Za-z0-9_]+=", ""))
    return parsed.select(
        "log_path", "line_no", folder_site("log_path").alias("site_id"),
        F.when(F.array_position(parts, "logs") > 0, after_logs).alias("device"),
        F.regexp_replace(file_name, r"_capture\.log$", "").alias("feed"),
        (local - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(offset_minutes))).alias("time_utc"),
        F.regexp_extract("l", LINE_RE, 2).alias("level"),
        message.alias("message"),
        F.regexp_extract("l", LINE_RE, 1).alias("local_text"),
        keys.alias("k"), vals.alias("v"),
    ).select(
        "log_path", "line_no", "site_id", "device", "feed", "time_utc", "level", "message",
        _last_wins_map(F.col("k"), F.col("v")).alias("fields"), "local_text",
    )


def _last_wins_map(keys: F.Column, vals: F.Column) -> F.Column:
    """map_from_arrays keeping, for a repeated key, its last value."""
    idx = F.sequence(F.lit(1), F.greatest(F.size(keys), F.lit(1)))
    keep = F.filter(idx, lambda i: (i <= F.size(keys)) & ~F.array_contains(F.slice(keys, i + 1, F.size(keys) + 1), F.element_at(keys, i)))
    return F.map_from_arrays(F.transform(keep, lambda i: F.element_at(keys, i)), F.transform(keep, lambda i: F.element_at(vals, i)))


def _parsed(logs: DataFrame) -> DataFrame:
    return parse_capture_logs(logs)


def log_level_summary(logs: DataFrame) -> DataFrame:
    p = _parsed(logs)
    return p.groupBy("site_id", "feed", F.to_date(F.substring("local_text", 1, 10)).alias("local_date"), "level").agg(
        F.count(F.lit(1)).alias("lines")
    )


def capture_service_restarts(logs: DataFrame) -> DataFrame:
    p = _parsed(logs)
    return p.groupBy("log_path", F.to_date(F.substring("local_text", 1, 10)).alias("local_date")).agg(
        F.count(F.when(F.lower("message").endswith("service started"), 1)).alias("starts"),
        F.count(F.when(F.col("level") == "ERROR", 1)).alias("failures"),
        F.min("time_utc").alias("first_line_utc"), F.max("time_utc").alias("last_line_utc"),
    )


def reconcile_logs_with_readings(logs: DataFrame, pm: DataFrame, weather: DataFrame) -> DataFrame:
    keys = ["site_id", "feed", "local_date"]
    logged = (
        _parsed(logs).where((F.col("level") == "INFO") & F.col("feed").isin("pm", "weather")
                            & F.col("message").startswith("Read successful"))
        .groupBy("site_id", "feed", F.to_date(F.substring("local_text", 1, 10)).alias("local_date"))
        .agg(F.count(F.lit(1)).alias("logged_reads"))
    )

    def raw(df: DataFrame, feed: str) -> DataFrame:
        return df.where(is_good_status("sensor_status")).select(
            folder_site("source_path").alias("site_id"), F.lit(feed).alias("feed"),
            parse_utc("timestamp_utc").alias("ts"),
        ).where(F.col("ts").isNotNull())

    good = raw(pm, "pm").unionByName(raw(weather, "weather")).groupBy(
        "site_id", "feed", local_date("ts").alias("local_date")
    ).agg(F.count(F.lit(1)).alias("raw_good_rows"))
    j = logged.join(good, keys, "full")
    a, b = F.coalesce("logged_reads", F.lit(0)), F.coalesce("raw_good_rows", F.lit(0))
    return j.select(*keys, a.alias("logged_reads"), b.alias("raw_good_rows"), (a - b).alias("difference")).where(
        (F.col("logged_reads") > 0) | (F.col("raw_good_rows") > 0)
    )


def log_saved_images_unlisted(logs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Images the camera logs say were saved but that no manifest row names."""
    from sensorfuse.functions.text import resolve_path

    saved = _parsed(logs).where((F.col("feed") == "image") & F.col("message").contains("image saved ")).select(
        F.trim(F.expr("substring(message, instr(message, 'image saved ') + 12)")).alias("saved_path"),
        "site_id", "time_utc",
    )
    listed = manifest.select(F.regexp_replace(resolve_path("", "relative_path"), "^/+", "").alias("saved_path")).where(
        F.col("saved_path").isNotNull()
    )
    return saved.join(listed, "saved_path", "left_anti").groupBy("saved_path").agg(
        F.min("site_id").alias("site_id"), F.min("time_utc").alias("first_log_time"), F.count(F.lit(1)).alias("log_lines")
    )


# ---- DuckDB statements restating the results above ------------------------------------

_L = "regexp_replace(line, '\\s+$', '')"
_PARSED_SQL = (
    f"SELECT log_path, line_no, split_part(log_path, '/', 1) AS site_id, "
    "CASE WHEN list_position(string_split(log_path, '/'), 'logs') > 0 THEN string_split(log_path, '/')"
    "[list_position(string_split(log_path, '/'), 'logs') + 1] END AS device, "
    "regexp_replace(string_split(log_path, '/')[-1], '_capture\\.log$', '') AS feed, "
    f"try_strptime(regexp_extract(l, '{LINE_RE}', 1), '%Y-%m-%d %H:%M:%S') - INTERVAL 330 MINUTE AS time_utc, "
    f"regexp_extract(l, '{LINE_RE}', 2) AS level, trim(regexp_extract(l, '{LINE_RE}', 3)) AS message, "
    f"CAST(left(l, 10) AS DATE) AS local_date FROM (SELECT *, {_L} AS l FROM capture_logs) WHERE regexp_matches(l, '{LINE_RE}')"
)

LOG_LEVEL_SUMMARY_SQL = f"SELECT site_id, feed, local_date, level, count(*) AS lines FROM ({_PARSED_SQL}) GROUP BY ALL"

CAPTURE_SERVICE_RESTARTS_SQL = (
    "SELECT log_path, local_date, count(*) FILTER (WHERE ends_with(lower(message), 'service started')) AS starts, "
    "count(*) FILTER (WHERE level = 'ERROR') AS failures, min(time_utc) AS first_line_utc, max(time_utc) AS last_line_utc "
    f"FROM ({_PARSED_SQL}) GROUP BY ALL"
)

RECONCILE_LOGS_WITH_READINGS_SQL = (
    "SELECT site_id, feed, local_date, coalesce(a, 0) AS logged_reads, coalesce(b, 0) AS raw_good_rows, "
    "coalesce(a, 0) - coalesce(b, 0) AS difference FROM (SELECT site_id, feed, local_date, count(*) AS a FROM "
    f"({_PARSED_SQL}) WHERE level = 'INFO' AND feed IN ('pm', 'weather') AND starts_with(message, 'Read successful') "
    "GROUP BY ALL) FULL JOIN (SELECT site_id, feed, local_date, count(*) AS b FROM ("
    + " UNION ALL ".join(
        f"SELECT {q.site('source_path')} AS site_id, '{f}' AS feed, {q.local_date(q.ts('timestamp_utc'))} AS local_date "
        f"FROM {t} WHERE {q.good('sensor_status')} AND {q.ts('timestamp_utc')} IS NOT NULL"
        for f, t in (("pm", "pm_readings"), ("weather", "weather_readings"))
    )
    + ") GROUP BY ALL) USING (site_id, feed, local_date)"
)
