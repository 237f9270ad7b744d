"""Streaming jobs over landed readings and capture logs.

Windowed jobs use event-time watermarks and append mode: a window is emitted once,
when the watermark (latest reading time seen minus the allowed delay) passes its end,
and rows arriving for an already closed window are dropped. ``run_until_drained`` moves the
watermark once per micro-batch, ``run_windows`` once per upload, however many uploads a
micro-batch holds. It, de-duplication, validation and log errors use ``foreachBatch`` with
writes keyed by batch id, so a replayed batch replaces its own output instead of adding to
it. Every query keeps its progress in a checkpoint folder and resumes from it after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorfuse.functions.stats import micros, nan_to_null, rounded_ratio
from sensorfuse.functions.text import folder_site
from sensorfuse.functions.timefn import MICROS_PER_MINUTE, parse_utc, plus_minutes, window_start
from sensorfuse.operators import logs, quality
from sensorfuse.session import kept, path_exists

KEY = ["site_id", "window_start_utc"]


# What a table gathers from the readings of a window: by column, an aggregate that also merges its own
# results (a sum of sums, the smallest of the smallest), and what one reading adds to it.
Measures = dict[str, tuple[Callable[[Column], Column], Column]]


def _with_time(readings: DataFrame) -> DataFrame:
    """Readings with their UTC time ``ts``, which is parsed unless they have it."""
    return readings if "ts" in readings.columns else readings.withColumn("ts", parse_utc("timestamp_utc"))


def _merged(measures: Measures, columns: list[str]) -> list[Column]:
    """The aggregates of readings, or of rows that have gathered the measures before."""
    return [merge(F.col(name) if name in columns else value).alias(name) for name, (merge, value) in measures.items()]


def gather_readings(readings: DataFrame, measures: Measures, width_minutes: int) -> DataFrame:
    """One row per upload, file and window, from which the same windows are made as from the readings.

    ``ts`` is the latest time of these readings, null for those without a time.
    """
    timed = _with_time(readings)
    start = window_start("ts", width_minutes).alias("window_start_utc")
    found = timed.groupBy("feed", "upload_id", "landed_at", "source_path", start)
    return found.agg(F.max("ts").alias("ts"), *_merged(measures, timed.columns)).drop("window_start_utc")


def _windows(readings: DataFrame, measures: Measures, width_minutes: int, delay_minutes: int) -> DataFrame:
    """The measures of each folder site and window ``win``, from readings or gathered readings."""
    timed = _with_time(readings).withColumn("site_id", folder_site("source_path")).where(F.col("ts").isNotNull())
    win = F.window("ts", f"{width_minutes} minutes").alias("win")
    timed = timed.withWatermark("ts", f"{delay_minutes} minutes")
    return timed.groupBy("site_id", win).agg(*_merged(measures, timed.columns))


def _count(feed: str, col: str | None = None) -> tuple:
    """The readings of a feed, or those that have a value in ``col``."""
    counted = F.col("feed") == feed
    return F.sum, F.when(counted & F.col(col).isNotNull() if col else counted, 1).otherwise(0)


def _totals(feed: str, *cols: str) -> Measures:
    """What ``_mean`` takes for each of the columns."""
    found = {}
    for col in cols:
        m = F.when(F.col("feed") == feed, micros(col))
        found |= {f"{col}_total": (F.sum, m), f"{col}_values": (F.sum, m.isNotNull().cast("long"))}
    return found


def _mean(col: str) -> Column:
    return rounded_ratio(F.col(f"{col}_total"), F.col(f"{col}_values"))


def _first(feed: str, name: str, *cols: str) -> tuple:
    """The feed's reading with the smallest id, those without one last, and equal ids by their place in the files."""
    order = [F.col(name).isNull().alias("unknown"), F.col(name).alias("id"), "source_path", "line_no"]
    return F.min, F.when(F.col("feed") == feed, F.struct(*order, *cols))


def fused_measures(width_minutes: int) -> Measures:
    """What ``fuse_stream`` gathers at this grain."""
    measures = _totals("pm", "pm25_ug_m3", "pm10_ug_m3") | {
        "pm_rows": _count("pm"), "pm_sensor_count": _count("pm", "event_id"), "image_rows": _count("image"),
    }
    weather = ("temperature_c", "humidity_pct", "pressure_hpa")
    if width_minutes == 5:
        return measures | {"w": _first("weather", "event_id", *weather), "i": _first("image", "image_id", "relative_path")}
    return measures | _totals("weather", *weather) | {
        "weather_ids": _count("weather", "event_id"), "weather_rows": _count("weather"), "image_count": _count("image", "image_id"),
    }


def fuse_stream(readings: DataFrame, width_minutes: int, delay_minutes: int = 10) -> DataFrame:
    """Streaming fusion at 5-minute or hourly grain, one row per closed window with PM rows.

    All feeds share one watermark. At the 5-minute grain the weather values are those
    of the row with the smallest event id and the image is the one with the smallest
    image id, since a stream has no file order; record ids are not assigned.
    """
    g = _windows(readings, fused_measures(width_minutes), width_minutes, delay_minutes)
    g = g.where(F.col("pm_rows") > 0).withColumn("window_start_utc", F.col("win.start"))
    end = plus_minutes("window_start_utc", width_minutes)
    head = ["site_id", "window_start_utc", end.alias("window_end_utc"), end.alias("anchor_timestamp_utc")]
    means = [_mean("pm25_ug_m3").alias("pm25_mean_ug_m3"), _mean("pm10_ug_m3").alias("pm10_mean_ug_m3")]
    if width_minutes == 5:
        return g.select(
            *head, F.col("i.id").alias("image_id"), F.col("i.relative_path").alias("relative_path"), *means,
            nan_to_null(F.col("w.temperature_c")).alias("temperature_c"), nan_to_null(F.col("w.humidity_pct")).alias("humidity_pct"),
            nan_to_null(F.col("w.pressure_hpa")).alias("pressure_hpa"), "pm_sensor_count",
            (F.col("image_rows") > 0).alias("image_available"),
        )
    has_wx = F.col("weather_rows") > 0
    return g.select(
        *head, "image_count", *means, _mean("temperature_c").alias("temperature_mean_c"),
        _mean("humidity_pct").alias("humidity_mean_pct"), _mean("pressure_hpa").alias("pressure_mean_hpa"), "pm_sensor_count",
        F.when(has_wx, F.col("weather_ids")).alias("weather_sensor_count"), (F.col("image_count") > 0).alias("image_available"),
    )


def alert_measures() -> Measures:
    """What ``pm_alerts`` gathers."""
    return _totals("pm", "pm25_ug_m3") | {"pm_rows": _count("pm")}


def pm_alerts(readings: DataFrame, threshold: float, delay_minutes: int = 10) -> DataFrame:
    """One alert per site and closed UTC hour whose PM2.5 mean is strictly above ``threshold``."""
    g = _windows(readings.where(F.col("feed") == "pm"), alert_measures(), 60, delay_minutes)
    g = g.withColumn("pm25_mean_ug_m3", _mean("pm25_ug_m3"))
    return g.where(F.col("pm25_mean_ug_m3") > threshold).select(
        "site_id", F.col("win.start").alias("window_start_utc"), "pm25_mean_ug_m3", "pm_rows"
    )


# A state store on the executors' disks, which uploads only what a micro-batch changed.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for queries started within the block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_until_drained(df: DataFrame, sink: str, checkpoint: str, mode: str = "append", state_partitions: int | None = None) -> None:
    """Process everything available into a Parquet sink, then stop.

    A new checkpoint keeps its state in ``state_partitions``, by default as many as shuffles have.
    Each micro-batch visits all of them, so small streams run faster with few.

    ``df`` has one stateful operator. Late rows are judged by the watermark that the
    previous micro-batch left, not by the one before it, as Spark does for several.
    """
    values = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
    if state_partitions:
        values["spark.sql.shuffle.partitions"] = str(state_partitions)
    with _settings(df.sparkSession, values):
        q = (df.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(sink))
        q.awaitTermination()


def _batch_writer(fn, out_root: str):
    """Wrap a per-batch function so each batch's output lands in its own batch_id partition.

    Naming that folder spares the sort by partition columns.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parts = fn(batch, batch_id)
        for name, part in parts.items():
            part.write.mode("overwrite").parquet(f"{out_root}/{name}/batch_id={batch_id}")
        for part in parts.values():
            part.unpersist()
    return write


def run_batches(df: DataFrame, fn, out_root: str, checkpoint: str, mode: str = "append", state_partitions: int | None = None) -> None:
    """Process everything available, writing what ``fn`` makes of each micro-batch; state is kept on disk.

    ``state_partitions`` is as for ``run_until_drained``.
    """
    values = DISK_STATE | ({"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {})
    with _settings(df.sparkSession, values):
        q = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
             .foreachBatch(_batch_writer(fn, out_root)).trigger(availableNow=True).start())
        q.awaitTermination()


def run_windows(readings: DataFrame, fuse: Callable[[DataFrame], DataFrame], width_minutes: int, out_root: str,
                checkpoint: str, delay_minutes: int = 10, measures: Measures | None = None) -> None:
    """Process everything available; ``fuse`` makes the table ``windows`` from the readings of closed windows.

    Uploads arrive whole and in landing order (ties by upload id, unknown landing times last).
    Each moves the watermark for the uploads after it, also within a micro-batch. The readings
    of windows that are still open are kept in the table ``open``, by batch. The latest reading
    is always one of them, so this table holds the watermark too.

    With ``measures``, those that ``fuse`` takes, the readings are gathered by upload and window
    as they are read, and only that is kept. A checkpoint is resumed with the measures it began with.
    """
    spark, time = readings.sparkSession, F.unix_micros("ts")
    end = F.unix_micros(plus_minutes(window_start("ts", width_minutes), width_minutes))
    delay = delay_minutes * MICROS_PER_MINUTE
    held = (gather_readings(readings, measures, width_minutes) if measures else readings).schema

    def take_up(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        # written before any filter, so that each time is parsed once
        taken = gather_readings(batch, measures, width_minutes) if measures else _with_time(batch)
        new = kept(taken, "readings").where(F.col("ts").isNotNull())
        last = f"{out_root}/open/batch_id={batch_id - 1}"
        before = batch.sparkSession.read.schema(held).parquet(last) if path_exists(spark, last) else new.select(held.names).limit(0)
        waiting = _with_time(before)
        seen = F.lit(waiting.agg(F.max(time)).first()[0]).cast("long")
        # one row per upload of the micro-batch
        uploads = kept(new.groupBy("landed_at", "upload_id").agg(F.max(time).alias("latest")), "watermarks")
        earlier = Window.orderBy(F.col("landed_at").isNull(), "landed_at", "upload_id").rowsBetween(Window.unboundedPreceding, -1)
        marks = uploads.select(
            F.col("landed_at").alias("landed"), F.col("upload_id").alias("upload"),
            (F.greatest(F.max("latest").over(earlier), seen) - delay).alias("mark"),
        )
        same = F.col("landed_at").eqNullSafe(F.col("landed")) & F.col("upload_id").eqNullSafe(F.col("upload"))
        in_time = new.join(F.broadcast(marks), same).where(F.col("mark").isNull() | (end > F.col("mark")))
        now = F.lit(uploads.select(F.greatest(F.max("latest"), seen) - delay).first()[0]).cast("long")
        rows = waiting.unionByName(in_time.select(waiting.columns))
        return {"windows": fuse(rows.where(end <= now)), "open": rows.where(end > now).select(held.names)}

    run_batches(readings, take_up, out_root, checkpoint)


DEDUPE_COLUMNS = ["source_path", "line_no", "upload_id", "site_id", "event_id", "timestamp_utc", "pm25_ug_m3",
                  "pm10_ug_m3", "sensor_status"]


def first_copies(readings: DataFrame) -> DataFrame:
    """PM rows without those that repeat a site and event id seen before (update mode).

    Within a micro-batch the copy from the earliest landed upload wins (ties by upload id,
    then line; an unknown landing time sorts last). Rows without an event id always pass.
    The state holds one row per site and event id for as long as the stream lives, so
    retries are caught however late they are. A key is new if every copy of it carries the
    time of this micro-batch, which Spark keeps in the checkpoint and uses again in a replay.
    """
    now = F.current_timestamp()
    rows = readings.where(F.col("feed") == "pm").withColumns({"site_id": folder_site("source_path"), "seen_at": now})
    # the order and the row share their columns, as the state holds them for every key
    order = [F.col("landed_at").isNull().alias("unknown_landing"), "landed_at", "upload_id", "line_no", "source_path"]
    others = [c for c in DEDUPE_COLUMNS if c not in ("site_id", "event_id", *order[1:])]
    keyed = rows.where(F.col("event_id").isNotNull()).groupBy("site_id", "event_id").agg(
        F.min(F.struct(*order, *others)).alias("first"), F.min("seen_at").alias("oldest"), F.max("seen_at").alias("newest")
    )
    new = keyed.where((F.col("oldest") == now) & (F.col("newest") == now)).select("site_id", "event_id", "first.*")
    return new.select(*DEDUPE_COLUMNS).unionByName(rows.where(F.col("event_id").isNull()).select(*DEDUPE_COLUMNS))


def validate_batch(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    v = kept(quality.validate_rows(batch.where(F.col("feed") == "pm"), "pm"), "validated")
    return {"clean": v.where("accepted"), "quarantine": v.where("NOT accepted")}


def log_errors(lines: DataFrame) -> DataFrame:
    """ERROR lines per site, feed and UTC hour, with the first error's message (update mode)."""
    errs = logs.parse_capture_logs(lines).where(F.col("level") == "ERROR")
    return errs.groupBy("site_id", "feed", F.window("time_utc", "60 minutes").alias("win")).agg(
        F.count(F.lit(1)).alias("error_lines"),
        F.min(F.struct("time_utc", "log_path", "line_no", "message")).alias("first"),
    ).select("site_id", "feed", F.col("win.start").alias("window_start_utc"), "error_lines",
             F.col("first.message").alias("first_message"), F.col("first").alias("first_key"))


def latest_versions(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """Latest row per key in an update-mode output kept as one partition per batch."""
    df = spark.read.parquet(path)
    return df.groupBy(*key).agg(F.max_by(F.struct(*[c for c in df.columns if c not in key]), "batch_id").alias("r")).select(
        *key, "r.*"
    ).drop("batch_id")
