"""Raw feed files as collectors write them: one JSON object per line.

Files lie at ``<root>/<site>/raw/<file>.jsonl``; the start of the file name tells the feed.
Lines end in LF or CRLF and are numbered from 1, blank ones included. Large files are read
in splits, once; line numbers come from each split's number of lines.
"""

from __future__ import annotations

import json
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from sensorfuse.functions.stats import nan_to_null
from sensorfuse.functions.text import folder_site
from sensorfuse.functions.timefn import parse_utc
from sensorfuse.session import kept, prepare, ship_package
from sensorfuse.sources import schemas

FEEDS = {"pm_sensor_raw": "pm", "weather_sensor_raw": "weather", "image_manifest": "image"}
FIELDS = {f.name: f.dataType for s in (schemas.PM_JSON, schemas.WEATHER_JSON, schemas.MANIFEST_JSON) for f in s if f.name != "site_id"}
COLUMNS = ["event_id", "image_id", "device_id", "timestamp_utc", "timestamp_local", "pm25_ug_m3", "pm10_ug_m3", "temperature_c",
           "humidity_pct", "pressure_hpa", "sensor_status", "error_code", "filename", "relative_path", "width_px", "height_px",
           "capture_status"]


def is_object(line: str) -> bool | None:
    """Whether a line is exactly one JSON object; null for a blank line."""
    if not line.strip():
        return None
    try:
        return isinstance(json.loads(line.strip()), dict)
    except (ValueError, RecursionError):
        return False


def _feed(path: str) -> Column:
    """The feed that a file's name tells."""
    name, feed = F.substring_index(path, "/", -1), F.lit(None).cast("string")
    for start, kind in FEEDS.items():
        feed = F.when(name.startswith(start), kind).otherwise(feed)
    return feed


def _checked(lines: DataFrame) -> DataFrame:
    """Add ``sound`` to rows with a ``line``, and drop blank lines' text."""
    ship_package(lines.sparkSession)

    @F.arrow_udf("boolean")
    def sound(texts: pa.Array) -> pa.Array:
        return pa.array([is_object(t) for t in texts.to_pylist()], pa.bool_())

    return lines.withColumn("sound", sound("line"))


def broken_files(files: DataFrame) -> DataFrame:
    """Per file (``path``, ``content``): its lines, those a strict read would fail on, and the first of them."""
    lines = _checked(files.select("path", F.posexplode(F.split("content", "\n")).alias("place", "line")))
    bad = F.col("sound") == F.lit(False)
    return lines.groupBy("path").agg(
        F.count("sound").alias("lines"), F.count(F.when(bad, 1)).alias("bad_lines"),
        F.min(F.when(bad, F.col("place").cast("long") + 1)).alias("first_bad_line"),
    ).select("path", folder_site("path").alias("site_id"), "lines", "bad_lines", "first_bad_line")


def read_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of all feed files below ``root``; a malformed line or time fails the job."""
    prepare(spark)
    # Spark gives paths percent-encoded, but for plus signs, which decoding would turn into blanks
    path = F.url_decode(F.replace(F.substring_index("_metadata.file_path", "/", -3), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/*/raw/*.jsonl").select(
        path.alias("source_path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    )
    lines = kept(lines, "feed_lines")  # so that counting and reading see the same splits
    in_block, in_file = Window.partitionBy("source_path", "block").orderBy("place"), Window.partitionBy("source_path").orderBy("block")
    blocks = lines.groupBy("source_path", "block").agg(F.count("*").alias("held"))
    blocks = blocks.select("source_path", "block", (F.sum("held").over(in_file) - F.col("held")).alias("before"))
    numbered = lines.withColumn("number", F.row_number().over(in_block)).join(blocks, ["source_path", "block"])
    rows = _checked(numbered.select("source_path", (F.col("before") + F.col("number")).alias("line_no"), "line")).where("sound is not null")
    where = F.concat_ws(":", "source_path", "line_no")
    line = F.when(F.col("sound"), F.col("line")).otherwise(F.raise_error(F.concat(F.lit("not one JSON object: "), where)))
    schema = T.StructType([T.StructField(c, FIELDS[c]) for c in COLUMNS])
    rows = rows.select("source_path", "line_no", folder_site("source_path").alias("site_id"), _feed("source_path").alias("feed"),
                       F.from_json(line, schema, {"mode": "FAILFAST"}).alias("row"))
    values = {"timestamp_utc": parse_utc(F.col("row.timestamp_utc"), strict=True)}
    return rows.select("source_path", "line_no", "site_id", "feed", *(
        values.get(c, nan_to_null(F.col(f"row.{c}")) if FIELDS[c] == T.DoubleType() else F.col(f"row.{c}")).alias(c) for c in COLUMNS
    ))


SALVAGED = [c for c in COLUMNS if c not in ("timestamp_local", "filename", "width_px", "height_px")]
_PARTS = T.StructType([
    T.StructField("readings", T.ArrayType(T.StructType([T.StructField(c, FIELDS[c]) for c in SALVAGED]))),
    T.StructField("rest", T.StringType()),
])
_DECODER = json.JSONDecoder()


def _as_field(value: object, kind: T.DataType) -> object:
    """A JSON value as a column of the given type; null where it is of another kind."""
    if kind == T.DoubleType():
        is_number = isinstance(value, int | float) and not isinstance(value, bool)
        try:
            return float(value) if is_number and not math.isnan(value) else None
        except OverflowError:
            return None
    # a lone half of an escaped character pair has no UTF-8 form
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def complete_readings(line: str) -> tuple[list[dict], str]:
    """The readings in a line, from the left, and the text around them.

    A reading is a complete JSON object with a ``device_id`` among its own keys.
    """
    found, rest, at, start = [], [], 0, line.find("{")
    while start >= 0:
        try:
            value, end = _DECODER.raw_decode(line, start)
        except (ValueError, RecursionError):
            value, end = None, start
        if isinstance(value, dict) and "device_id" in value:
            found.append(value)
            rest.append(line[at:start])
            at = end
            start = line.find("{", end)
        else:
            start = line.find("{", start + 1)
    return found, " ".join(t for t in (part.strip() for part in [*rest, line[at:]]) if t)


def salvage_files(files: DataFrame, readings_path: str, quarantine_path: str) -> DataFrame:
    """Recover every complete reading from raw files (``path``, ``content``), damaged ones included.

    Readings go to one table, and whatever else the lines hold to another, with path and line
    number. Returns the readings.
    """
    spark = files.sparkSession
    ship_package(spark)

    @F.arrow_udf(_PARTS)
    def parts(lines: pa.Array) -> pa.Array:
        rows = []
        for line in lines.to_pylist():
            found, rest = complete_readings(line)
            rows.append({"readings": [{c: _as_field(r.get(c), FIELDS[c]) for c in SALVAGED} for r in found], "rest": rest})
        return pa.array(rows, to_arrow_type(_PARTS))

    lines = files.select("path", F.posexplode(F.split("content", "\n")).alias("place", "line"))
    read = kept(lines.select("path", (F.col("place") + 1).cast("long").alias("line_no"), parts("line").alias("parts")), "salvage")
    read.where("parts.rest != ''").select("path", "line_no", F.col("parts.rest").alias("text")).write.mode("overwrite").parquet(quarantine_path)
    rows = read.select("path", "line_no", F.posexplode("parts.readings").alias("part", "row"))
    rows.select(
        "path", "line_no", (F.col("part") + 1).alias("part_no"), folder_site("path").alias("site_id"), _feed("path").alias("feed"),
        *((parse_utc("row.timestamp_utc") if c == "timestamp_utc" else F.col(f"row.{c}")).alias(c) for c in SALVAGED),
    ).write.mode("overwrite").parquet(readings_path)
    return spark.read.parquet(readings_path)
