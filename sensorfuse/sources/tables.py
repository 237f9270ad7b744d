"""Read the network's tables (one Parquet dataset per table under a root folder)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorfuse.functions.stats import nan_to_null
from sensorfuse.functions.text import folder_site
from sensorfuse.functions.timefn import parse_utc
from sensorfuse.session import path_exists
from sensorfuse.sources import schemas


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """``<root>/<name>.parquet`` when present, else ``<root>/<name>`` (a folder of parts)."""
    base = f"{root.rstrip('/')}/{name}"
    return base if path_exists(spark, base) and not path_exists(spark, base + ".parquet") else base + ".parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; a missing table fails the job."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(spark, root, name))


def with_site_and_time(df: DataFrame, strict: bool = False, keep_text: bool = False) -> DataFrame:
    """Stamp the folder site over the in-row site and parse ``timestamp_utc`` to an instant.

    The folder a file was written to is the truth about its site; the in-row value is
    sometimes another site, upper-cased or null. With ``strict`` a non-ISO time fails
    the job; otherwise it becomes null. ``keep_text`` keeps the raw text as ``ts_text``.
    """
    out = df.withColumn("site_id", folder_site("source_path"))
    if keep_text:
        out = out.withColumn("ts_text", F.col("timestamp_utc"))
    return out.withColumn("timestamp_utc", parse_utc("timestamp_utc", strict=strict))


def near_month(df: DataFrame, month: str) -> DataFrame:
    """Raw rows whose time text may fall into a UTC month (YYYY-MM), as a filter that reaches the scan.

    Offsets move a time by less than a day. Text that starts otherwise than with a digit stays.
    """
    first = datetime.date.fromisoformat(f"{month}-01")
    start, end = first - datetime.timedelta(days=1), first + datetime.timedelta(days=33)
    text = F.col("timestamp_utc")
    return df.where(((text >= str(start)) & (text < str(end))) | (text < "0") | (text >= ":"))


def typed_feed(df: DataFrame, values: tuple[str, ...], strict: bool = True) -> DataFrame:
    """The declared-schema view of a raw feed: folder site, parsed time, NaN values as null."""
    out = with_site_and_time(df, strict=strict)
    for v in values:
        out = out.withColumn(v, nan_to_null(v))
    return out
