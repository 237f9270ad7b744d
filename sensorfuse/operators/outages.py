"""What logs and other sites tell about the times when a site sent nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.functions.timefn import plus_minutes
from sensorfuse.session import kept


def _days(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("day")


def _silent_sites(outages: DataFrame, minutes: int) -> DataFrame:
    """``last_before`` and how many sites have an outage that began at most ``minutes`` from it.

    Each site's times around its outages' starts are joined where they overlap. The number of
    sites at an instant is then the number of such spans begun less those ended before, which
    adds up by day and within each day, without pairing outages.
    """
    starts = outages.select("site_id", F.unix_micros("last_before").alias("at")).distinct()
    reach = minutes * 60_000_000
    in_site = Window.partitionBy("site_id").orderBy("at")
    apart_before = F.coalesce(F.col("at") - F.lag("at").over(in_site) > 2 * reach, F.lit(True))
    apart_after = F.coalesce(F.lead("at").over(in_site) - F.col("at") > 2 * reach, F.lit(True))
    edges = starts.select("at", apart_before.alias("opens"), apart_after.alias("closes"))
    # at one instant, spans that begin count already, and those that end still do
    steps = edges.where("opens").select((F.col("at") - reach).alias("at"), F.lit(0).alias("kind"), F.lit(1).alias("step"))
    steps = steps.unionByName(edges.where("closes").select((F.col("at") + reach).alias("at"), F.lit(2).alias("kind"), F.lit(-1).alias("step")))
    steps = steps.unionByName(starts.select("at").distinct().select("at", F.lit(1).alias("kind"), F.lit(0).alias("step")))
    steps = steps.withColumn("day", F.to_date(F.timestamp_micros("at")))
    by_day = steps.groupBy("day").agg(F.sum("step").alias("net"))
    before = F.sum("net").over(Window.orderBy("day")) - F.col("net")  # one row per day
    in_day = Window.partitionBy("day").orderBy("at", "kind")
    running = steps.withColumn("within", F.sum("step").over(in_day)).join(by_day.select("day", before.alias("before")), "day")
    return running.where("kind = 1").select(F.timestamp_micros("at").alias("last_before"), (F.col("before") + F.col("within")).alias("silent"))


def explain_site_outages(outages: DataFrame, parsed_logs: DataFrame, minutes: int = 30) -> DataFrame:
    """Each outage with its site's errors and restarts around it, and the other sites that fell silent with it."""
    outages = kept(outages, "outages")  # few rows, used several times below
    around = outages.select("site_id", "last_before", plus_minutes("last_before", -minutes).alias("start"), plus_minutes("first_after", minutes).alias("end"))
    restart = F.lower("message").endswith("service started")
    telling = parsed_logs.select("site_id", "time_utc", "log_path", "line_no", "message", (F.col("level") == "ERROR").alias("error"), restart.alias("restart"))
    telling = telling.where("error or restart").withColumn("day", F.to_date("time_utc"))
    near = around.select("*", _days(F.col("start"), F.col("end"))).join(telling, ["site_id", "day"]).where("time_utc between start and end")
    latest = F.max(F.when(F.col("error"), F.struct("time_utc", "log_path", "line_no", "message")))
    told = near.groupBy("site_id", "last_before").agg(
        F.count(F.when(F.col("error"), 1)).alias("error_lines"), F.count(F.when(F.col("restart"), 1)).alias("restarts"), latest.alias("latest"))
    return outages.join(told, ["site_id", "last_before"], "left").join(_silent_sites(outages, minutes), "last_before").select(
        "site_id", "last_before", "first_after", "gap_sec", F.coalesce("error_lines", F.lit(0)).alias("error_lines"),
        F.coalesce("restarts", F.lit(0)).alias("restarts"), F.col("latest.message").alias("last_error"), (F.col("silent") - 1).alias("silent_together"),
    )
