"""Daily, diurnal and monthly PM statistics, and analyses of the hourly fused table.

Reading-level statistics aggregate on (site, day) or (site, hour) keys with map-side
partial aggregation. Exact percentiles first count each distinct value per group, so
the ordered pass sees at most one row per distinct reading value, not every reading.
Analyses of the fused table work on aggregated hours (at most 24 per site and day).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorfuse.functions import sqltext as q
from sensorfuse.functions.stats import mean3, micros, rounded_ratio, round3
from sensorfuse.functions.text import folder_site, is_good_status
from sensorfuse.functions.timefn import local_date, local_hour, parse_utc, utc_month, window_start

SATURATION = 999.9


def usable(col: str) -> F.Column:
    """A PM value counts when its row's status is good and it is a number in [0, 999.9)."""
    c = F.col(col)
    return F.when(is_good_status("sensor_status") & ~F.isnan(c) & (c >= 0) & (c < SATURATION), c)


def timed_pm(pm: DataFrame) -> DataFrame:
    """PM rows with folder site and parsed time; rows without a parseable time are dropped."""
    return pm.select(
        folder_site("source_path").alias("site_id"), parse_utc("timestamp_utc").alias("ts"),
        usable("pm25_ug_m3").alias("pm25"), usable("pm10_ug_m3").alias("pm10"), "event_id",
    ).where(F.col("ts").isNotNull())


def daily_site_summary(pm: DataFrame) -> DataFrame:
    aggs = []
    for v in ("pm25", "pm10"):
        aggs += [
            F.count(v).alias(f"{v}_n"), mean3(v).alias(f"{v}_mean"),
            round3(F.min(v)).alias(f"{v}_min"), round3(F.max(v)).alias(f"{v}_max"),
        ]
    return timed_pm(pm).groupBy("site_id", local_date("ts").alias("local_date")).agg(*aggs)


# Points (mean in ug/m3, index) that straight lines join, and the index's upper limit.
INDEX_POINTS = {
    "pm25": ((0, 0), (30, 50), (60, 100), (90, 200), (120, 300), (250, 400)),
    "pm10": ((0, 0), (50, 50), (100, 100), (250, 200), (350, 300), (430, 400)),
}
HIGHEST_INDEX = 500
CATEGORIES = {50: "good", 100: "satisfactory", 200: "moderate", 300: "poor", 400: "very poor"}


def _sub_index(mean: F.Column, points: tuple) -> F.Column:
    lines = [F.lit(a) + (mean - x) * (b - a) / (y - x) for (x, a), (y, b) in zip(points, points[1:], strict=False)]
    index = F.least(lines[-1], F.lit(HIGHEST_INDEX))
    for line, (end, _) in list(zip(lines, points[1:], strict=True))[-2::-1]:
        index = F.when(mean <= end, line).otherwise(index)
    return F.when(mean.isNotNull(), index)


def daily_air_quality_index(pm: DataFrame) -> DataFrame:
    """The larger of the two pollutants' indices per site and local day, its pollutant and its category."""
    means = {v: F.try_divide(F.sum(micros(v)), F.count(v) * 1_000_000).alias(v) for v in INDEX_POINTS}
    days = timed_pm(pm).groupBy("site_id", local_date("ts").alias("local_date")).agg(*means.values())
    days = days.withColumns({v: _sub_index(F.col(v), points) for v, points in INDEX_POINTS.items()})
    days = days.withColumn("aqi", F.greatest(*INDEX_POINTS)).where("aqi is not null")
    category = F.lit("severe")
    for highest, name in sorted(CATEGORIES.items(), reverse=True):
        category = F.when(F.col("aqi") <= highest, name).otherwise(category)
    leading = F.when(F.col("pm25") == F.col("aqi"), "pm25").otherwise("pm10")
    return days.select("site_id", "local_date", "aqi", leading.alias("leading"), category.alias("category"))


def sensor_drift_report(pm: DataFrame) -> DataFrame:
    """Per site, device and local day, how far a PM sensor's 5-minute means lie from those of its neighbours."""
    values = {"pm25": "pm25_ug_m3", "pm10": "pm10_ug_m3"}
    rows = pm.select(folder_site("source_path").alias("site_id"), "device_id", parse_utc("timestamp_utc").alias("ts"),
                     *(usable(c).alias(v) for v, c in values.items())).where("ts is not null")
    means = rows.groupBy("site_id", "device_id", window_start("ts", 5).alias("start")).agg(
        *(F.try_divide(F.sum(micros(v)), F.count(v) * 1_000_000).alias(v) for v in values)
    )
    beside = Window.partitionBy("site_id", "start")
    # alone in its window, a sensor has no difference
    differences = means.select("site_id", "device_id", local_date("start").alias("local_date"), *(
        (F.col(v) - F.try_divide(F.sum(v).over(beside) - F.col(v), F.count(v).over(beside) - 1)).alias(v) for v in values
    ))
    days = differences.groupBy("site_id", "device_id", "local_date").agg(*(
        part for v in values for part in (F.count(v).alias(f"{v}_windows"), F.avg(v).alias(f"{v}_offset_ug_m3"))
    ))
    return days.where("pm25_windows + pm10_windows > 0")


def _nearest_rank(values: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Nearest-rank percentiles: the value at 1-based position ceil(q * n) in ascending order.

    Values are first counted per distinct value (partial aggregation), then a running
    count over the distinct values of each group locates every rank.
    """
    counted = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    ranked = counted.withColumn("cum", F.sum("c").over(running)).withColumn("n", F.sum("c").over(whole))
    picks = [
        F.min(F.when(F.col("cum") >= F.ceil(F.lit(qv).cast("decimal(10,6)") * F.col("n")), F.col(value))).alias(name)
        for name, qv in quantiles.items()
    ]
    return ranked.groupBy(*keys).agg(F.first("n").alias("n"), *picks)


def daily_pm25_quantiles(pm: DataFrame) -> DataFrame:
    rows = timed_pm(pm).select("site_id", local_date("ts").alias("local_date"), "pm25")
    return _nearest_rank(rows, ["site_id", "local_date"], "pm25", {"p50": 0.5, "p95": 0.95})


def daily_pm25_quantiles_approx(pm: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch, rank error about n / accuracy)."""
    rows = timed_pm(pm).where(F.col("pm25").isNotNull())
    p = F.percentile_approx("pm25", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("site_id", local_date("ts").alias("local_date")).agg(
        F.count(F.lit(1)).alias("n"), p.alias("p")
    ).select("site_id", "local_date", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
             F.col("p")[2].alias("p99"))


def diurnal_profile(pm: DataFrame) -> DataFrame:
    return (
        timed_pm(pm).groupBy("site_id", local_hour("ts").alias("local_hour"))
        .agg(F.count("pm25").alias("n25"), mean3("pm25").alias("pm25_mean"),
             F.count("pm10").alias("n10"), mean3("pm10").alias("pm10_mean"))
        .where((F.col("n25") > 0) | (F.col("n10") > 0))
    )


def monthly_site_ranking(pm: DataFrame) -> DataFrame:
    monthly = (
        timed_pm(pm).where(F.col("pm25").isNotNull())
        .groupBy(utc_month("ts").alias("month"), "site_id")
        .agg(F.count(F.lit(1)).alias("n"), mean3("pm25").alias("pm25_mean"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("pm25_mean"))
    return monthly.withColumn("rank", F.rank().over(w).cast("int"))


def site_month_inventory(pm: DataFrame) -> DataFrame:
    return timed_pm(pm).groupBy("site_id", utc_month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("pm_rows"), F.min("ts").alias("first_utc"), F.max("ts").alias("last_utc")
    )


def weather_hourly(weather: DataFrame) -> DataFrame:
    rows = weather.select(
        folder_site("source_path").alias("site_id"), parse_utc("timestamp_utc").alias("ts"), "event_id",
        "temperature_c", "humidity_pct", "pressure_hpa",
    ).where(F.col("ts").isNotNull())
    return rows.groupBy("site_id", window_start("ts", 60).alias("window_start_utc")).agg(
        mean3("temperature_c").alias("temperature_mean_c"), mean3("humidity_pct").alias("humidity_mean_pct"),
        mean3("pressure_hpa").alias("pressure_mean_hpa"), F.count("event_id").alias("weather_sensor_count"),
    )


def robust_hourly_pm25(pm: DataFrame, k: float = 3.0) -> DataFrame:
    """Hourly PM2.5 mean after repeated k-sigma clipping, to convergence.

    Each hour's usable values become an array of distinct values with their counts, which is
    clipped in place. Every pass that removes something removes a distinct value at least, so
    the array's length bounds the passes; those left over after convergence change nothing.
    Sums are whole numbers of micro-units, so |v - m| > k*s is decided exactly.
    """
    keys = ["site_id", "window_start_utc"]
    whole = "decimal(38,0)"
    k2 = F.lit(round(k * k * 1_000_000)).cast(whole)

    def total(values: Column, term: Callable[[Column], Column]) -> Column:
        return F.aggregate(values, F.lit(0).cast(whole), lambda acc, x: (acc + term(x)).cast(whole))

    def clip(state: Column, _: Column) -> Column:
        sums = F.struct(
            total(state["kept"], lambda x: x["c"]).alias("n"), total(state["kept"], lambda x: x["c"] * x["v"]).alias("s1"),
            total(state["kept"], lambda x: x["c"] * x["v"] * x["v"]).alias("s2"),
        )

        def inside(x: Column, s: Column) -> Column:
            off = s["n"] * x["v"] - s["s1"]
            return off * off * F.lit(1_000_000).cast(whole) <= k2 * (s["n"] * s["s2"] - s["s1"] * s["s1"])

        # a one-element array holds the sums, so that they are computed once for all values
        left = F.transform(F.array(sums), lambda s: F.filter(state["kept"], lambda x: inside(x, s)))[0]
        after = F.transform(F.array(left), lambda kept: F.struct(
            kept.alias("kept"), (state["rounds"] + F.when(F.size(kept) < F.size(state["kept"]), 1).otherwise(0)).alias("rounds"),
            (F.size(kept) == F.size(state["kept"])).alias("done"),
        ))[0]
        return F.when(state["done"], state).otherwise(after)

    counts = timed_pm(pm).where(F.col("pm25").isNotNull()).groupBy(
        "site_id", window_start("ts", 60).alias("window_start_utc"), micros("pm25").cast(whole).alias("v")
    ).agg(F.count(F.lit(1)).cast(whole).alias("c"))
    hours = counts.groupBy(*keys).agg(F.sum("c").cast("long").alias("n"), F.collect_list(F.struct("v", "c")).alias("values"))
    start = F.struct(F.col("values").alias("kept"), F.lit(0).alias("rounds"), F.lit(False).alias("done"))
    clipped = hours.select(*keys, "n", F.aggregate(F.sequence(F.lit(1), F.size("values")), start, clip).alias("end"))
    n_kept = total(F.col("end.kept"), lambda x: x["c"]).cast("long")
    return clipped.select(
        *keys, n_kept.alias("n_kept"), (F.col("n") - n_kept).alias("n_removed"),
        rounded_ratio(total(F.col("end.kept"), lambda x: x["c"] * x["v"]), n_kept).alias("robust_mean"), "end.rounds",
    )


# ---- analyses of the hourly fused table ---------------------------------------------------


def rolling_24h_pm25(hourly: DataFrame) -> DataFrame:
    """Mean of the rounded hourly means over the 24 hours ending with each fused hour."""
    secs = F.unix_seconds("window_start_utc")
    w = Window.partitionBy("site_id").orderBy(secs).rangeBetween(-23 * 3600, 0)
    m = micros("pm25_mean_ug_m3")
    return hourly.select(
        "site_id", "window_start_utc",
        F.count(m).over(w).alias("hours_used"),
        rounded_ratio(F.sum(m).over(w), F.count(m).over(w)).alias("rolling_mean"),
    )


def exceedance_hours(hourly: DataFrame, threshold: float) -> DataFrame:
    m = F.col("pm25_mean_ug_m3")
    return hourly.groupBy("site_id", local_date("window_start_utc").alias("local_date")).agg(
        F.count(F.lit(1)).alias("hours"), F.count(m).alias("hours_with_pm25"),
        F.count(F.when(m > threshold, 1)).alias("hours_above"),
    )


def exceedance_streaks(hourly: DataFrame, threshold: float) -> DataFrame:
    """Maximal runs of consecutive above-threshold hours (gaps and islands)."""
    above = hourly.where(F.col("pm25_mean_ug_m3") > threshold)
    hour_no = F.floor(F.unix_seconds("window_start_utc") / 3600)
    w = Window.partitionBy("site_id").orderBy("window_start_utc")
    runs = above.withColumn("island", hour_no - F.row_number().over(w))
    return runs.groupBy("site_id", "island").agg(
        F.min("window_start_utc").alias("start_utc"), F.max("window_end_utc").alias("end_utc"),
        F.count(F.lit(1)).alias("hours"), F.max("pm25_mean_ug_m3").alias("peak"),
        mean3("pm25_mean_ug_m3").alias("mean_of_means"),
    ).drop("island")


def top_polluted_hours(hourly: DataFrame, k: int = 3) -> DataFrame:
    day = local_date("window_start_utc")
    w = Window.partitionBy("site_id", "local_date").orderBy(F.desc("pm25_mean_ug_m3"), "window_start_utc")
    return (
        hourly.where(F.col("pm25_mean_ug_m3").isNotNull()).withColumn("local_date", day)
        .withColumn("hour_rank", F.row_number().over(w).cast("int")).where(F.col("hour_rank") <= k)
        .select("site_id", "local_date", "hour_rank", "window_start_utc", "pm25_mean_ug_m3")
    )


def pm_humidity_correlation(hourly: DataFrame) -> DataFrame:
    x, y = F.col("pm25_mean_ug_m3"), F.col("humidity_mean_pct")
    both = x.isNotNull() & y.isNotNull()
    px, py = F.when(both, x), F.when(both, y)
    g = hourly.groupBy("site_id").agg(
        F.count(px).alias("n"), F.covar_pop(px, py).alias("cxy"), F.var_pop(px).alias("vx"), F.var_pop(py).alias("vy")
    )
    # without variance on either side there is no correlation
    r = F.try_divide(F.col("cxy"), F.sqrt("vx") * F.sqrt("vy"))
    return g.select("site_id", "n", F.when(F.col("n") >= 3, r).alias("r"))


def pm_weather_regression(hourly: DataFrame, min_samples: int = 10) -> DataFrame:
    """Least squares of pm25 on humidity and temperature per site, via covariance moments."""
    y, h, t = F.col("pm25_mean_ug_m3"), F.col("humidity_mean_pct"), F.col("temperature_mean_c")
    ok = y.isNotNull() & h.isNotNull() & t.isNotNull()
    y, h, t = F.when(ok, y), F.when(ok, h), F.when(ok, t)
    g = hourly.groupBy("site_id").agg(
        F.count(y).alias("n"), F.avg(y).alias("my"), F.avg(h).alias("mh"), F.avg(t).alias("mt"),
        F.var_pop(h).alias("chh"), F.var_pop(t).alias("ctt"), F.covar_pop(h, t).alias("cht"),
        F.covar_pop(h, y).alias("chy"), F.covar_pop(t, y).alias("cty"), F.var_pop(y).alias("cyy"),
    )
    det = F.col("chh") * F.col("ctt") - F.col("cht") * F.col("cht")
    unique = (F.col("n") >= min_samples) & (det > F.lit(1e-12) * F.col("chh") * F.col("ctt"))
    bh = (F.col("ctt") * F.col("chy") - F.col("cht") * F.col("cty")) / det
    bt = (F.col("chh") * F.col("cty") - F.col("cht") * F.col("chy")) / det
    g = g.withColumn("bh", F.when(unique, bh)).withColumn("bt", F.when(unique, bt))
    r2 = (F.col("bh") * F.col("chy") + F.col("bt") * F.col("cty")) / F.col("cyy")
    return g.select(
        "site_id", "n",
        (F.col("my") - F.col("bh") * F.col("mh") - F.col("bt") * F.col("mt")).alias("intercept"),
        F.col("bh").alias("b_humidity"), F.col("bt").alias("b_temperature"),
        F.when(F.col("bh").isNotNull() & (F.col("cyy") > 0), r2).alias("r2"),
    )


def site_comparison_pivot(hourly: DataFrame, sites: list[str]) -> DataFrame:
    """One row per UTC hour, one PM2.5 mean column per site (sites given explicitly)."""
    return hourly.groupBy("window_start_utc").pivot("site_id", sites).agg(F.first("pm25_mean_ug_m3"))


def limit_compliance_report(pm: DataFrame, zones: DataFrame, limit: float = 60.0, least_share: float = 0.75) -> DataFrame:
    """Days over the daily PM2.5 limit per site and local month, in each site's own time zone (``zones``).

    Quarter-hours with a mean are counted against those the local day really has, so days on
    which clocks change are judged by their own length.
    """
    quarters = timed_pm(pm).where("pm25 is not null").groupBy("site_id", window_start("ts", 15).alias("quarter")).agg(F.avg("pm25").alias("mean"))
    local = quarters.join(zones.select("site_id", "time_zone"), "site_id").withColumn("day", F.to_date(F.from_utc_timestamp("quarter", F.col("time_zone"))))
    days = local.groupBy("site_id", "time_zone", "day").agg(F.count("*").alias("held"), F.avg("mean").alias("mean"))
    begin, end = (F.unix_seconds(F.to_utc_timestamp(day.cast("timestamp"), F.col("time_zone"))) for day in (F.col("day"), F.date_add("day", 1)))
    mean = F.when(F.col("held") >= least_share * (end - begin) / 900, F.col("mean"))
    days = days.withColumn("mean", mean)
    worst = F.max(F.when(F.col("mean").isNotNull(), F.struct("mean", (-F.unix_date("day")).alias("earlier"), "day")))
    return days.groupBy("site_id", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.count("mean").alias("valid_days"), F.count(F.when(F.col("mean") > limit, 1)).alias("days_over"),
        F.avg("mean").alias("month_mean"), worst.alias("worst"),
    ).select("site_id", "month", "valid_days", "days_over", "month_mean", F.col("worst.day").alias("worst_date"), F.col("worst.mean").alias("worst_mean"))


# ---- DuckDB statements restating the results above ------------------------------------

_USABLE = "CASE WHEN {good} AND NOT isnan({v}) AND {v} >= 0 AND {v} < 999.9 THEN {v} END"


def _usable_sql(v: str) -> str:
    return _USABLE.format(good=q.good("sensor_status"), v=v)


def _timed_pm_sql() -> str:
    u = _usable_sql
    return (f"(SELECT {q.site('source_path')} AS site_id, {q.ts('timestamp_utc')} AS ts, {u('pm25_ug_m3')} AS pm25, "
            f"{u('pm10_ug_m3')} AS pm10 FROM pm_readings WHERE {q.ts('timestamp_utc')} IS NOT NULL)")


def _r3(x: str) -> str:
    return f"CAST(round_even(CAST({x} AS DECIMAL(30,9)), 3) AS DOUBLE)"


DAILY_SITE_SUMMARY_SQL = (
    f"SELECT site_id, {q.local_date('ts')} AS local_date, "
    + ", ".join(f"count({v}) AS {v}_n, {q.mean3(v)} AS {v}_mean, {_r3(f'min({v})')} AS {v}_min, "
                f"{_r3(f'max({v})')} AS {v}_max" for v in ("pm25", "pm10"))
    + f" FROM {_timed_pm_sql()} GROUP BY ALL"
)

DAILY_PM25_QUANTILES_SQL = (
    "SELECT site_id, local_date, n, min(pm25) FILTER (WHERE rn = CEIL(CAST(0.5 AS DECIMAL(10,6)) * n)) AS p50, "
    "min(pm25) FILTER (WHERE rn = CEIL(CAST(0.95 AS DECIMAL(10,6)) * n)) AS p95 FROM ("
    f"SELECT site_id, {q.local_date('ts')} AS local_date, pm25, row_number() OVER (PARTITION BY site_id, "
    f"{q.local_date('ts')} ORDER BY pm25) AS rn, count(*) OVER (PARTITION BY site_id, {q.local_date('ts')}) AS n "
    f"FROM {_timed_pm_sql()} WHERE pm25 IS NOT NULL) GROUP BY site_id, local_date, n"
)

DIURNAL_PROFILE_SQL = (
    f"SELECT site_id, {q.local_hour('ts')} AS local_hour, count(pm25) AS n25, {q.mean3('pm25')} AS pm25_mean, "
    f"count(pm10) AS n10, {q.mean3('pm10')} AS pm10_mean FROM {_timed_pm_sql()} GROUP BY ALL "
    "HAVING count(pm25) > 0 OR count(pm10) > 0"
)

MONTHLY_SITE_RANKING_SQL = (
    "SELECT month, site_id, n, pm25_mean, CAST(rank() OVER (PARTITION BY month ORDER BY pm25_mean DESC) AS INTEGER) "
    f"AS rank FROM (SELECT strftime(ts, '%Y-%m') AS month, site_id, count(*) AS n, {q.mean3('pm25')} AS pm25_mean "
    f"FROM {_timed_pm_sql()} WHERE pm25 IS NOT NULL GROUP BY ALL)"
)

SITE_MONTH_INVENTORY_SQL = (
    "SELECT site_id, strftime(ts, '%Y-%m') AS month, count(*) AS pm_rows, min(ts) AS first_utc, max(ts) AS last_utc "
    f"FROM {_timed_pm_sql()} GROUP BY ALL"
)

WEATHER_HOURLY_SQL = (
    f"SELECT site_id, {q.bucket('ts', 60)} AS window_start_utc, {q.mean3('temperature_c')} AS temperature_mean_c, "
    f"{q.mean3('humidity_pct')} AS humidity_mean_pct, {q.mean3('pressure_hpa')} AS pressure_mean_hpa, "
    f"count(event_id) AS weather_sensor_count FROM (SELECT *, {q.site('source_path')} AS site_id2, "
    f"{q.ts('timestamp_utc')} AS ts FROM weather_readings) WHERE ts IS NOT NULL GROUP BY ALL"
).replace("SELECT site_id,", "SELECT site_id2 AS site_id,", 1)


def _with_hourly(select: str) -> str:
    from sensorfuse.operators.fusion import FUSED_HOURLY_SQL

    return f"WITH h AS ({FUSED_HOURLY_SQL}) {select}"


# PM2.5 threshold used by the exceedance reports unless one is given (µg/m³, 24-hour standard).
DEFAULT_PM25_THRESHOLD = 60.0

_M = q.micros("pm25_mean_ug_m3")
ROLLING_24H_PM25_SQL = _with_hourly(
    f"SELECT site_id, window_start_utc, count({_M}) OVER w AS hours_used, "
    f"{q.half_even_ratio(f'sum({_M}) OVER w', f'count({_M}) OVER w')} AS rolling_mean FROM h "
    "WINDOW w AS (PARTITION BY site_id ORDER BY window_start_utc RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)"
)

EXCEEDANCE_HOURS_SQL = _with_hourly(
    f"SELECT site_id, {q.local_date('window_start_utc')} AS local_date, count(*) AS hours, "
    f"count(pm25_mean_ug_m3) AS hours_with_pm25, count(*) FILTER (WHERE pm25_mean_ug_m3 > {DEFAULT_PM25_THRESHOLD}) "
    "AS hours_above FROM h GROUP BY ALL"
)

EXCEEDANCE_STREAKS_SQL = _with_hourly(
    "SELECT site_id, min(window_start_utc) AS start_utc, max(window_end_utc) AS end_utc, count(*) AS hours, "
    f"max(pm25_mean_ug_m3) AS peak, {q.mean3('pm25_mean_ug_m3')} AS mean_of_means FROM ("
    "SELECT *, CAST(floor(epoch(window_start_utc) / 3600) AS BIGINT) - row_number() OVER (PARTITION BY site_id "
    f"ORDER BY window_start_utc) AS island FROM h WHERE pm25_mean_ug_m3 > {DEFAULT_PM25_THRESHOLD}) GROUP BY site_id, island"
)

TOP_POLLUTED_HOURS_SQL = _with_hourly(
    "SELECT site_id, local_date, hour_rank, window_start_utc, pm25_mean_ug_m3 FROM ("
    f"SELECT *, {q.local_date('window_start_utc')} AS local_date, CAST(row_number() OVER (PARTITION BY site_id, "
    f"{q.local_date('window_start_utc')} ORDER BY pm25_mean_ug_m3 DESC, window_start_utc) AS INTEGER) AS hour_rank "
    "FROM h WHERE pm25_mean_ug_m3 IS NOT NULL) WHERE hour_rank <= 3"
)

PM_HUMIDITY_CORRELATION_SQL = _with_hourly(
    "SELECT site_id, count(x) AS n, CASE WHEN count(x) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END "
    "AS r FROM (SELECT site_id, CASE WHEN humidity_mean_pct IS NOT NULL THEN pm25_mean_ug_m3 END AS x, "
    "CASE WHEN pm25_mean_ug_m3 IS NOT NULL THEN humidity_mean_pct END AS y FROM h) GROUP BY site_id"
)

PM_WEATHER_REGRESSION_SQL = _with_hourly(
    "SELECT site_id, n, CASE WHEN u THEN my - bh * mh - bt * mt END AS intercept, CASE WHEN u THEN bh END AS b_humidity, "
    "CASE WHEN u THEN bt END AS b_temperature, CASE WHEN u AND cyy > 0 THEN (bh * chy + bt * cty) / cyy END AS r2 FROM ("
    "SELECT *, n >= 10 AND (chh * ctt - cht * cht) > 1e-12 * chh * ctt AS u, "
    "(ctt * chy - cht * cty) / nullif(chh * ctt - cht * cht, 0) AS bh, (chh * cty - cht * chy) / nullif(chh * ctt - cht * cht, 0) AS bt "
    "FROM (SELECT site_id, count(y) AS n, avg(y) AS my, avg(hh) AS mh, avg(t) AS mt, var_pop(hh) AS chh, var_pop(t) AS ctt, "
    "covar_pop(hh, t) AS cht, covar_pop(hh, y) AS chy, covar_pop(t, y) AS cty, var_pop(y) AS cyy FROM ("
    "SELECT site_id, CASE WHEN ok THEN pm25_mean_ug_m3 END AS y, CASE WHEN ok THEN humidity_mean_pct END AS hh, "
    "CASE WHEN ok THEN temperature_mean_c END AS t FROM (SELECT *, pm25_mean_ug_m3 IS NOT NULL AND humidity_mean_pct IS NOT NULL "
    "AND temperature_mean_c IS NOT NULL AS ok FROM h)) GROUP BY site_id))"
)
