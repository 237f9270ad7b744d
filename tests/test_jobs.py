"""Jobs without a SQL restatement, checked by brute force, exact round trips or bounds.

Each brute-force check recomputes the job's result with plain pandas or Python on
the smallest tables, independently of the Spark plan under test.
"""

from __future__ import annotations

import glob
import math
import os
import re
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorfuse import catalog
from sensorfuse.operators import analytics, images, series
from sensorfuse.sources.tables import read_table
from tests.fixtures import pm_rows
from tests.helpers import rows


def test_approx_quantiles_are_exact_below_sketch_size(spark, sf0001):
    """With fewer values per group than the sketch accuracy, the sketch keeps every value."""
    approx = catalog.daily_pm25_quantiles_approx(spark, sf0001).toPandas()
    usable = analytics.timed_pm(read_table(spark, sf0001, "pm_readings")).where(F.col("pm25").isNotNull())
    local = usable.select("site_id", analytics.local_date("ts").alias("local_date"), "pm25").toPandas()
    assert len(approx) == local.groupby(["site_id", "local_date"]).ngroups
    for r in approx.itertuples(index=False):
        vals = sorted(local[(local.site_id == r.site_id) & (local.local_date == r.local_date)].pm25)
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got == vals[max(math.ceil(q * len(vals)), 1) - 1]


def test_approx_distinct_events_within_error(spark, sf0001):
    got = catalog.approx_distinct_events_daily(spark, sf0001).toPandas()
    pm = read_table(spark, sf0001, "pm_readings").toPandas()
    pm["site_id"] = pm.source_path.str.split("/").str[0]
    ts = catalog.scan_pm_raw(spark, sf0001).select("source_path", "line_no", "timestamp_utc").toPandas()
    pm = pm.drop(columns="timestamp_utc").merge(ts, on=["source_path", "line_no"])
    pm = pm[pm.timestamp_utc.notna()]
    pm["day_utc"] = pm.timestamp_utc.dt.date
    want = pm.groupby(["site_id", "day_utc"]).agg(rows=("line_no", "size"), d=("event_id", "nunique")).reset_index()
    merged = got.merge(want, on=["site_id", "day_utc"], suffixes=("", "_w"))
    assert len(merged) == len(want) == len(got)
    assert (merged["rows"] == merged["rows_w"]).all()
    assert ((merged.distinct_events - merged.d).abs() <= 0.05 * merged.d + 1).all()


def _clip(values: list[float], k: float = 3.0) -> tuple[list[float], int]:
    kept, rounds = list(values), 0
    while kept:
        n = len(kept)
        m = sum(kept) / n
        s = math.sqrt(sum((v - m) ** 2 for v in kept) / n)
        nxt = [v for v in kept if abs(v - m) <= k * s + 1e-9]
        if len(nxt) == len(kept):
            break
        kept, rounds = nxt, rounds + 1
    return kept, rounds


def test_robust_hourly_mean_matches_brute_force(spark, sf0001):
    got = catalog.robust_hourly_pm25(spark, sf0001).toPandas()
    usable = analytics.timed_pm(read_table(spark, sf0001, "pm_readings")).where(F.col("pm25").isNotNull())
    hours = usable.select("site_id", F.date_trunc("hour", "ts").alias("h"), "pm25").toPandas()
    want = {}
    for (site, h), g in hours.groupby(["site_id", "h"]):
        kept, rounds = _clip(list(g.pm25))
        want[(site, pd.Timestamp(h))] = (len(kept), len(g) - len(kept), round(sum(kept) / len(kept), 3), rounds)
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        n_kept, n_removed, mean, rounds = want[(r.site_id, pd.Timestamp(r.window_start_utc))]
        assert (r.n_kept, r.n_removed, r.rounds) == (n_kept, n_removed, rounds)
        assert r.robust_mean == pytest.approx(mean, abs=1e-3)


def test_site_pivot_carries_every_hourly_mean(spark, sf0001):
    pivot = catalog.site_comparison_pivot(spark, sf0001).toPandas()
    hourly = catalog.fused_hourly(spark, sf0001).toPandas()
    sites = sorted(read_table(spark, sf0001, "sites").toPandas().site_id)
    assert list(pivot.columns) == ["window_start_utc", *sites]
    assert len(pivot) == hourly.window_start_utc.nunique()
    cells = pivot.melt(id_vars="window_start_utc", var_name="site_id", value_name="v").dropna()
    want = hourly.dropna(subset=["pm25_mean_ug_m3"])
    assert rows(cells) == rows(want[["window_start_utc", "site_id", "pm25_mean_ug_m3"]])


def test_fill_5min_gaps_matches_brute_force(spark, sf0001):
    got = catalog.fill_5min_gaps(spark, sf0001).toPandas()
    fused = catalog.fused_5min(spark, sf0001).toPandas()
    want = []
    for site, g in fused.groupby("site_id"):
        grid = pd.date_range(g.window_start_utc.min(), g.window_start_utc.max(), freq="5min")
        s = g.set_index("window_start_utc").reindex(grid)
        out = pd.DataFrame({"site_id": site, "window_start_utc": grid})
        for col, name in (("pm25_mean_ug_m3", "pm25"), ("pm10_mean_ug_m3", "pm10")):
            v = list(s[col])
            filled, flags = list(v), [False] * len(v)
            known = [i for i, x in enumerate(v) if pd.notna(x)]
            for a, b in zip(known, known[1:]):
                if 1 <= b - a - 1 <= 3:
                    for i in range(a + 1, b):
                        filled[i] = round(v[a] + (v[b] - v[a]) * (i - a) / (b - a), 3)
                        flags[i] = True
            out[f"{name}_ug_m3"], out[f"{name}_filled"] = filled, flags
        want.append(out)
    want = pd.concat(want)[list(got.columns)]
    assert rows(got) == rows(want)


LINE = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) (INFO|WARNING|ERROR)(?: (.*))?$")


def test_parse_capture_logs_matches_python_parser(spark, sf0001):
    got = catalog.parse_capture_logs(spark, sf0001).toPandas()
    raw = read_table(spark, sf0001, "capture_logs").toPandas()
    want = []
    for r in raw.itertuples(index=False):
        m = LINE.match(re.sub(r"\s+$", "", r.line))
        if not m:
            continue
        parts = r.log_path.split("/")
        message = (m.group(3) or "").strip()
        fields = {}
        for tok in message.split():
            if re.match(r"^[A-Za-z0-9_]+=", tok):
                k, _, v = tok.partition("=")
                fields[k] = v
        local = datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
        want.append((
            r.log_path, r.line_no, parts[0], parts[parts.index("logs") + 1] if "logs" in parts[:-1] else None,
            re.sub(r"_capture\.log$", "", parts[-1]), local - pd.Timedelta(minutes=330), m.group(2), message,
            tuple(sorted(fields.items())),
        ))
    assert rows(got) == rows(pd.DataFrame(want))


def test_saved_images_unlisted_matches_brute_force(spark, sf0001):
    got = catalog.log_saved_images_unlisted(spark, sf0001).toPandas()
    parsed = catalog.parse_capture_logs(spark, sf0001).toPandas()
    manifest = read_table(spark, sf0001, "image_manifest")
    listed = set(images.resolve_image_paths(manifest, "").toPandas().resolved_path.dropna().str.lstrip("/"))
    saved = parsed[(parsed.feed == "image") & parsed.message.str.contains("image saved ", regex=False)].copy()
    saved["saved_path"] = saved.message.map(lambda m: m[m.index("image saved ") + 12:].strip())
    saved = saved[~saved.saved_path.isin(listed)]
    want = saved.groupby("saved_path").agg(
        site_id=("site_id", "min"), first_log_time=("time_utc", "min"), log_lines=("line_no", "size")
    ).reset_index()
    assert rows(got) == rows(want)


def test_device_sessions_cross_midnight(spark):
    # made-up readings: one session runs across midnight, one silence splits the next day
    pm = pm_rows(spark, [
        ("a", "2026-05-01T23:58:00Z", 1.0, 1.0, "ok"),
        ("b", "2026-05-02T00:02:00Z", 1.0, 1.0, "ok"),
        ("c", "2026-05-02T00:02:00Z", 1.0, 1.0, "ok"),
        ("d", "2026-05-02T00:20:00Z", 1.0, 1.0, "ok"),
        ("e", "2026-05-02T00:25:00Z", 1.0, 1.0, "ok"),
        ("f", "2026-05-03T00:00:00Z", 1.0, 1.0, "ok"),
    ])
    got = sorted(tuple(r) for r in series.device_sessions(pm).select("session_start", "session_end", "rows").collect())
    assert got == [
        (datetime(2026, 5, 1, 23, 58), datetime(2026, 5, 2, 0, 2), 3),
        (datetime(2026, 5, 2, 0, 20), datetime(2026, 5, 2, 0, 25), 2),
        (datetime(2026, 5, 3, 0, 0), datetime(2026, 5, 3, 0, 0), 1),
    ]


def test_change_log_ends_at_full_table(spark, sf0001):
    log = catalog.upload_change_log(spark, sf0001).toPandas()
    whole = catalog.fused_hourly(spark, sf0001).toPandas()
    log = log.sort_values(["landed_at", "upload_id"], na_position="last")
    last = log.groupby(["site_id", "window_start_utc"]).tail(1)
    firsts = log.groupby(["site_id", "window_start_utc"]).head(1)
    assert (firsts.change == "new_hour").all()
    merged = whole.merge(last, on=["site_id", "window_start_utc"], how="left")
    assert len(merged) == len(whole) and merged.pm25_mean_after.notna().sum() == whole.pm25_mean_ug_m3.notna().sum()
    for a, b in (("pm25_mean_ug_m3", "pm25_mean_after"), ("pm10_mean_ug_m3", "pm10_mean_after"),
                 ("temperature_mean_c", "temperature_mean_after"), ("image_count", "image_count_after")):
        assert rows(merged[[a]]) == rows(merged[[b]].rename(columns={b: a})), a
