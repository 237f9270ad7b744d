"""A plain replay of the streaming rules, upload by upload, to compare the streaming jobs with."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict
from fractions import Fraction

EPOCH = datetime.datetime(1970, 1, 1)
DELAY = datetime.timedelta(minutes=10)


def _value(v):
    return None if v is None or math.isnan(v) else v


def _mean(rows, name):
    values = [Fraction(repr(r[name])) for r in rows if _value(r[name]) is not None]
    return float(round(sum(values) / len(values), 3)) if values else None


def _smallest(rows, name):
    return min(rows, key=lambda r: (r[name] is None, r[name] or "", r["source_path"], r["line_no"]), default=None)


def closed_windows(steps: list[list[dict]], minutes: int) -> dict[tuple, dict[str, list[dict]]]:
    """Rows kept per closed (site, window start) and feed. ``ts`` is a row's UTC time; each step is one upload."""
    width, mark = datetime.timedelta(minutes=minutes), datetime.datetime.min
    kept = defaultdict(lambda: {"pm": [], "weather": [], "image": []})
    for step in steps:
        latest = mark
        for row in step:
            if row["ts"] is None:
                continue
            latest = max(latest, row["ts"] - DELAY)
            start = row["ts"] - (row["ts"] - EPOCH) % width
            if start + width > mark:
                kept[row["source_path"].split("/")[0], start][row["feed"]].append(row)
        mark = latest
    return {key: feeds for key, feeds in kept.items() if feeds["pm"] and key[1] + width <= mark}


def fused(steps: list[list[dict]], minutes: int) -> list[dict]:
    """Every column of the fused windows that a stream of these uploads emits, at 5 or 60 minutes."""
    out = []
    for (site, start), feeds in closed_windows(steps, minutes).items():
        pm, weather, image = feeds["pm"], feeds["weather"], feeds["image"]
        end = start + datetime.timedelta(minutes=minutes)
        row = {
            "site_id": site, "window_start_utc": start, "window_end_utc": end, "anchor_timestamp_utc": end,
            "pm25_mean_ug_m3": _mean(pm, "pm25_ug_m3"), "pm10_mean_ug_m3": _mean(pm, "pm10_ug_m3"),
            "pm_sensor_count": sum(r["event_id"] is not None for r in pm),
        }
        if minutes == 5:
            first, picture = _smallest(weather, "event_id"), _smallest(image, "image_id")
            row |= {c: first and _value(first[c]) for c in ("temperature_c", "humidity_pct", "pressure_hpa")}
            row |= {c: picture and picture[c] for c in ("image_id", "relative_path")}
            row["image_available"] = bool(image)
        else:
            row |= {mean: _mean(weather, c) for mean, c in (
                ("temperature_mean_c", "temperature_c"), ("humidity_mean_pct", "humidity_pct"), ("pressure_mean_hpa", "pressure_hpa"))}
            row["weather_sensor_count"] = sum(r["event_id"] is not None for r in weather) if weather else None
            row["image_count"] = sum(r["image_id"] is not None for r in image)
            row["image_available"] = row["image_count"] > 0
        out.append(row)
    return out


def assert_same(got: list[dict], want: list[dict]) -> None:
    """Compare rows with the same columns in any order."""
    def place(row):
        return row["site_id"], row["window_start_utc"]

    assert sorted(got, key=place) == sorted(want, key=place)
