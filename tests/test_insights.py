"""Forecasts, estimates and explanations against plain restatements on small random rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict
from itertools import pairwise
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from sensorfuse.operators import analytics, forecast, images, neighbours, outages, series, templates
from sensorfuse.session import prepare
from sensorfuse.sources import feed_files, schemas
from tests.fixtures import image_rows, pm_rows, weather_rows

HOURLY = "site_id string, window_start_utc timestamp, pm25_mean_ug_m3 double"
START = dt.datetime(2026, 5, 31)
HOUR = dt.timedelta(hours=1)


def hourly_means(sites=8, hours=60, seed=1):
    draw = random.Random(seed)
    return [(f"site {s}", START + i * HOUR, round(draw.uniform(20, 80), 3) if draw.random() < 0.8 else None)
            for s in range(sites) for i in range(hours) if draw.random() < 0.8]


# sites 0 and 1 share a place, 2 to 5 lie a few kilometres apart across the date line, 6 lies elsewhere, 7 nowhere
PLACES = {"site 0": (10.0, 179.95), "site 1": (10.0, 179.95), "site 2": (10.05, 179.99), "site 3": (10.1, -179.99), "site 4": (10.0, -179.93),
          "site 5": (9.93, 179.9), "site 6": (89.99, 0.0), "site 7": (None, 3.0)}


def site_rows(spark):
    return spark.createDataFrame([(s, *p) for s, p in PLACES.items()], "site_id string, latitude double, longitude double")


def km(a, b):
    if None in PLACES[a] + PLACES[b]:
        return math.inf
    (la, lo), (lb, ob) = (tuple(map(math.radians, PLACES[s])) for s in (a, b))
    return 6371 * 2 * math.asin(math.sqrt(math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - lo) / 2) ** 2))


def test_forecasts_learn_and_never_look_ahead(spark):
    prepare(spark)
    draw = random.Random(2)
    rows = []
    for site in "abc":
        level = 50.0
        for i in range(24 * 20):
            level += 0.2 * (50 - level) + draw.gauss(0, 1)
            rows.append((site, START + i * HOUR, max(level + 15 * math.sin(i * math.pi / 12), 0.0)))
    since, later = str(START + 240 * HOUR), START + 400 * HOUR

    def forecasts(means):
        return {(r[0], r[1]): (r[2], r[3]) for r in forecast.forecast_next_hour_pm25(spark.createDataFrame(means, HOURLY), since).collect()}

    found = forecasts(rows)
    assert len(found) == 3 * 240
    known = {(s, t): v for s, t, v in rows}
    assert sum(abs(v - f) for v, f in found.values()) < 0.7 * sum(abs(v - known[s, t - HOUR]) for (s, t), (v, _) in found.items())
    changed = forecasts([(s, t, v if t < later else 3 * v + 1) for s, t, v in rows])
    assert all(changed[k][1] == pytest.approx(f, abs=1e-12) for k, (_, f) in found.items() if k[1] <= later)
    few = [("a", START + (239 + i) * HOUR, v) for i, v in enumerate([4.0, None, 5.0, 7.0])]
    assert forecasts(few) == {("a", START + 240 * HOUR): (None, 4.0), ("a", START + 242 * HOUR): (7.0, 5.0)}


def grown_templates(messages, most):
    """Templates of messages with equally many words, by growing each prefix anew."""
    found = [[] for _ in messages]
    for at in range(len(messages[0])):
        values = defaultdict(set)
        for template, message in zip(found, messages, strict=True):
            values[tuple(template)].add(message[at])
        found = [[*t, "<*>" if len(values[tuple(t)]) > most else m[at]] for t, m in zip(found, messages, strict=True)]
    return [" ".join(t) for t in found]


@pytest.mark.parametrize("small", [templates.SMALL_GROUP, 4])
def test_log_templates(spark, monkeypatch, small):
    monkeypatch.setattr(templates, "SMALL_GROUP", small)
    draw = random.Random(4)
    messages = [f"{draw.choice(['read', 'Read', 'save'])} {draw.choice('ab')}  {draw.randrange(9)}\t{draw.choice('xyz')}" for _ in range(150)] + ["", "", "one", "read é"]
    rows = [("pm" if i % 3 else "weather", m, f"s{i % 4}", START + i * HOUR, "ERROR" if i % 5 == 0 else "INFO") for i, m in enumerate(messages)]
    groups, want = defaultdict(list), {}
    for row in rows:
        groups[row[0], len(row[1].split())].append(row)
    for (feed, _), own in groups.items():
        for template, r in zip(grown_templates([x[1].split() for x in own], 3), own, strict=True):
            want.setdefault((feed, template), []).append(r)
    parsed = spark.createDataFrame(rows, "feed string, message string, site_id string, time_utc timestamp, level string")
    found = {tuple(r) for r in templates.log_message_templates(parsed, 3).collect()}
    assert found == {(*k, len(v), sum(r[4] == "ERROR" for r in v), len({r[2] for r in v}), min(r[3] for r in v), max(r[3] for r in v)) for k, v in want.items()}


def test_missing_hours(spark):
    rows = hourly_means()
    means, spans = {r[:2]: r[2] for r in rows if r[2] is not None}, defaultdict(list)
    for site, hour, _ in rows:
        spans[site].append(hour)
    want = {}
    for site, hours in spans.items():
        for hour in (min(hours) + i * HOUR for i in range((max(hours) - min(hours)) // HOUR + 1)):
            near = sorted((km(site, o), o) for o in PLACES if o != site and km(site, o) <= 15 and (o, hour) in means)[:3]
            if (site, hour) not in means and near:
                same = [means[o, hour] for d, o in near if d == 0]
                weights = [d**-2 for d, _ in near if d]
                value = sum(same) / len(same) if same else sum(w * means[o, hour] for w, (_, o) in zip(weights, near, strict=True)) / sum(weights)
                want[site, hour] = (len(near), pytest.approx(near[0][0]), pytest.approx(value))
    found = neighbours.estimate_missing_hours(spark.createDataFrame(rows, HOURLY), site_rows(spark))
    assert want and {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == want


def test_smog_episodes(spark):
    rows = hourly_means(hours=40, seed=5)
    left = {(t, s): v for s, t, v in rows if v is not None and v > 62}
    want = set()
    while left:
        group, ahead = {}, [min(left)]
        while ahead:
            t, s = ahead.pop()
            if (t, s) in left:
                group[t, s] = left.pop((t, s))
                ahead += [k for k in left if abs(k[0] - t) <= HOUR and (k[1] == s or km(k[1], s) <= 15)]
        peak = min((-v, *k) for k, v in group.items())
        want.add((*min(group), max(group)[0] + HOUR, len({s for _, s in group}), len(group), -peak[0], peak[2]))
    found = neighbours.regional_smog_episodes(spark.createDataFrame(rows, HOURLY), site_rows(spark), 62.0)
    assert len(want) > 3 and {tuple(r) for r in found.collect()} == want


@pytest.mark.parametrize("gap", [0, 1, 7, 900])
def test_outages_against_sorted_times(spark, gap):
    prepare(spark)
    draw = random.Random(gap)
    times = {site: sorted(START + dt.timedelta(seconds=draw.choice([0, 1, gap]) * 3 * i + gap * draw.randrange(40), microseconds=draw.choice([0, 1])) for i in range(120)) for site in ("a", "b")}
    times["a"] += times["a"][:9]  # sent twice
    rows = [pm_rows(spark, [(None, t and t.isoformat(), None, None, None) for t in [*own, None]], path="pm", site=site) for site, own in times.items()]
    found = series.site_outages(rows[0].union(rows[1]), gap)
    want = [(site, a, b, int((b - a).total_seconds())) for site, own in times.items() for a, b in pairwise(sorted(set(own))) if b - a > dt.timedelta(seconds=gap)]
    assert want and sorted(map(tuple, found.collect())) == sorted(want)
    # readings are gathered once for the gaps within days and those between them
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_outages_explained(spark):
    prepare(spark)
    draw, minute = random.Random(6), dt.timedelta(minutes=1)
    gaps = {(f"s{draw.randrange(6)}", START + draw.randrange(0, 3000, 15) * minute): draw.randrange(20, 2000) for _ in range(60)}
    logs = [(f"s{draw.randrange(7)}", START + draw.randrange(4000) * minute, draw.choice(["a", "b"]), i, draw.choice(["PM Service Started", "read failed"]) + " x" * (i % 2),
             draw.choice(["ERROR", "INFO"])) for i in range(400)]
    want = set()
    for (site, last), length in gaps.items():
        near = [r for r in logs if r[0] == site and last - 30 * minute <= r[1] <= last + (length + 30) * minute]
        errors = sorted(r[1:5] for r in near if r[5] == "ERROR")
        together = {s for s, t in gaps if s != site and abs(t - last) <= 30 * minute}
        want.add((site, last, last + length * minute, length * 60, len(errors), sum(r[4].lower().endswith("service started") for r in near),
                  errors[-1][3] if errors else None, len(together)))
    given = spark.createDataFrame([(s, t, t + n * minute, n * 60) for (s, t), n in gaps.items()], "site_id string, last_before timestamp, first_after timestamp, gap_sec long")
    parsed = spark.createDataFrame(logs, "site_id string, time_utc timestamp, log_path string, line_no long, message string, level string")
    found = outages.explain_site_outages(given, parsed)
    assert {tuple(r) for r in found.collect()} == want
    # outages are worked out once, and not again for each use
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_image_labels(spark):
    prepare(spark)
    captures = image_rows(spark, [("late", "2026-03-01T10:03:00Z", "./a.jpg", "ok"), ("i1", "2026-03-01T10:00:00Z", "a.jpg", "OK "), ("i2", "2026-03-01T10:00:00Z", "b.jpg", "failed"),
                                  ("i3", "2026-03-01T12:00:00Z", "c.jpg", "ok"), ("i4", "2026-03-01T12:00:00Z", "empty.jpg", "ok"), ("i5", None, "c.jpg", "ok")])
    files = spark.createDataFrame([(f"/r/{name}.jpg", START, size) for name, size in (("a", 5), ("b", 5), ("c", 5), ("empty", 0), ("orphan", 5))], schemas.IMAGE_FILES)
    pm = pm_rows(spark, [("e1", "2026-03-01T09:55:00Z", 10.0, None, "ok"), ("e2", "2026-03-01T10:05:00Z", 20.0, None, "ok"), ("e3", "2026-03-01T10:05:01Z", 90.0, None, "ok"),
                         ("e4", "2026-03-01T10:00:00Z", 999.9, None, "ok"), ("e5", "2026-03-01T10:00:00Z", 30.0, None, "error")])
    weather = weather_rows(spark, [("w1", "2026-03-01T10:02:00Z", 1.0, 60.0, 1.0), ("w2", "2026-03-01T09:58:00Z", 1.0, 50.0, 1.0), ("w3", "2026-03-01T10:00:00Z", 1.0, math.nan, 1.0)])
    found = images.image_air_labels(captures, files, pm, weather, root="/r").orderBy("path").collect()
    assert [(r.path, r.image_id, r.pm25_n, r.pm25_mean_ug_m3, r.humidity_pct) for r in found] == [("/r/a.jpg", "i1", 2, 15.0, 50.0), ("/r/c.jpg", "i3", 0, None, None)]


@pytest.mark.parametrize("zone", ["America/Chicago", "Asia/Kathmandu", "America/Santiago", "America/Havana", "Asia/Beirut"])
def test_limit_compliance(spark, zone):
    prepare(spark)
    draw, quarter = random.Random(zone), dt.timedelta(minutes=15)
    span = [dt.datetime(2026, m, 1) + i * quarter for m in (3, 4, 9) for i in range(96 * 14)]
    gap = {draw.choice(span).date() for _ in range(12)}
    kept = [(t, draw.uniform(50, 70)) for t in span if t.date() not in gap or draw.random() < 0.75]
    pm = pm_rows(spark, [(f"e{i}", t.strftime("%Y-%m-%dT%H:%M:%S"), v, None, "ok") for i, (t, v) in enumerate(kept)])
    local, by_day, months = ZoneInfo(zone), defaultdict(list), defaultdict(list)
    for t, v in kept:
        by_day[t.replace(tzinfo=dt.UTC).astimezone(local).date()].append(v)
    lengths = defaultdict(int)
    for i in range(96 * 260):
        lengths[(dt.datetime(2026, 2, 1, tzinfo=dt.UTC) + i * quarter).astimezone(local).date()] += 1
    for day, values in by_day.items():
        months[day.strftime("%Y-%m")] += [(sum(values) / len(values), day)] if len(values) >= 0.75 * lengths[day] else []
    zones = spark.createDataFrame([("site_a", zone)], "site_id string, time_zone string")
    found = {r.month: r for r in analytics.limit_compliance_report(pm, zones).collect()}
    assert set(found) == set(months)
    for month, days in months.items():
        r = found[month]
        assert (r.valid_days, r.days_over, r.worst_date) == (len(days), sum(m > 60 for m, _ in days), max(days)[1] if days else None)
        assert r.month_mean == (pytest.approx(sum(m for m, _ in days) / len(days)) if days else None)


def test_salvage(spark, tmp_path):
    # damaged lines made up for the test
    lines = ['{"device_id": "a", "pm25_ug_m3": NaN, "pm10_ug_m3": 3, "timestamp_utc": "2026-03-01T05:30:00+05:30", "x": {"device_id": 1}}\r', "",
             '{"device_id": "b", "pm25_ug_m3": 1{"device_id": null, "error_code": "é\\ud800"}{"device_id":"c","pm25_ug_m3":"7"} tail', "{'device_id': 1}",
             '{"no": {"device_id": "inner", "timestamp_utc": "noon"}}', "[" * 5000, '{"a":' * 5000, '{"device_id": "d", "pm25_ug_m3": 1' + "0" * 400 + "}"]
    files = spark.createDataFrame([("s/raw/pm_sensor_raw_1.jsonl", "\n".join(lines)), ("s/raw/other", "")], "path string, content string")
    found = feed_files.salvage_files(files, f"{tmp_path}/readings", f"{tmp_path}/rest").orderBy("line_no", "part_no").collect()
    assert [(r.line_no, r.part_no, r.feed, r.device_id, r.pm25_ug_m3, r.pm10_ug_m3, r.error_code, str(r.timestamp_utc)) for r in found] == [
        (1, 1, "pm", "a", None, 3.0, None, "2026-03-01 00:00:00"), (3, 1, "pm", None, None, None, "é?", "None"), (3, 2, "pm", "c", None, None, None, "None"),
        (5, 1, "pm", "inner", None, None, None, "None"), (8, 1, "pm", "d", None, None, None, "None")]
    rest = {r.line_no: r.text for r in spark.read.parquet(f"{tmp_path}/rest").where(F.length("text") < 100).collect()}
    assert rest == {3: '{"device_id": "b", "pm25_ug_m3": 1 tail', 4: "{'device_id': 1}", 5: '{"no": }'}
