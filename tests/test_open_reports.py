"""Reports without a fixed answer, checked against brute-force versions on built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from tagstream.operators.forecast import tag_volume_forecast
from tagstream.operators.geo import geo_hotspots


def test_forecast_equals_least_squares(spark):
    # Made-up hourly tag activity over two days, one tag rising, one falling, one sparse.
    rng = random.Random(5)
    start = dt.datetime(2026, 11, 2)
    rows = []
    for h in range(48):
        for tag, n in (("up", 1 if h < 40 else (h - 39) * 5), ("down", max(0, 12 - h // 4)),
                       ("rare", 1 if h % 7 == 0 else 0)):
            for _ in range(n):
                rows.append((tag, start + dt.timedelta(hours=h, minutes=rng.randrange(60))))
    tags = spark.createDataFrame(rows, "hashtag string, received_at timestamp")
    got = {r.hashtag: r for r in tag_volume_forecast(tags, leaders=3, history_hours=24).collect()}
    newest = max(t for _, t in rows).replace(minute=0)
    for tag in ("up", "down", "rare"):
        series = [sum(1 for g, t in rows if g == tag and t.replace(minute=0) == newest - dt.timedelta(hours=k))
                  for k in range(23, -1, -1)]
        xs = np.arange(-23, 1)
        slope, intercept = np.polyfit(xs, series, 1)
        assert math.isclose(got[tag].slope, slope, abs_tol=1e-9)
        assert math.isclose(got[tag].forecast, max(intercept + slope, 0.0), abs_tol=1e-9)
        assert got[tag].last_count == series[-1]
        assert got[tag].forecast_hour == newest + dt.timedelta(hours=1)
    assert got["up"].rising and not got["down"].rising


@pytest.mark.parametrize("skip", [False, True])
def test_hotspots_equal_union_find(spark, skip):
    # Made-up geotagged statuses: three clusters (one across the antimeridian), noise, and (0, 0).
    rng = random.Random(9)
    rows, i = [], 0

    def add(lat, lon):
        nonlocal i
        rows.append((i, dt.datetime(2026, 11, 2), {"latitude": lat, "longitude": lon}))
        i += 1

    for _ in range(40):
        add(48.0 + rng.random() * 1.9, 2.0 + rng.random() * 1.9)
    for _ in range(30):
        add(-33.5 + rng.random() * 0.9, 151.0 + rng.random() * 0.9)
    for _ in range(12):
        add(10.2, 179.5)
        add(10.4, -179.5)
    for _ in range(20):
        add(rng.uniform(-60, 60), rng.uniform(-170, 170))
    for _ in range(9):
        add(0.0, 0.0)
    feed = spark.createDataFrame(rows, "id long, received_at timestamp, geo struct<latitude:double,longitude:double>")
    result = geo_hotspots(feed, min_statuses=5, **({"skip_null_island": True} if skip else {})).collect()
    got = {(r.n_statuses, r.n_cells) for r in result}
    across = [r for r in result if r.n_statuses == 24]
    assert len(across) == 1 and abs(abs(across[0].center_lon) - 180.0) < 1e-6

    counts = {}
    for _, _, g in rows:
        if skip and g["latitude"] == 0.0 and g["longitude"] == 0.0:
            continue
        cell = (math.floor(g["latitude"]), math.floor(g["longitude"]) % 360)
        counts[cell] = counts.get(cell, 0) + 1
    dense = {c for c, n in counts.items() if n >= 5}
    parent = {c: c for c in dense}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c

    for r, c in dense:
        for dr in (-1, 0, 1):
            for dc in (-1, 0, 1):
                other = (r + dr, (c + dc) % 360)
                if other in dense:
                    parent[find(other)] = find((r, c))
    groups = {}
    for c in dense:
        groups.setdefault(find(c), []).append(c)
    expected = {(sum(counts[c] for c in g), len(g)) for g in groups.values()}
    assert got == expected
