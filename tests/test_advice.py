"""Nearest peers on made-up farms, against all pairs."""

from __future__ import annotations

import math
import random

import pytest

from furrow.plans.advice import EARTH_RADIUS_M, farm_peer_benchmark


def _metres(a, b):
    (lat, lon), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return math.floor(2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1))) + 0.5)


def test_peers_across_meridian_poles_and_shared_positions(spark):
    rng = random.Random(11)
    places = [(0.01 * i, 180 - 0.01 * i) for i in range(8)] + [(0.01 * i, -180 + 0.02 * i) for i in range(8)]
    places += [(90 - 0.1 * i, rng.uniform(-180, 180)) for i in range(9)] + [(48.0, 11.0)] * 9
    places += [(48 + rng.gauss(0, 0.001), 11 + rng.gauss(0, 0.001)) for _ in range(60)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(25)]
    rows = [(f"F{i:03}", i, rng.choice(["maize", " Corn\n"]), lat, lon, float(i % 7)) for i, (lat, lon) in enumerate(places)]
    odd = [("G1", 900, "Rice", 1.0, 1.0, 5.0), ("G2", 901, "Maize", float("nan"), 1.0, 5.0), ("G3", 902, " ", 1.0, 1.0, 5.0), ("G4", 903, None, 1.0, 1.0, 5.0),
           ("G5", 904, "Maize", 1.0, 1.0, -1.0), ("G6", 905, "Maize", 1.0, None, 5.0), (None, 906, "Maize", 1.0, 1.0, 5.0), ("F000", 907, "Rice", 1.0, 1.0, 5.0)]
    df = spark.createDataFrame(rows + odd, "farm_id string, source_row long, crop_type string, latitude double, longitude double, yield_kg_per_hectare double")
    got = {r["farm_id"]: r for r in farm_peer_benchmark(df, k=4).collect()}
    assert set(got) == {r[0] for r in rows} | {"G1"}
    assert (got["G1"]["peers"], got["G1"]["farthest_m"], got["G1"]["yield_ratio"]) == (0, None, None)
    for farm, _, _, lat, lon, own in rows:
        near = sorted((_metres((lat, lon), (r[3], r[4])), r[0], r[5]) for r in rows if r[0] != farm)[:4]
        mean = sum(n[2] for n in near) / 4
        r = got[farm]
        assert (r["peers"], r["farthest_m"], r["peer_yield"]) == (4, near[-1][0], pytest.approx(mean)), farm
        assert r["yield_ratio"] == (pytest.approx(own / mean) if mean else None)
