"""Sketch-based jobs stay within their stated error of the exact answer, and the nutrient
comparison equals a brute-force computation over the same cleaned inputs."""

from __future__ import annotations

import bisect
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from furrow.plans import jobs
from furrow.plans import readings as rd
from furrow.plans.dashboard import npk_vs_optimal
from tests.compare import duck

_NAMED = f"""WITH {rd.ENRICHED_CTE},
named AS (SELECT e.*, g.region_name FROM enriched e JOIN farm_regions g ON e.region_id = g.region_id)
"""


def _rank_ok(sorted_values: list[float], value: float, p: float, slack: float) -> bool:
    """Some position of ``value`` in ``sorted_values`` lies within ``slack`` of p x (n - 1)."""
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value) - 1
    if lo > hi:
        return False
    target = p * (len(sorted_values) - 1)
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= slack


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_approx_active_sensors_within_ten_percent(spark, request, tables):
    source = request.getfixturevalue(tables)
    _, exact = duck(
        source,
        _NAMED + "SELECT region_name, CAST(reading_ts AS DATE), count(*), count(DISTINCT sensor_id) FROM named GROUP BY 1, 2",
    )
    want = {(r[0], r[1]): (r[2], r[3]) for r in exact}
    got = jobs.run_approx_active_sensors(spark, source).collect()
    assert len(got) == len(want)
    for region, day, readings, sensors in got:
        n, distinct = want[(region, day)]
        assert readings == n
        assert abs(sensors - distinct) <= 0.1 * distinct


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_approx_daily_moisture_quantiles_rank_error(spark, request, tables):
    source = request.getfixturevalue(tables)
    _, rows = duck(
        source,
        _NAMED + "SELECT region_name, CAST(reading_ts AS DATE), soil_moisture_pct FROM named WHERE soil_moisture_pct IS NOT NULL",
    )
    groups: dict[tuple, list[float]] = defaultdict(list)
    for region, day, v in rows:
        groups[(region, day)].append(v)
    got = jobs.run_approx_daily_moisture_quantiles(spark, source).collect()
    assert len(got) == len(groups)
    for region, day, n, p10, p50, p90 in got:
        values = sorted(groups[(region, day)])
        assert n == len(values)
        slack = max(1.0, 0.01 * n)
        for p, v in ((0.1, p10), (0.5, p50), (0.9, p90)):
            assert _rank_ok(values, v, p, slack), (region, day, p, v)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_iqr_bounds_approx_rank_error(spark, request, tables):
    source = request.getfixturevalue(tables)
    got = {r["metric"]: r for r in jobs.run_iqr_bounds_approx(spark, source).collect()}
    assert sorted(got) == sorted(m for m, _ in rd.IQR_METRICS)
    for metric, _ in rd.IQR_METRICS:
        _, rows = duck(source, f"WITH {rd.ENRICHED_CTE} SELECT {metric} FROM enriched WHERE {metric} IS NOT NULL")
        values = sorted(r[0] for r in rows)
        r = got[metric]
        assert r["n"] == len(values)
        slack = 0.01 * len(values)
        assert _rank_ok(values, r["q1"], 0.25, slack)
        assert _rank_ok(values, r["q3"], 0.75, slack)
        spread = r["q3"] - r["q1"]
        assert math.isclose(r["lower"], r["q1"] - 1.5 * spread, abs_tol=1e-9)
        assert math.isclose(r["upper"], r["q3"] + 1.5 * spread, abs_tol=1e-9)


def _title(text: str) -> str:
    return "".join(run[:1].upper() + run[1:].lower() if run[:1].isalpha() else run for run in re.findall(r"[^\W\d_]+|[\W\d_]+", text))


def _mean2(values: list[float]) -> float | None:
    """Mean of the values as written, in exact decimals, rounded half-up to 2 places."""
    if not values:
        return None
    total = sum(Decimal(repr(v)) for v in values)
    return float((total / len(values)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_npk_vs_optimal_brute_force(spark, request, tables):
    source = request.getfixturevalue(tables)
    regions = {r["region_name"]: r["region_id"] for r in spark.read.parquet(f"{source}/farm_regions.parquet").collect()}
    profiles: dict[str, list] = defaultdict(list)
    for c in jobs.run_build_dim_crops(spark, source).collect():
        if c["region_id"] is not None:
            profiles[c["crop_type"]].append(c)
    measured: dict[tuple, list] = defaultdict(list)
    for s in jobs.run_clean_crop_samples(spark, source).collect():
        if s["label"] is not None and s["region"] in regions:
            measured[_title(s["label"]), regions[s["region"]]].append(s)
    got = {(r["crop_type"], r["region_id"], r["nutrient"]): r for r in jobs.run_npk_vs_optimal(spark, source).collect()}
    assert len(got) == 3 * len(measured)
    for (crop, region), samples in measured.items():
        for n in ("N", "P", "K"):
            r = got[(crop, region, n)]
            ideal = [float(p[f"{n}_avg"]) for p in profiles[crop] if p["region_id"] != region and p[f"{n}_avg"] is not None]
            values = [float(s[n]) for s in samples if s[n] is not None]
            assert (r["profiles"], r["ideal_avg"]) == (len(ideal), _mean2(ideal))
            assert (r["ideal_min"], r["ideal_max"]) == ((min(ideal), max(ideal)) if ideal else (None, None))
            assert (r["measured_samples"], r["measured_avg"]) == (len(values), _mean2(values))
            if values and ideal:
                assert r["gap"] == pytest.approx(r["measured_avg"] - r["ideal_avg"], abs=0.0051)
                assert r["within_band"] == (r["ideal_min"] <= r["measured_avg"] <= r["ideal_max"])


def test_a_crop_can_lie_outside_its_ideal_band(spark):
    crops = spark.createDataFrame(
        [("Rice", 1, 90.0, 10.0, 5.0), ("Rice", 2, 60.0, 10.0, 5.0), ("Rice", 3, 70.0, 12.0, None), ("Millet", 1, 5.0, 5.0, 5.0)],
        "crop_type string, region_id long, N_avg double, P_avg double, K_avg double",
    )
    measured = crops.toDF("crop_type", "region_id", "N", "P", "K")
    got = {(r["crop_type"], r["region_id"], r["nutrient"]): r for r in npk_vs_optimal(crops, measured).collect()}
    assert got["Rice", 1, "N"]["within_band"] is False and got["Rice", 1, "N"]["gap"] == 25.0
    assert got["Rice", 3, "N"]["within_band"] is True and got["Rice", 3, "K"]["measured_avg"] is None
    assert got["Millet", 1, "N"]["profiles"] == 0 and got["Millet", 1, "N"]["gap"] is None
