"""Means and quantiles on values of any size, against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from furrow.functions import numeric as num
from furrow.operators.quantiles import exact_quantiles
from furrow.plans.views import ZONE_MEASURES, zone_from_partials


def test_means_take_values_of_any_size(spark):
    rows = [("a", 1.005), ("a", 1.005), ("b", 1e16), ("b", 2.0), ("c", -3e300), ("c", 1.0), ("d", None), ("d", float("nan")), ("e", math.inf)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (r["mean"], r["rounded"], r["total"]) for r in df.groupBy("k").agg(
        num.exact_mean("v").alias("mean"), num.exact_mean_rounded("v", 2).alias("rounded"), num.exact_total("v").alias("total")
    ).collect()}
    assert got["a"] == (1.005, 1.01, 2.01)
    assert got["b"] == (pytest.approx(5e15), pytest.approx(5e15), pytest.approx(1e16))
    assert got["c"][1] == pytest.approx(-1.5e300) and got["d"] == (None, None, None)
    assert got["e"][0] == math.inf


def test_a_zone_with_huge_yields_and_very_many_readings(spark):
    sums = ", ".join(f"_s_{c} decimal(38,12), _n_{c} long" for _, c, _ in ZONE_MEASURES)
    rows = [(r, f, n, 0) + (None, 0) * len(ZONE_MEASURES) for r, f, n in (("North", "F1", 20_000_000_000), ("South", "F2", 2), ("South", "F3", 1))]
    partials = spark.createDataFrame(rows, f"region_name string, farm_id string, _rows long, _anomalies long, {sums}")
    yields = spark.createDataFrame([("F1", 1e12), ("F2", 1e18), ("F3", 100.0)], "farm_id string, yield_kg_per_ha double")
    got = {r["region_name"]: r["avg_yield"] for r in zone_from_partials(partials, yields).collect()}
    assert got == {"North": 1e12, "South": pytest.approx(2e18 / 3)}


def test_quantiles_by_sorted_position(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, float("nan"), 7.0, rng.gauss(0, 1e3)]), rng.randrange(4), None) for _ in range(997)]
    df = spark.createDataFrame(rows, "x double, few long, none double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r["column_name"]: r["q"] for r in exact_quantiles(df, ["x", "few", "none"], probs).collect()}
    assert set(got) == {"x", "few"}
    assert got["x"] == pytest.approx(list(np.quantile([r[0] for r in rows if r[0] is not None and r[0] == r[0]], probs)))
    assert got["few"] == pytest.approx(list(np.quantile([r[1] for r in rows], probs)))
