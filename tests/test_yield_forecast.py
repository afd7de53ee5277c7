"""The yield forecast: held-out accuracy, and its behaviour on made-up harvests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from furrow.plans.jobs import WarehouseInputs
from furrow.plans.yield_forecast import MEASURES, forecast_yields
from furrow.session import run_folder
from furrow.sources.warehouse import Warehouse
from tests.conftest import data_root

SCHEMA = "source_row long, farm_id string, crop_type string, harvest_date date, yield_kg_per_hectare double, " + ", ".join(f"{m} double" for m in MEASURES)
NAN, INF = float("nan"), float("inf")


def _run(spark, clean):
    warehouse = Warehouse(spark, run_folder(spark, "forecast-test"))
    return {r["yield_id"]: r for r in forecast_yields(clean, warehouse).collect()}, warehouse.read_report("yield_forecast").first()


def test_beats_the_mean_on_later_harvests(spark):
    source = os.path.join(data_root(), "sf0.1")
    w = WarehouseInputs(spark, source)
    got, error = _run(spark, w.clean_survey)
    assert error["harvests"] >= 500 and error["squared_error"] <= 0.95 * error["squared_error_of_mean"]
    stored = {r["yield_id"]: r for r in w.fact_yield.where("harvest_date >= '2024-03-15'").collect()}
    assert got.keys() == stored.keys()
    assert all((r["farm_id"], r["harvest_date"]) == (stored[i]["farm_id"], stored[i]["harvest_date"]) and r["predicted_yield"] >= 0 for i, r in got.items())


def test_odd_harvests_and_later_yields(spark):
    early, late = dt.date(2024, 3, 14), dt.date(2024, 3, 15)
    ndvi = lambda v: tuple(v if m == "ndvi_index" else None for m in MEASURES)
    rows = [(i, "F", "Rice", early, 1000.0 + 1000 * (i % 5), *ndvi(0.4 + 0.1 * (i % 5))) for i in range(200)]
    rows += [(200 + i, "F", "Rice", early, y, *ndvi(0.8)) for i, y in enumerate((None, NAN, INF, -1.0))] + [(210, "F", None, None, 5.0, *ndvi(0.5))]

    def later(*yields):
        return [(300 + i, None, None, late, y, *ndvi(v)) for i, (y, v) in enumerate(zip(yields, (0.4, 0.8, None, NAN, INF)))]

    got, error = _run(spark, spark.createDataFrame(rows + later(None, NAN, -1.0, 7.0, 1e300), SCHEMA))
    predicted = [got[i]["predicted_yield"] for i in sorted(got)]
    assert predicted[:4] == pytest.approx([1100, 4900, 3000, 3000], rel=0.02) and predicted[4] > 4900
    assert error["harvests"] == 2
    again, _ = _run(spark, spark.createDataFrame(rows + later(1.0, 2.0, 3.0, 4.0, 5.0), SCHEMA))
    assert [again[i]["predicted_yield"] for i in sorted(again)] == predicted
    nothing, _ = _run(spark, spark.createDataFrame(later(1.0, 2.0), SCHEMA))
    assert [r["predicted_yield"] for r in nothing.values()] == [None, None]
