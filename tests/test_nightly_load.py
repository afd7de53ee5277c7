"""The nightly load and the live views on made-up readings."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from furrow.plans import readings as rd
from furrow.plans import views as vw
from furrow.plans.nightly import FACT, NightlyLoad
from furrow.session import run_folder
from furrow.sources.warehouse import Warehouse

SCHEMA = (
    "event_id long, farm_id string, sensor_id string, crop_type string, region string, event_ts timestamp, received_at timestamp, "
    "soil_moisture_pct double, soil_ph double, temperature_c double, humidity_pct double, rainfall_mm double, sunlight_hours double, "
    "pesticide_usage_ml double, ndvi_index double"
)
START = datetime(2024, 5, 1, tzinfo=timezone.utc)


def _reading(i: int, farm: str | None, measured: float, arrived: float, moisture: float | None = 30.0) -> tuple:
    at = lambda days: START + timedelta(days=days)
    return (i, farm, "S1", "Maize", "North", at(measured), at(arrived), moisture, 6.5, 20.0 + i % 3, 60.0, 1.0, 5.0, 2.0, 0.5)


ROWS = [
    _reading(1, "F1", 0.1, 0.2), _reading(2, "F1", 0.3, 0.4, 44.0), _reading(3, "F2", 0.5, 0.6, None), _reading(4, None, 0.5, 0.7),
    _reading(5, "F1", 0.6, 1.5), _reading(5, "F1", 0.6, 1.6), _reading(6, "F3", 1.2, 1.7), _reading(7, "F2", 1.3, 2.2), _reading(8, "F1", 0.7, 2.4),
]


@pytest.fixture()
def parts(spark):
    regions = spark.createDataFrame([(1, "North", 1.0, 2.0, None, START)], "region_id long, region_name string, latitude double, longitude double, climate_zone string, created_at timestamp")
    warehouse = Warehouse(spark, run_folder(spark, "nightly-test"))
    return spark.createDataFrame(ROWS, SCHEMA), regions, warehouse


def _rows(df):
    return sorted(map(str, df.collect()))


def test_nights_add_up_and_a_broken_run_is_completed(spark, parts, monkeypatch):
    raw, regions, warehouse = parts
    load = NightlyLoad(warehouse, regions, START)
    assert load.summary().count() == 0
    first = load.run(raw, until=START + timedelta(days=1))
    assert {(r["farm_id"], r["new_readings"], r["readings"]) for r in first.collect()} == {("F1", 2, 2), ("F2", 1, 1)}

    # The second night breaks off after its readings were appended.
    monkeypatch.setattr(NightlyLoad, "_changed_totals", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        NightlyLoad(warehouse, regions, START).run(raw, until=START + timedelta(days=2))
    monkeypatch.undo()
    assert warehouse.row_count(FACT) == 7 and _rows(load.summary()) == _rows(rd.daily_farm_means(warehouse.read(FACT).where("reading_id <= 4")))
    rest = NightlyLoad(warehouse, regions, START).run(raw)
    assert sum(r["new_readings"] for r in rest.collect()) == 5

    whole = rd.enrich_readings(raw, regions, START)
    assert _rows(warehouse.read(FACT).drop("reading_date")) == _rows(whole)
    assert _rows(load.summary()) == _rows(rd.daily_farm_means(whole))
    assert load.run(raw).count() == 0 and warehouse.row_count(FACT) == len(ROWS)


def test_views_show_rows_that_come_later(spark, parts):
    raw, regions, warehouse = parts
    warehouse.append("dim_regions", regions)
    counts = {r["view_name"]: r["rows"] for r in vw.register_views(spark, warehouse).collect()}
    assert counts == dict.fromkeys(vw.VIEW_NAMES, 0)
    farms = [(f, 1, 1.0, 2.0, "Drip", "Organic", START) for f in ("F1", "F2", "F3")]
    warehouse.append("dim_farms", spark.createDataFrame(farms, "farm_id string, region_id long, latitude double, longitude double, irrigation_type string, fertilizer_type string, created_at timestamp"))
    load = NightlyLoad(warehouse, regions, START)
    load.run(raw, until=START + timedelta(days=1))
    latest = lambda: {(r["farm_id"], r["source_id"]) for r in spark.table("vw_latest_readings").collect()}
    assert latest() == {("F1", 2), ("F2", 3)} and spark.table("vw_anomaly_log").count() == 1
    load.run(raw)
    assert latest() == {("F1", 8), ("F2", 7), ("F3", 6)}
    zone = spark.sql("SELECT * FROM vw_zone_summary").first()
    want = vw.zone_summary(warehouse.read(FACT), warehouse.read("fact_yield"), regions).first()
    assert zone == want and zone["active_farms"] == 3
    warehouse.expire_days_before(FACT, (START + timedelta(days=1)).date())
    assert latest() == {("F2", 7), ("F3", 6)}
