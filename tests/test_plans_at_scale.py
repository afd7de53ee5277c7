"""Reports over large tables don't sort or pair up more rows than they must."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

from furrow.plans import jobs
from furrow.plans.quality import key_checks
from furrow.plans.views import SLOT_BLOCK_IDS, VIEW_NAMES, register_views, sensor_weather

REGIONS = "region_id long, region_name string, latitude double, longitude double"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_checks_neither_sort_nor_join_the_ids(spark):
    regions = spark.createDataFrame([(1, "North", 1.0, 2.0), (1, "South", 1.0, 2.0), (None, None, 1.0, 2.0)], REGIONS)
    farms = spark.createDataFrame([("F1", 1), ("F2", 7), ("F3", None)], "farm_id string, region_id long")
    checks = key_checks({"dim_regions": regions, "dim_farms": farms})
    assert "SortMergeJoin" not in _plan(checks)
    found = {(r["kind"], r["rule"]): r["violations"] for r in checks.collect()}
    assert found["primary", "dim_regions.region_id"] == 3 and found["primary", "dim_farms.farm_id"] == 0
    assert found["foreign", "dim_farms.region_id"] == 2


def test_view_rows_are_counted_without_making_the_pairs(spark, sf0001):
    counts = register_views(spark, jobs.loaded_warehouse(spark, sf0001))
    assert "AS slots" in counts._jdf.queryExecution().optimizedPlan().toString()
    assert {r["view_name"]: r["rows"] for r in counts.collect()} == {name: spark.table(name).count() for name in VIEW_NAMES}


def test_a_block_of_slots_meets_all_readings_of_its_day_before_the_next_block(spark):
    noon, next_day = dt.datetime(2024, 3, 1, 12), dt.datetime(2024, 3, 2, 12)
    regions = spark.createDataFrame([(1, "North", 1.0, 2.0)], REGIONS)
    measured = [(i, 1, noon, "Wheat", 20.0, 50.0, 0.0) for i in (1, 2, 3, 3)]
    others = [(4, 1, next_day, "Wheat", 20.0, 50.0, 0.0), (5, 1, None, "Wheat", 20.0, 50.0, 0.0), (6, 9, noon, "Wheat", 20.0, 50.0, 0.0)]
    readings = spark.createDataFrame(
        measured + others,
        "source_id long, region_id long, reading_ts timestamp, crop_type string, temperature_C double, humidity_pct double, rainfall_mm double",
    )
    ids = [1, 2, SLOT_BLOCK_IDS + 1, SLOT_BLOCK_IDS + 2]
    weather = spark.createDataFrame(
        [(i, 1, noon, 21.0, 51.0, 0.0, 3.0) for i in ids] + [(9, 1, None, 21.0, 51.0, 0.0, 3.0)],
        "weather_id long, region_id long, fetch_ts timestamp, temperature_C double, humidity_pct double, rainfall_mm double, wind_speed_ms double",
    )
    pairs = [(r["source_id"], r["weather_id"]) for r in sensor_weather(readings, weather, regions).collect()]
    met = [p for p in pairs if p[1] is not None]
    assert sorted(met) == sorted((r[0], i) for r in measured for i in ids)
    assert sorted(p[0] for p in pairs if p[1] is None) == [4, 5]
    assert len([block for block, _ in groupby(i // SLOT_BLOCK_IDS for _, i in met)]) == 2
